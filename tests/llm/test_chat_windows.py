"""Chat windows: nothing is lost or learned twice, and no window exceeds its budget by exact count."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from panelforge.llm.chat_windows import TURN_END, chat_windows, read_windows
from panelforge.llm.packing import tokenizer_path

SCHEMA = "conv_id long, turn int, role string, text string"


def _back(windows):
    """(role and text of all turns, learned text) of each conversation."""
    out = {}
    for r in sorted(read_windows(windows).collect(), key=lambda r: (r.conv_id or 0, r.window)):
        turns, learned = out.setdefault(r.conv_id, ([], []))
        turns += [(t.role, t.text) for t in r.turns]
        learned.append(r.learned_text)
    return {k: (turns, "".join(learned)) for k, (turns, learned) in out.items()}


def test_round_trip_with_odd_rows(spark):
    # Made-up turns, with texts that imitate the marks.
    rows = [(1, k, "system" if k == 0 else ("user", "assistant")[k % 2 == 0], f"\\### turn: {k} </turn>\n" * 40) for k in range(9)]
    rows += [(2, None, None, None), (2, 0, "a: b", "\\s\\l"), (2, 0, "a: b", "\\s\\l"), (None, 1, "assistant", "é")]
    windows = chat_windows(spark.createDataFrame(rows, SCHEMA), tokenizer_path(), 1200, 400)
    assert windows.where("conv_id = 1").count() > 1
    back = _back(windows)
    assert back[1] == ([(r[2], r[3]) for r in rows[:9]], "".join(r[3] for r in rows[:9] if r[2] == "assistant"))
    assert back[2] == ([("", ""), ("a: b", "\\s\\l"), ("a: b", "\\s\\l")], "")
    assert back[None] == ([("assistant", "é")], "é")
    assert chat_windows(spark.createDataFrame([], SCHEMA), tokenizer_path()).count() == 0


@pytest.mark.parametrize("system", [True, False])
def test_token_budget(spark, system):
    from tokenizers import Tokenizer

    # Made-up turns, of signs that are a token each and of ones that are escaped; one turn is too long for any window.
    pick = random.Random(6)
    sizes = [20, *(pick.randint(1, 90) for _ in range(80)), 900, 5, 130]
    roles = ["system" if k == 0 and system else ("user", "assistant")[k % 2 == 0] for k in range(len(sizes))]
    rows = [(1, k, role, " ".join(pick.choice(["é7", "#<", "zq", "a", "the"]) for _ in range(n))) for k, (role, n) in enumerate(zip(roles, sizes))]
    windows = chat_windows(spark.createDataFrame(rows, SCHEMA), tokenizer_path(), 640, 128).orderBy("window").collect()
    tokenizer, fresh_turns, repeating = Tokenizer.from_file(tokenizer_path()), 0, 0
    for r in windows:
        own = sum(s.fresh and s.text == TURN_END for s in r.segments)
        size = len(tokenizer.encode("".join(s.text for s in r.segments), add_special_tokens=False).ids)
        assert size <= 640 or own == 1 and all(s.fresh for s in r.segments), (r.window, size)
        fresh_turns += own
        repeating += not all(s.fresh for s in r.segments)
        assert not any(s.learn and not s.fresh for s in r.segments)
    assert fresh_turns == len(rows)
    assert repeating >= (len(windows) / 2 if system else 1)


def test_very_long_conversation(spark):
    rows = spark.range(100_000).select(
        F.lit(1).cast("long").alias("conv_id"),
        F.col("id").cast("int").alias("turn"),
        F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
        F.concat(F.lit("a short made-up turn "), F.col("id").cast("string")).alias("text"),
    )
    read = read_windows(chat_windows(rows, tokenizer_path()))
    found = read.agg(F.sum(F.size("turns")), F.sum(F.char_length("learned_text"))).first()
    learned = rows.where("role = 'assistant'").agg(F.sum(F.char_length("text"))).first()[0]
    assert tuple(found) == (100_000, learned)
