"""Periodic runs against brute force over all periods."""

from __future__ import annotations

import random

import numpy as np

from panelforge.llm.periodic_runs import periodic_runs

SCHEMA = "doc_id long, text string, runs string, key string"


def _runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                length = i - start + period
                if length >= max(24, 3 * period):
                    found.setdefault((start, length), period)
                start = i + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def _texts() -> list[str | None]:
    """Made-up texts: few different words, planted repetitions of many periods, odd ones."""
    pick = random.Random(11)
    out: list[str | None] = ["", None, " \t\n", "one", "x " * 23, "x " * 24, " a b" * 700, "  　 " * 30]
    for size in (30, 60, 200, 500):
        out += [" ".join(pick.choice("ab") for _ in range(size)) for _ in range(15)]
    for period in (1, 2, 7, 8, 9, 15, 16, 17, 31, 33, 100, 130):
        for times in (2.9, 3, 3.4, 9):
            base = [f"w{pick.randrange(50)}" for _ in range(period)]
            inside = [base[k % period] for k in range(int(period * times))]
            around = [f"v{pick.randrange(50)}" for _ in range(pick.randrange(90))]
            cut = pick.randrange(len(around) + 1)
            out.append("\n ".join(around[:cut] + inside + around[cut:] + inside[: period * 2]))
    return out


def test_periodic_runs(spark):
    texts = _texts()
    rows = [(k, t, "x", None) for k, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[9], (None, texts[-1], None, None), (None, "a", None, None)], SCHEMA)
    found = periodic_runs(docs, docs.columns).collect()
    assert len(found) == docs.count()
    for r in found:
        words = (r.document.text or "").replace("\t", " ").replace("\n", " ").split(" ")
        words = [w for w in words if w]
        expected = _runs(words)
        assert [tuple(x) for x in r.runs] == sorted(expected, key=lambda x: (x[0], x[2])), r.document.text[:80]
        kept = np.ones(len(words), dtype=bool)
        for start, length, period in expected:
            kept[start + period : start + length] = False
        assert r.collapsed == " ".join(w for w, k in zip(words, kept) if k)


def test_very_long_text_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b c " * 100_000, None, None)], SCHEMA)
    row = periodic_runs(docs, ["doc_id"]).first()
    assert [tuple(r) for r in row.runs] == [(0, 300_000, 3)]
    assert row.collapsed == "a b c"
    assert periodic_runs(docs.limit(0), ["doc_id"]).count() == 0
