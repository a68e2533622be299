"""Chat formatting: conversations as training windows of whole turns within a token budget.

Running sums of the turns' tokens cut a conversation into spans of whole turns.
Each window repeats the system turn and as many of the turns before its span as
the history budget and the room left beside the span allow. Only the assistant
texts of a window's own span are learned from, so every one of them counts
exactly once.

Tokens are counted with Spark's own functions, as an upper bound: pieces of text
that the vocabulary holds as one token count as one, all others by their bytes.
No step gathers a conversation in one row, so its length doesn't matter.

A turn is written as ``### role: text</turn>`` and a line break. Backslashes,
``#``, ``<`` and, in roles, ``:`` are escaped, so no text can imitate the marks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelforge.llm.tables import small_enough, stored
from panelforge.llm.token_counts import whole_tokens
from panelforge.operators.ranking import with_position

WINDOW_TOKENS = 1024
HISTORY_TOKENS = 256

TURN_END = "</turn>\n"
# What is escaped, and how; the backslash first.
ESCAPES = (("\\", "\\s"), ("#", "\\h"), ("<", "\\l"), (":", "\\c"))

# Where byte-level tokenizers cut a text before they merge anything.
PIECES = r"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# How their vocabularies write the white space of ASCII texts.
WRITTEN_SPACE = str.maketrans({"Ġ": " ", "Ċ": "\n", "ĉ": "\t", "č": "\r"})

# Turns whose tokens are summed up together.
BLOCK = 4096


def escape(text: Column, role: bool = False) -> Column:
    for plain, written in ESCAPES if role else ESCAPES[:3]:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescape(text: Column) -> Column:
    for plain, written in reversed(ESCAPES):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def _mark(role: Column) -> Column:
    return F.concat(F.lit("### "), escape(role, role=True), F.lit(": "))


def single_tokens(tokenizer_file: str) -> list[str]:
    """The ASCII strings that a byte-level tokenizer turns into exactly one token."""
    from tokenizers import Tokenizer

    known = (word.translate(WRITTEN_SPACE) for word in whole_tokens(Tokenizer.from_file(tokenizer_file)))
    return sorted(word for word in known if word.isascii())


def most_tokens(turns: DataFrame, single: list[str]) -> DataFrame:
    """``position`` and ``tokens`` of turns: no fewer than any written turn really has.

    The vocabulary bounds the size of the table that is broadcast.
    """
    written = F.concat(_mark(F.col("role")), escape(F.col("text")), F.lit(TURN_END))
    pieces = turns.select("position", F.explode(F.regexp_extract_all(written, F.lit(PIECES), F.lit(0))).alias("piece"))
    # One literal that Spark splits, rather than a row from Python for each string.
    strings = F.explode(F.split(F.lit("\x00".join(single)), "\x00")).alias("piece")
    vocabulary = turns.sparkSession.range(1).select(strings, F.lit(1).alias("one"))
    tokens = F.coalesce("one", F.octet_length("piece"))
    return pieces.join(F.broadcast(vocabulary), "piece", "left").groupBy("position").agg(F.sum(tokens).alias("tokens"))


def _with_start(turns: DataFrame) -> DataFrame:
    """Add ``start``: the tokens of all turns before, in the order of ``position``, summed up in blocks."""
    blocked = turns.withColumn("block", F.floor(F.col("position") / BLOCK))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)  # one row per block
    sums = blocked.groupBy("block").agg(F.sum("tokens").alias("sum"))
    sums = sums.select("block", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("block").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("offset") + F.coalesce(F.sum("tokens").over(inside), F.lit(0))
    return blocked.join(sums, "block").withColumn("start", start).drop("block", "offset")


def chat_windows(
    conversations: DataFrame,
    tokenizer_file: str,
    window_tokens: int = WINDOW_TOKENS,
    history_tokens: int = HISTORY_TOKENS,
) -> DataFrame:
    """Format conversations, given by ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns a row for each window: ``conv_id``, ``window`` (ascending within the
    conversation; numbers may be left out) and ``segments``, an array of text,
    ``learn`` (under the loss mask) and ``fresh`` (not repeated from an earlier
    window); the window's text is that of all segments in a row. Null roles and
    texts count as empty, a null turn comes first, and turns with the same number
    follow in the order of role and text. No window has more than
    ``window_tokens`` tokens, but for a single turn that may be longer; it has a
    window of its own, with nothing repeated. An empty table gives no windows.
    """
    given = conversations.select(
        "conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    )
    turns = with_position(given, ["conv_id", "turn", "role", "text"])
    measured = turns.select("position", "conv_id", "role").join(most_tokens(turns, single_tokens(tokenizer_file)), "position")
    measured = stored(_with_start(measured), "turn-tokens")

    # Where each conversation begins, and its system turn if it has one.
    first = F.min(F.struct("position", "start", "role", "tokens"))
    talks = measured.groupBy("conv_id").agg(first.alias("first")).select(
        F.col("conv_id").alias("of"),
        F.col("first.position").alias("talk"),
        F.col("first.start").alias("from"),
        F.when(F.col("first.role") == "system", F.col("first.tokens")).otherwise(0).alias("system_tokens"),
    )
    talks = stored(talks, "conversations")
    room = F.greatest(F.lit(window_tokens - history_tokens) - F.col("system_tokens"), F.lit(1))
    placed = measured.join(small_enough(talks, talks.count()), F.col("conv_id").eqNullSafe(F.col("of"))).select(
        "position",
        "talk",
        "system_tokens",
        (F.col("start") - F.col("from")).alias("start"),
        (F.col("start") - F.col("from") + F.col("tokens")).alias("end"),
        room.alias("room"),
    )
    # Turns that start within the same stretch of ``room`` tokens share a window; the last one may reach
    # beyond, and has a window of its own if they don't all fit together.
    stretch = Window.partitionBy("talk", "stretch")
    placed = placed.withColumn("stretch", F.floor(F.col("start") / F.col("room")))
    apart = F.col("end") - F.min("start").over(stretch) > F.col("room")
    own = stored(placed.withColumn("window", 2 * F.col("stretch") + apart.cast("int")), "turn-windows")

    spans = own.groupBy("talk", "window", "system_tokens", "room").agg(F.min("start").alias("begin"), F.max("end").alias("until"))
    # A long span leaves less room for what is repeated: first the system turn, then the latest turns.
    left = F.lit(window_tokens) - (F.col("until") - F.col("begin"))
    fits = (F.col("system_tokens") > 0) & (F.col("system_tokens") <= left)
    allowed = F.least(F.lit(history_tokens), left - F.when(fits, F.col("system_tokens")).otherwise(0))
    spans = spans.where("begin > 0").select("talk", "window", "room", "begin", fits.alias("fits"), allowed.alias("allowed"))
    reach = F.greatest(F.floor((F.col("begin") - F.col("allowed")) / F.col("room")), F.lit(0))
    looked_at = spans.where("allowed > 0").select(
        F.col("talk").alias("of"), F.col("window").alias("into"), "begin", "allowed",
        F.explode(F.sequence(reach, F.floor(F.col("begin") / F.col("room")))).alias("at"),
    )
    near = (
        (F.col("talk") == F.col("of")) & (F.col("stretch") == F.col("at"))
        & (F.col("end") <= F.col("begin")) & (F.col("begin") - F.col("start") <= F.col("allowed"))
    )
    is_system = (F.col("position") == F.col("talk")) & (F.col("system_tokens") > 0)
    history = own.where(~is_system).join(looked_at, near).select("position", F.col("into").alias("window"), F.lit(False).alias("fresh"))
    system = spans.where("fits").select(F.col("talk").alias("position"), "window", F.lit(False).alias("fresh"))
    members = own.select("position", "window", F.lit(True).alias("fresh")).unionByName(history).unionByName(system)
    members = stored(members.join(own.select("position", "talk"), "position"), "window-turns")

    turn = F.struct("position", "fresh", "role", "text")
    return (
        turns.join(small_enough(members, members.count()), "position")
        .groupBy("conv_id", "talk", "window")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .select("conv_id", "window", _segments(F.col("turns")).alias("segments"))
    )


def _segments(turns: Column) -> Column:
    """A turn's mark, text and end, each with whether it is learned from and whether it appears here first."""

    def segment(text: Column, learn: Column, fresh: Column) -> Column:
        return F.struct(text.alias("text"), learn.alias("learn"), fresh.alias("fresh"))

    no = F.lit(False)
    return F.flatten(F.transform(turns, lambda t: F.array(
        segment(_mark(t["role"]), no, t["fresh"]),
        segment(escape(t["text"]), (t["role"] == "assistant") & t["fresh"], t["fresh"]),
        segment(F.lit(TURN_END), no, t["fresh"]),
    )))


def _text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_windows(windows: DataFrame) -> DataFrame:
    """Windows parsed back from their text.

    Returns ``conv_id``, ``window``, ``turns`` (role and text of the turns that
    appear here first, in order), ``learned_text`` (all text under the loss
    mask, unescaped) and ``formatted_chars``.
    """
    written = F.split(_text(F.filter("segments", lambda s: s["fresh"])), TURN_END)
    head = len("### ")
    turns = F.transform(
        F.slice(written, F.lit(1), F.size(written) - 1),
        lambda t: F.struct(
            unescape(F.substring(t, F.lit(head + 1), F.instr(t, ": ") - head - 1)).alias("role"),
            unescape(F.substring(t, F.instr(t, ": ") + 2, F.char_length(t))).alias("text"),
        ),
    )
    return windows.select(
        "conv_id",
        "window",
        turns.alias("turns"),
        unescape(_text(F.filter("segments", lambda s: s["learn"]))).alias("learned_text"),
        F.char_length(_text(F.col("segments"))).cast("bigint").alias("formatted_chars"),
    )
