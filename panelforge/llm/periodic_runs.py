"""Passages that repeat themselves with a fixed period, in words.

A run is a longest possible stretch of consecutive words in which words one
period apart are equal. Periods are searched by octaves: [8, 16), [16, 32) and
so on, with all below 8 in the first. For each octave a document is cut into
overlapping tiles as long as a few of its periods. Tiles that begin with a block
of words found again one period later are spread over the cluster and solved
independently: Z-functions from a boundary inside the tile, one forwards and
one backwards, say for every period how far the text agrees with itself
around the boundary. A run that crosses many tiles leaves a fragment in each;
these are gathered by document and period and stitched where they overlap by
at least a period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from panelforge.llm.tables import map_texts, small_enough, stored

# Shortest run, in words and in periods.
MIN_WORDS = 24
MIN_PERIODS = 3
# Periods below this form the first octave, and all octaves begin at this times a power of two.
FIRST_OCTAVE = 8
# Pairs of words compared at once.
PAIRS_AT_ONCE = 1 << 20

TILES = ArrayType(StructType([
    StructField("octave", IntegerType()),
    StructField("start", LongType()),
    StructField("boundary", IntegerType()),
    StructField("words", ArrayType(IntegerType())),
]))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words between ASCII white space, and where each text's begin (one more than texts); null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    lists = pc.ascii_split_whitespace(texts.fill_null("").cast(pa.large_string()))
    words, begin = lists.flatten(), np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(False))])
    real = pc.not_equal(words, "").to_numpy(False)  # white space at an end of the text leaves an empty word
    return words.filter(pa.array(real)), np.concatenate([[0], np.cumsum(real)])[begin]


def octaves(n_words: int) -> Iterator[int]:
    """First periods of all octaves that a text of ``n_words`` has room for; they are also the tiles' distance."""
    first = FIRST_OCTAVE
    while MIN_PERIODS * first <= n_words:
        yield first
        first *= 2


def repeating_blocks(words: np.ndarray, octave: int) -> np.ndarray:
    """Starts of the aligned blocks of ``octave`` words that seem to stand again one period of the octave later.

    Every run of the octave holds such a block whole, because without its last
    period it is still at least twice as long as the block. A few words spread
    over the block are compared, so the work is linear however much repeats.
    """
    periods = np.arange(1 if octave == FIRST_OCTAVE else octave, 2 * octave)
    starts = np.arange(0, len(words) - octave, octave)
    found = []
    for k in range(0, len(starts), max(1, PAIRS_AT_ONCE // len(periods))):
        some = starts[k : k + max(1, PAIRS_AT_ONCE // len(periods))]
        start, later = np.repeat(some, len(periods)), (some[:, None] + periods).ravel()
        for offset in range(0, octave, octave // FIRST_OCTAVE):
            inside = later + offset < len(words)
            start, later = start[inside], later[inside]
            same = words[start + offset] == words[later + offset]
            start, later = start[same], later[same]
            if not len(start):
                break
        found.append(np.unique(start))
    return np.concatenate(found) if found else starts


def tiles(words: np.ndarray) -> list[dict]:
    """The tiles of a text that may hold a part of a run."""
    out = []
    for octave in octaves(len(words)):
        for boundary in repeating_blocks(words, octave).tolist():
            start = max(0, boundary - octave)
            out.append({
                "octave": octave, "start": start, "boundary": boundary - start,
                "words": words[start : boundary + 4 * octave],
            })
    return out


def z_function(values: list[int]) -> list[int]:
    """For every place, how many values from there on equal those from the beginning on."""
    n = len(values)
    out, left, right = [n] + [0] * (n - 1), 0, 0
    for i in range(1, n):
        k = min(right - i, out[i - left]) if i < right else 0
        if i + k >= right:
            while i + k < n and values[k] == values[i + k]:
                k += 1
            left, right = i, i + k
        out[i] = k
    return out


def fragments(words: list[int], boundary: int, octave: int) -> list[tuple[int, int, int]]:
    """(start, end, period) of the tile's stretches around the boundary that last at least two periods.

    A period that is a multiple of a smaller one with the same stretch is left out.
    """
    n = len(words)
    forwards = z_function(words[boundary:])
    before = words[boundary - 1 :: -1] if boundary else []
    backwards = z_function([*before, -1, *words[::-1]])
    seen, out = set(), []
    for period in range(1, min(2 * octave, n - boundary)):
        # Seen backwards, the place before the boundary and one period on lies here.
        left = backwards[boundary + 1 + n - boundary - period] if boundary else 0
        right = forwards[period]
        if left + right < period:
            continue
        stretch = (boundary - left, boundary + period + right)
        if stretch not in seen and (period >= octave or octave == FIRST_OCTAVE):
            out.append((*stretch, period))
        seen.add(stretch)
    return out


def _tiles_of(texts: pa.Array) -> list[pa.Array]:
    words, begin = split_words(texts)
    codes = words.dictionary_encode().indices.to_numpy(False)
    made = [tiles(codes[a:b]) for a, b in zip(begin[:-1], begin[1:])]
    return [pa.array(made, pa.list_(pa.struct([
        ("octave", pa.int32()), ("start", pa.int64()), ("boundary", pa.int32()), ("words", pa.list_(pa.int32())),
    ])))]


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, found = [], []
        columns = [batch.column(k).to_pylist() for k in range(1, 5)]
        for row, (octave, start, boundary, words) in enumerate(zip(*columns)):
            for a, b, period in fragments(words, boundary, octave):
                rows.append(row)
                found.append((start + a, start + b, period))
        made = np.array(found, dtype=np.int64).reshape(-1, 3)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(rows, pa.int64())), *(pa.array(made[:, k]) for k in range(3))],
            ["key", "start", "end", "period"],
        )


def _stitched(found: DataFrame) -> DataFrame:
    """Runs from fragments: those of one period that overlap by a period or more belong to the same run."""
    order = Window.partitionBy("key", "period").orderBy("start", "end")
    earlier = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("start") > earlier - F.col("period"), F.lit(True))
    return (
        found.withColumn("apart", apart)
        .withColumn("run", F.count_if("apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("key", "period", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .select("key", "start", (F.col("end") - F.col("start")).alias("length"), "period")
        .where(F.col("length") >= F.greatest(F.lit(MIN_WORDS), MIN_PERIODS * F.col("period")))
    )


def _without_repeats(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """The texts' words joined by single spaces, without those that a run only repeats."""
    words, begin = split_words(texts)
    change = np.zeros(len(words) + 1, dtype=np.int64)
    lengths = pc.fill_null(pc.list_value_length(runs), 0).to_numpy(False)
    flat = runs.flatten()
    first = np.repeat(begin[:-1], lengths)
    start, length, period = (flat.field(k).to_numpy(False) for k in range(3))
    np.add.at(change, first + start + period, 1)
    np.add.at(change, first + start + length, -1)
    kept = np.cumsum(change)[:-1] == 0
    offsets = np.concatenate([[0], np.cumsum(kept)])[begin]
    lists = pa.LargeListArray.from_arrays(pa.array(offsets), words.filter(pa.array(kept)))
    return pc.binary_join(lists, pa.scalar(" ", pa.large_string())).cast(pa.string())


def periodic_runs(docs: DataFrame, carry: list[str], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find all runs in every whole text, and the text without what they repeat.

    Returns ``document`` (a struct of the columns in ``carry``), ``runs`` (an
    array of ``start``, ``length`` and smallest ``period`` in words, by start
    and then period) and ``collapsed``: the words, joined by single spaces, that
    lie in no run or in the first period of every run that holds them. A run has
    at least ``MIN_WORDS`` words and ``MIN_PERIODS`` periods. A null or empty
    text has no runs and collapses to an empty one; repeated rows each get their
    result; identifiers may be null. An empty table gives an empty result.
    """
    text = F.coalesce(docs[f"`{text_column}`"].cast("string"), F.lit(""))
    # Rows that share both parts of the key have the same text, so they may share their runs.
    rows = docs.select(
        F.struct(*[docs[f"`{c}`"] for c in carry]).alias("carried"),
        F.struct(docs[f"`{id_column}`"].alias("id"), F.xxhash64(text).alias("hash")).alias("key"),
        text.alias("text"),
    )
    tiled = map_texts(rows, "text", ["key"], lambda: _tiles_of, StructType([StructField("tiles", TILES)]))
    tiled = tiled.select(F.col("document.key").alias("key"), F.inline("tiles"))
    key_type = tiled.schema["key"].dataType
    schema = StructType([StructField("key", key_type), *(StructField(c, LongType()) for c in ("start", "end", "period"))])
    found = tiled.repartition("key", "octave", "start").mapInArrow(_solve, schema)
    run = F.struct("start", "length", "period")
    runs = stored(_stitched(found).groupBy("key").agg(F.sort_array(F.collect_list(run)).alias("runs")), "periodic-runs")
    total = runs.agg(F.sum(F.size("runs"))).first()[0] or 0

    same = (F.col("key.id").eqNullSafe(F.col("of.id"))) & (F.col("key.hash") == F.col("of.hash"))
    joined = rows.join(small_enough(runs.withColumnRenamed("key", "of"), total), same, "left")
    runs_type = runs.schema["runs"].dataType
    joined = joined.select("carried", F.coalesce("runs", F.array().cast(runs_type)).alias("runs"), "text")

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            document, runs_of, texts = batch.columns
            yield pa.RecordBatch.from_arrays(
                [document, runs_of, _without_repeats(texts, runs_of)], ["document", "runs", "collapsed"]
            )

    fields = [StructField("document", joined.schema["carried"].dataType), StructField("runs", runs_type)]
    return joined.mapInArrow(collapse, StructType([*fields, StructField("collapsed", StringType())]))


def strongest(runs: Column) -> Column:
    """The run with most periods; of equal ones the first, then the one with the smallest period."""
    none = F.get(runs, F.lit(0))
    return F.aggregate(
        runs, none, lambda best, r: F.when(r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best)
    )
