"""Exact duplicates by sorting whole texts.

Splitters sampled from the texts cut their sorted order into ranges of similar
size. Each range is sorted on its own (Spark spills what does not fit), which
puts equal texts side by side; comparing neighbours finds the runs of equal
texts. Texts are ordered by their beginning, then by a hash of the whole text,
then by identifier: a text that fills many ranges is spread over them like any
other rows, and each splitter separates copies of one text only, however many
texts begin alike. The separated runs are joined afterwards.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelforge.llm.tables import read_table, stored

# Code points of a text that a splitter keeps; texts that agree on these are told apart by their hash.
SPLITTER_CHARS = 64
# Sampled rows for each range: enough that ranges differ little in size.
SAMPLES_PER_RANGE = 50


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only."""
    ascii_only = F.octet_length(text) == F.char_length(text)  # then lower() does the same, faster
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def _splitters(keys: DataFrame, ranges: int) -> list:
    """At most ``ranges`` - 1 keys that cut a sample of ``keys`` into equal parts, in order."""
    wanted = ranges * SAMPLES_PER_RANGE
    fraction = min(1.0, 1.5 * wanted / max(1, keys.count()))
    sample = [row["key"] for row in keys.sample(fraction, seed=7).orderBy("key").limit(3 * wanted).collect()]
    step = max(1, len(sample) // ranges)
    return sample[step::step][: ranges - 1]


def _range_of(key: Column, splitters: Column, count: int) -> Column:
    """How many of the sorted splitters are not above ``key``, by binary search."""
    steps = [1 << k for k in reversed(range(count.bit_length()))]
    return F.aggregate(
        F.array(*[F.lit(s) for s in steps]),
        F.lit(0),
        lambda low, step: F.when(F.get(splitters, low + step - 1) <= key, low + step).otherwise(low),
    )


def in_ranges(rows: DataFrame, text: Column, ranges: int) -> DataFrame:
    """Add ``range`` to rows with an ``id``; fewer texts than there are ranges have copies in more than one."""
    key = F.struct(
        lower_ascii(F.substring(text, 1, SPLITTER_CHARS)).alias("head"), F.xxhash64(lower_ascii(text)).alias("hash"), F.col("id")
    )
    found = _splitters(rows.select(key.alias("key")), ranges)
    if not found:
        return rows.withColumn("range", F.lit(0))
    id_type = rows.schema["id"].dataType.simpleString()
    literal = F.array(*[
        F.struct(F.lit(s["head"]).alias("head"), F.lit(s["hash"]).cast("bigint").alias("hash"), F.lit(s["id"]).cast(id_type).alias("id"))
        for s in found
    ])
    # Within an array the key is computed once, not again for each step of the search.
    return rows.withColumn("range", F.transform(F.array(key), lambda k: _range_of(k, literal, len(found)))[0])


def equal_texts(
    docs: DataFrame,
    carry: list[str],
    id_column: str = "doc_id",
    text_column: str = "text",
    keep: str = "smallest",
) -> DataFrame:
    """Group rows whose texts are equal after lower-casing A-Z.

    Returns one row per input row: ``document`` (a struct of the columns in
    ``carry``), ``keep_id`` (the smallest or largest identifier of the group),
    ``group_size``, ``kept`` (true for exactly one row of a group) and
    ``text_sha256``. A null text counts as empty. A row without identifier is
    kept only if no row of its group has one, and then ``keep_id`` is null; of
    rows that repeat both text and identifier one is kept. An empty table gives
    an empty result.
    """
    spark = docs.sparkSession
    order = F.desc_nulls_last if keep == "largest" else F.asc_nulls_last
    ranges = 2 * max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    raw = docs[f"`{text_column}`"].cast("string").alias("raw")
    rows = docs.select(
        F.struct(*[docs[f"`{c}`"] for c in carry]).alias("document"),
        docs[f"`{id_column}`"].alias("id"),
        *([] if text_column in carry else [raw]),
    )
    carried = F.col(f"document.`{text_column}`").cast("string")
    text = F.coalesce(carried if text_column in carry else F.col("raw"), F.lit(""))
    rows = in_ranges(rows, text, ranges)

    # One exchange, by range; within it the sort leaves equal texts adjacent and each run in keeping order.
    run = Window.partitionBy("range", "text")
    runs = stored(
        rows.repartition(ranges, "range")
        .withColumn("text", lower_ascii(text))
        .withColumn("place", F.row_number().over(run.orderBy(order("id"))))
        .withColumn("run_keep", F.first("id").over(run.orderBy(order("id"))))
        .withColumn("run_size", F.count("*").over(run.orderBy(order("id")).rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing)))
        .select("document", "range", "place", "run_keep", "run_size",
                F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256")),
        "equal-texts",
    )
    # One row for each text that splitters separate: no more than there are splitters, so broadcasting them is safe.
    best = F.min_by if keep == "smallest" else F.max_by
    split = (
        runs.filter("place = 1")
        .groupBy("text_sha256")
        .agg(
            F.coalesce(best(F.struct("run_keep", "range"), "run_keep"),
                       F.min(F.struct("run_keep", "range"))).alias("best"),
            F.sum("run_size").alias("whole_size"),
            F.count("*").alias("runs"),
        )
        .filter("runs > 1")
        .drop("runs")
    )
    return runs.join(F.broadcast(split), "text_sha256", "left").select(
        "document",
        F.when(F.col("best").isNull(), F.col("run_keep")).otherwise(F.col("best.run_keep")).alias("keep_id"),
        F.coalesce("whole_size", "run_size").alias("group_size"),
        ((F.col("place") == 1) & (F.col("best").isNull() | (F.col("best.range") == F.col("range")))).alias("kept"),
        "text_sha256",
    )


def drop_equal_texts(docs: DataFrame, keep: str = "largest") -> DataFrame:
    """``docs`` with one row of each group of equal texts, in all its columns."""
    return equal_texts(docs, docs.columns, keep=keep).filter("kept").select("document.*")


def equal_texts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the equal document that stays and the size of its group."""
    found = equal_texts(read_table(spark, tables_dir, "documents"), ["doc_id"], keep="largest")
    return found.select("document.doc_id", "keep_id", "group_size", "kept", "text_sha256")
