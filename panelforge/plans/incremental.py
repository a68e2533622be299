"""Incremental maintenance of the daily price table and the series table.

An initial load takes every row that arrived before a cut-off time; later
rows arrive in batches in time order and are merged by key into the stored
tables. A batch's reach is written down before it is merged and again after, so
a restart repeats an unfinished batch exactly and skips finished ones, and
merging a batch twice leaves the tables unchanged. Invalid rows of each batch
go to a quarantine partition of their own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.functions import month_end
from panelforge.session import new_run_folder
from panelforge.sources.macro import macro_rejects, parse_observations
from panelforge.sources.quotes import classify_quotes, quote_rejects, valid_quotes
from panelforge.sources.tables import Tables
from panelforge.streaming.state import BatchLog, merge_batches, read_or_empty, upsert_partitions

QUOTE_CUTOFF = dt.datetime(2025, 7, 1)
MACRO_CUTOFF = dt.datetime(2025, 1, 1)

QUOTE_WINNER = T.StructType(
    [
        T.StructField("quote_ts", T.TimestampNTZType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("quote_id", T.LongType()),
        T.StructField("adj_close", T.DoubleType()),
    ]
)

DAILY_STATE_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("w", QUOTE_WINNER),
        T.StructField("n_quotes", T.LongType()),
        T.StructField("last_batch", T.LongType()),
        T.StructField("trade_month", T.DateType()),
    ]
)

SERIES_WINNER = T.StructType(
    [
        T.StructField("published_at", T.TimestampNTZType()),
        T.StructField("obs_id", T.LongType()),
        T.StructField("value_num", T.DoubleType()),
    ]
)

SERIES_STATE_SCHEMA = T.StructType(
    [
        T.StructField("series_code", T.StringType()),
        T.StructField("obs_date", T.DateType()),
        T.StructField("w", SERIES_WINNER),
        T.StructField("last_batch", T.LongType()),
        T.StructField("obs_year", T.IntegerType()),
    ]
)


def quarantine(rejects: DataFrame, batch_id: int, path: str) -> None:
    """Store a batch's invalid rows in a partition of their own, in place of an earlier try's."""
    (
        rejects.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


# -- daily prices ---------------------------------------------------------------


def daily_updates(valid: DataFrame) -> DataFrame:
    """One batch's validated quotes reduced per (ticker, trade_date), ready to merge."""
    return valid.groupBy("ticker", "trade_date").agg(
        F.max(F.struct("quote_ts", "loaded_at", "quote_id", "adj_close")).alias("w"),
        F.countDistinct("quote_id").alias("n_quotes"),
    ).withColumn("trade_month", month_end("trade_date"))


def merge_daily(batch: int):
    """Merge for the daily table: later winner replaces, distinct quote counts add up.

    A quote_id arrives in exactly one batch (copies share their load time), so
    adding per-batch distinct counts gives the distinct count over all rows.
    """

    def merge(old: DataFrame, new: DataFrame) -> DataFrame:
        o, n = old.alias("o"), new.alias("n")
        j = o.join(n, ["ticker", "trade_date", "trade_month"], "full")
        done = F.coalesce(F.col("o.last_batch") >= F.lit(batch), F.lit(False))
        has_new = F.col("n.w").isNotNull()
        return j.select(
            "ticker",
            "trade_date",
            F.when(done, F.col("o.w")).otherwise(F.greatest(F.col("o.w"), F.col("n.w"))).alias("w"),
            F.when(done | ~has_new, F.col("o.n_quotes"))
            .otherwise(F.coalesce(F.col("o.n_quotes"), F.lit(0)) + F.col("n.n_quotes"))
            .alias("n_quotes"),
            F.when(done | ~has_new, F.col("o.last_batch")).otherwise(F.lit(batch)).cast("bigint").alias("last_batch"),
            "trade_month",
        )

    return merge


def merge_quote_batch(spark: SparkSession, store: str, batch_id: int, quotes: DataFrame, instruments: DataFrame) -> None:
    """Quarantine a batch's invalid quotes and upsert its valid ones into the daily table."""
    classified = classify_quotes(quotes, instruments)
    quarantine(quote_rejects(classified), batch_id, f"{store}/quote_rejects")
    updates = daily_updates(valid_quotes(classified))
    upsert_partitions(spark, f"{store}/daily_state", updates, "trade_month", DAILY_STATE_SCHEMA, merge_daily(batch_id))


def read_daily(spark: SparkSession, store: str) -> DataFrame:
    """The stored daily price table in the layout of the one-shot ingest."""
    s = read_or_empty(spark, f"{store}/daily_state", DAILY_STATE_SCHEMA)
    return s.select("ticker", "trade_date", F.col("w.adj_close").alias("adj_close"), "n_quotes")


def run_quote_upsert(
    spark: SparkSession, tables_dir: str, store: str, cutoff: dt.datetime = QUOTE_CUTOFF, stop_after: int | None = None
) -> DataFrame:
    """Initial load before ``cutoff``, then monthly batches, resuming after the last logged one.

    ``stop_after`` ends the run after that batch id, as a stop would.
    """
    t = Tables(spark, tables_dir)

    def merge(batch_id: int, new: list[DataFrame]) -> None:
        merge_quote_batch(spark, store, batch_id, new[0], t.instruments)

    merge_batches(BatchLog(spark, f"{store}/_batches"), [(t.price_quotes, "loaded_at")], cutoff, merge, stop_after)
    return read_daily(spark, store)


def quote_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily price table built by an initial load and monthly merges of later loads."""
    return run_quote_upsert(spark, tables_dir, new_run_folder(spark, "quote_upsert"))


# -- series values --------------------------------------------------------------


def series_updates(parsed: DataFrame) -> DataFrame:
    return (
        parsed.where(F.col("obs_date_parsed").isNotNull())
        .groupBy("series_code", F.col("obs_date_parsed").alias("obs_date"))
        .agg(F.max(F.struct("published_at", "obs_id", "value_num")).alias("w"))
        .withColumn("obs_year", F.year("obs_date"))
    )


def merge_series(batch: int):
    """Merge for the series table: the later revision wins; the max makes reruns harmless."""

    def merge(old: DataFrame, new: DataFrame) -> DataFrame:
        o, n = old.alias("o"), new.alias("n")
        j = o.join(n, ["series_code", "obs_date", "obs_year"], "full")
        has_new = F.col("n.w").isNotNull()
        return j.select(
            "series_code",
            "obs_date",
            F.greatest(F.col("o.w"), F.col("n.w")).alias("w"),
            F.when(has_new, F.lit(batch)).otherwise(F.col("o.last_batch")).cast("bigint").alias("last_batch"),
            "obs_year",
        )

    return merge


def merge_macro_batch(spark: SparkSession, store: str, batch_id: int, obs: DataFrame) -> None:
    parsed = parse_observations(obs)
    quarantine(macro_rejects(parsed), batch_id, f"{store}/macro_rejects")
    upsert_partitions(
        spark, f"{store}/series_state", series_updates(parsed), "obs_year", SERIES_STATE_SCHEMA, merge_series(batch_id)
    )


def read_series(spark: SparkSession, store: str) -> DataFrame:
    s = read_or_empty(spark, f"{store}/series_state", SERIES_STATE_SCHEMA)
    return s.select(
        "series_code", "obs_date", F.col("w.value_num").alias("value"), F.col("w.published_at").alias("published_at")
    )


def run_macro_upsert(
    spark: SparkSession, tables_dir: str, store: str, cutoff: dt.datetime = MACRO_CUTOFF, stop_after: int | None = None
) -> DataFrame:
    """Initial load of rows published before ``cutoff``, then monthly batches of publications."""
    observations = Tables(spark, tables_dir).macro_observations

    def merge(batch_id: int, new: list[DataFrame]) -> None:
        merge_macro_batch(spark, store, batch_id, new[0])

    merge_batches(BatchLog(spark, f"{store}/_batches"), [(observations, "published_at")], cutoff, merge, stop_after)
    return read_series(spark, store)


def macro_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed series table built by an initial load and monthly merges of later publications."""
    return run_macro_upsert(spark, tables_dir, new_run_folder(spark, "macro_upsert"))

