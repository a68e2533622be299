"""Structured Streaming jobs that keep monthly closes, the economic snapshot and the
score metrics report current as raw rows arrive.

Each job reads its raw table as a file stream (any number of files, in any
micro-batch split) and handles every micro-batch in ``foreachBatch``:
invalid rows go to a quarantine partition of that batch, valid rows are
merged by key into partitioned state tables, and only the output rows that
changed are rewritten. Progress lives in the stream checkpoint, and every
merge is idempotent, so a restart after a stop (or a replayed micro-batch)
neither loses nor double-counts rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.config import PanelSpec
from panelforge.operators import metrics as M
from panelforge.operators.macro_ops import forward_fill, month_snapshot, outer_align
from panelforge.operators.resample import closes_of, month_close_winners
from panelforge.plans.incremental import SERIES_STATE_SCHEMA, merge_series, read_series, series_updates
from panelforge.plans.refresh import CLOSE_STATE_SCHEMA
from panelforge.sources.macro import macro_rejects, parse_observations
from panelforge.sources.quotes import classify_quotes, quote_rejects, valid_quotes
from panelforge.sources.tables import MACRO_OBSERVATIONS_SCHEMA, MODEL_SCORES_SCHEMA, PRICE_QUOTES_SCHEMA
from panelforge.streaming.state import read_or_empty, upsert_partitions

SCORE_WINNER = T.StructType(
    [
        T.StructField("scored_at", T.TimestampNTZType()),
        T.StructField("score_id", T.LongType()),
        T.StructField("prob_up", T.DoubleType()),
    ]
)

SCORE_STATE_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("month_end", T.DateType()),
        T.StructField("w", SCORE_WINNER),
        T.StructField("run_id", T.IntegerType()),
    ]
)

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("precision", T.DoubleType()),
        T.StructField("recall", T.DoubleType()),
        T.StructField("f1", T.DoubleType()),
        T.StructField("roc_auc", T.DoubleType()),
        T.StructField("pred_0", T.LongType()),
        T.StructField("pred_1", T.LongType()),
        T.StructField("run_id", T.IntegerType()),
    ]
)


def _max_merge(key: list[str], extra: list[str]):
    """Merge keeping the greater winner struct per key: replaying a batch changes nothing."""

    def merge(old: DataFrame, new: DataFrame) -> DataFrame:
        o, n = old.alias("o"), new.alias("n")
        j = o.join(n, key, "full")
        return j.select(*key, F.greatest(F.col("o.w"), F.col("n.w")).alias("w"), *extra)

    return merge


def _quarantine(rejects: DataFrame, path: str, batch_id: int) -> None:
    (
        rejects.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def _run(spark: SparkSession, stream: DataFrame, handler, checkpoint: str, max_files: int | None) -> None:
    """Drain the stream to its current end with ``availableNow``, then stop."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()


def _source(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


# -- month-end closes -------------------------------------------------------------


def month_close_stream(
    spark: SparkSession, quotes_path: str, instruments: DataFrame, store: str, max_files: int | None = None
) -> DataFrame:
    """Month-end closes maintained from a quote file stream; returns the output table.

    The close of a month is the winning quote of its latest trading day; the
    winner struct (trade_date, quote_ts, loaded_at, quote_id, adj_close) is a
    plain max per (ticker, month), so late and restated rows fold in by key.
    """
    instruments = instruments.select("ticker").distinct().persist()

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = classify_quotes(batch, instruments)
        _quarantine(quote_rejects(classified), f"{store}/quote_rejects", batch_id)
        valid = valid_quotes(classified)
        updates = month_close_winners(valid).withColumn("month_year", F.year("month_end"))
        upsert_partitions(
            spark,
            f"{store}/month_close",
            updates,
            "month_year",
            CLOSE_STATE_SCHEMA,
            _max_merge(["ticker", "month_end", "month_year"], []),
        )

    _run(spark, _source(spark, quotes_path, PRICE_QUOTES_SCHEMA, max_files), handle, f"{store}/_checkpoint", max_files)
    return closes_of(read_or_empty(spark, f"{store}/month_close", CLOSE_STATE_SCHEMA))


# -- economic snapshot ------------------------------------------------------------

SNAPSHOT_SCHEMA = T.StructType(
    [T.StructField("month_end", T.DateType())]
    + [T.StructField(c, T.DoubleType()) for c in PanelSpec().macro_columns]
    + [T.StructField("snap_year", T.IntegerType())]
)


def macro_snapshot_stream(
    spark: SparkSession, obs_path: str, store: str, spec: PanelSpec = PanelSpec(), max_files: int | None = None
) -> DataFrame:
    """Monthly economic snapshot maintained from an observation file stream.

    Revisions merge into the typed series table by key; the snapshot is then
    recomputed from that table (a fixed-size daily calendar) and only the
    years whose months changed are rewritten in the output table.
    """
    cols = spec.macro_columns

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_observations(batch)
        _quarantine(macro_rejects(parsed), f"{store}/macro_rejects", batch_id)
        upsert_partitions(
            spark, f"{store}/series_state", series_updates(parsed), "obs_year", SERIES_STATE_SCHEMA, merge_series(batch_id)
        )
        series = read_series(spark, store)
        fresh = month_snapshot(forward_fill(outer_align(series, spec.macro_series), cols), cols)
        fresh = fresh.withColumn("snap_year", F.year("month_end")).checkpoint(eager=True)
        stored = read_or_empty(spark, f"{store}/snapshot", SNAPSHOT_SCHEMA)
        diff = (
            fresh.alias("f")
            .join(stored.alias("s"), ["month_end", "snap_year"], "full")
            .where(~F.struct(*[F.col(f"f.{c}") for c in cols]).eqNullSafe(F.struct(*[F.col(f"s.{c}") for c in cols])))
            .select("snap_year")
            .distinct()
        )
        changed = fresh.join(diff, "snap_year", "left_semi")
        upsert_partitions(spark, f"{store}/snapshot", changed, "snap_year", SNAPSHOT_SCHEMA, lambda old, new: new)

    _run(spark, _source(spark, obs_path, MACRO_OBSERVATIONS_SCHEMA, max_files), handle, f"{store}/_checkpoint", max_files)
    return read_or_empty(spark, f"{store}/snapshot", SNAPSHOT_SCHEMA).drop("snap_year")


# -- score metrics ----------------------------------------------------------------


def score_metrics_stream(
    spark: SparkSession, scores_path: str, split_rows: DataFrame, store: str, max_files: int | None = None
) -> DataFrame:
    """Per-run, per-split metrics kept current while scores arrive on a file stream.

    Later scores replace earlier ones by key in the score state (partitioned
    by run); the runs a batch touches are then re-evaluated in full, exact
    AUC included, and only their report partitions are rewritten.
    """
    labels = split_rows.select("ticker", "month_end", "split", "target")

    def handle(batch: DataFrame, batch_id: int) -> None:
        updates = (
            batch.where(F.col("prob_up").isNotNull())
            .groupBy("run_id", "ticker", "month_end")
            .agg(F.max(F.struct("scored_at", "score_id", "prob_up")).alias("w"))
            .persist()
        )
        upsert_partitions(
            spark,
            f"{store}/score_state",
            updates,
            "run_id",
            SCORE_STATE_SCHEMA,
            _max_merge(["ticker", "month_end", "run_id"], []),
        )
        runs = updates.select("run_id").distinct()
        state = read_or_empty(spark, f"{store}/score_state", SCORE_STATE_SCHEMA).join(runs, "run_id", "left_semi")
        scored = state.join(labels, ["ticker", "month_end"]).select(
            "run_id",
            "split",
            "target",
            F.col("w.prob_up").alias("prob_up"),
            F.when(F.col("w.prob_up") > 0.5, 1).otherwise(0).cast("int").alias("prediction"),
        )
        report = M.evaluate(scored, ["run_id", "split"], "prob_up").withColumnRenamed("split", "dataset")
        upsert_partitions(spark, f"{store}/report", report, "run_id", REPORT_SCHEMA, lambda old, new: new)
        updates.unpersist()

    _run(spark, _source(spark, scores_path, MODEL_SCORES_SCHEMA, max_files), handle, f"{store}/_checkpoint", max_files)
    out = read_or_empty(spark, f"{store}/report", REPORT_SCHEMA)
    return out.select("run_id", *[f.name for f in REPORT_SCHEMA.fields if f.name != "run_id"])
