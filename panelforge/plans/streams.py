"""Stream jobs over the raw tables of a folder, drained to the end of what is there.

Each job reads its raw table as a file stream; when the table is one file
the whole table arrives as one micro-batch, when it is a folder of files the
micro-batches follow the files. The result equals the batch job of the same
name, however the rows were split into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelforge.plans.evaluation import split_rows_of
from panelforge.session import new_run_folder
from panelforge.sources.sinks import write_table
from panelforge.sources.tables import Tables, table_path
from panelforge.streaming.feeds import macro_snapshot_stream, month_close_stream, score_metrics_stream
from panelforge.streaming.state import stream_source_path


def month_end_close_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-end closes maintained from the quote feed read as a stream."""
    store = new_run_folder(spark, "month_close_stream")
    src = stream_source_path(spark, table_path(tables_dir, "price_quotes"))
    return month_close_stream(spark, src, Tables(spark, tables_dir).instruments, store)


def macro_snapshot_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly economic snapshot maintained from observations read as a stream."""
    store = new_run_folder(spark, "macro_snapshot_stream")
    src = stream_source_path(spark, table_path(tables_dir, "macro_observations"))
    return macro_snapshot_stream(spark, src, store)


def score_metrics_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-run, per-split metrics report kept current as scores stream in."""
    store = new_run_folder(spark, "score_metrics_stream")
    write_table(split_rows_of(spark, tables_dir), f"{store}/split_rows")
    split_rows = spark.read.parquet(f"{store}/split_rows")
    src = stream_source_path(spark, table_path(tables_dir, "model_scores"))
    return score_metrics_stream(spark, src, split_rows, store)
