"""Declared schemas of the raw inputs and scans that use them.

Reading with a declared schema (not inference) keeps the types stable when a
delivery is empty or a column is all null, and lets Parquet prune columns and
push filters into the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PRICE_QUOTES_SCHEMA = T.StructType(
    [
        T.StructField("quote_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("quote_ts", T.TimestampNTZType()),
        T.StructField("source", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

INSTRUMENTS_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("instrument_name", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("listed_on", T.DateType()),
        T.StructField("delisted_on", T.DateType()),
        T.StructField("is_benchmark", T.BooleanType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

MACRO_OBSERVATIONS_SCHEMA = T.StructType(
    [
        T.StructField("obs_id", T.LongType()),
        T.StructField("series_code", T.StringType()),
        T.StructField("obs_date", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("published_at", T.TimestampNTZType()),
    ]
)

MACRO_SERIES_SCHEMA = T.StructType(
    [
        T.StructField("series_code", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("units", T.StringType()),
        T.StructField("frequency", T.StringType()),
        T.StructField("notes", T.StringType()),
    ]
)

MODEL_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("score_id", T.LongType()),
        T.StructField("run_id", T.IntegerType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("month_end", T.DateType()),
        T.StructField("prob_up", T.DoubleType()),
        T.StructField("scored_at", T.TimestampNTZType()),
    ]
)

SCHEMAS = {
    "price_quotes": PRICE_QUOTES_SCHEMA,
    "instruments": INSTRUMENTS_SCHEMA,
    "macro_observations": MACRO_OBSERVATIONS_SCHEMA,
    "macro_series": MACRO_SERIES_SCHEMA,
    "model_scores": MODEL_SCORES_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one raw input table of ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def arrived_before(rows: DataFrame, time_column: str, time: dt.datetime | None) -> DataFrame:
    """Rows that had arrived before ``time``, a filter that reaches the scan; None keeps all."""
    return rows if time is None else rows.where(F.col(time_column) < F.lit(time))


class Tables:
    """The raw inputs of one folder, scanned lazily by name."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    @property
    def price_quotes(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "price_quotes")

    @property
    def instruments(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "instruments")

    @property
    def macro_observations(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "macro_observations")

    @property
    def macro_series(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "macro_series")

    @property
    def model_scores(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "model_scores")
