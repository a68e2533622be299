"""Economic series delivered as one CSV file per series, with varying header layouts.

The date column is the one named ``DATE``, else ``observation_date`` (both
case-sensitive), else the first column; the value is the first other
column; any other column is dropped. Files are read one at a time, because a
single read over files with different headers binds columns by position and
would silently swap dates and values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.functions import parse_decimal, parse_iso_date

DATE_HEADERS = ("DATE", "observation_date")


def detect_columns(columns: list[str]) -> tuple[str, str]:
    """(date column, value column) of a delivered header."""
    date_col = next((c for c in DATE_HEADERS if c in columns), columns[0])
    value_col = next(c for c in columns if c != date_col)
    return date_col, value_col


def read_series_csv(spark: SparkSession, path: str, series: str) -> DataFrame:
    """One series file as typed (series, obs_date, value) rows; text is parsed, never inferred."""
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    date_col, value_col = detect_columns(raw.columns)
    return raw.select(
        F.lit(series).alias("series"),
        parse_iso_date(F.col(f"`{date_col}`")).alias("obs_date"),
        parse_decimal(F.col(f"`{value_col}`")).alias("value"),
    )


def read_series_files(spark: SparkSession, files: dict[str, str]) -> DataFrame:
    """All series files, keyed by series name, stacked by column name."""
    frames = [read_series_csv(spark, path, name) for name, path in sorted(files.items())]
    if not frames:
        return spark.createDataFrame([], "series string, obs_date date, value double")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
