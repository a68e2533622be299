"""Writing and reading back stored tables and reports.

Tables are written by the executors in parallel with ``mode("overwrite")``,
so a rerun replaces the earlier version instead of appending to it. Reports
are the only outputs coalesced to one file, and only because they are small
by construction (one row per model run or split).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Store ``df`` at ``path``, replacing any earlier version; CSV gets a header row."""
    w = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        w = w.option("header", True)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def read_back(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a stored table with the column names it was stored with and declared types.

    For CSV the header supplies the names; columns are then cast to ``schema``
    by name, so a reordered file still binds every column correctly.
    """
    if fmt == "csv":
        raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
        return raw.select(*[raw[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    df = spark.read.format(fmt).load(path)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def write_report(df: DataFrame, path: str, sort_by: list) -> None:
    """One header-bearing CSV file, rows in ``sort_by`` order, replacing the old one.

    Doubles are written with Java's shortest round-trip form, so values read
    back equal; NULLs are written as empty fields and read back as NULL.
    """
    (
        df.coalesce(1)
        .sortWithinPartitions(*sort_by)
        .write.mode("overwrite")
        .option("header", True)
        .csv(path)
    )


def write_sorted(df: DataFrame, path: str, sort_by: list) -> None:
    """CSV files with headers, written in parallel, whose name order gives the rows in ``sort_by`` order."""
    write_table(df.orderBy(*sort_by), path, fmt="csv")
