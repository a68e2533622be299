"""Chronological split and standardization with training statistics only.

Statistics of the dense features come from one global aggregate over the
training rows; the few resulting numbers (a mean and a scale per feature)
go to the driver and back into the plan as literals, so scaling every split
is a single projection with no join. Indicator features are never
materialized: their statistics follow from per-level row counts.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def split_label(date_col: str, ranges: tuple[tuple[str, dt.date, dt.date], ...]) -> Column:
    """Name of the first inclusive range holding the date, NULL outside all of them."""
    expr = None
    for name, lo, hi in ranges:
        cond = F.col(date_col).between(F.lit(lo), F.lit(hi))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def chronological_split(panel: DataFrame, ranges, date_col: str = "month_end") -> DataFrame:
    """Panel rows inside a range, tagged with their split; other rows are dropped."""
    return panel.withColumn("split", split_label(date_col, ranges)).where(F.col("split").isNotNull())


STATS_SCHEMA = T.StructType(
    [
        T.StructField("feature_index", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("scale", T.DoubleType()),
    ]
)


def dense_stats(train: DataFrame, features: list[str]) -> list[tuple[str, float | None, float | None]]:
    """(feature, mean, scale) per dense feature over the training rows.

    Scale is the population standard deviation, or 1 for a column whose
    training values are all equal (detected by min == max, not by a tiny
    deviation), so held-out values still shift by the mean.
    """
    aggs = []
    for i, f in enumerate(features):
        aggs += [
            F.avg(f).alias(f"m{i}"),
            F.stddev_pop(f).alias(f"s{i}"),
            (F.min(f) == F.max(f)).alias(f"c{i}"),
        ]
    row = train.agg(*aggs).first()
    out = []
    for i, f in enumerate(features):
        mean, sd, const = row[f"m{i}"], row[f"s{i}"], row[f"c{i}"]
        scale = 1.0 if const else sd
        out.append((f, mean, scale))
    return out


def indicator_stats(train: DataFrame, levels: DataFrame, first_index: int) -> DataFrame:
    """Mean and population scale of each level's 0/1 indicator over training rows.

    The share p of training rows at a level is its mean; the population
    deviation is sqrt(p (1 - p)), and 1 when p is 0 or 1. Level 0 has no
    indicator. Only the training row count reaches the driver.
    """
    n_train = train.count()
    counts = train.groupBy("level_index").agg(F.count(F.lit(1)).alias("_n"))
    p = F.coalesce(F.col("_n"), F.lit(0)) / F.lit(float(n_train)) if n_train else F.lit(None).cast("double")
    scale = F.when((F.col("mean") == 0) | (F.col("mean") == 1), F.lit(1.0)).otherwise(
        F.sqrt(F.col("mean") * (F.lit(1.0) - F.col("mean")))
    )
    return (
        levels.where(F.col("level_index") > 0)
        .join(counts, "level_index", "left")
        .select(
            (F.col("level_index") + F.lit(first_index - 1)).cast("int").alias("feature_index"),
            "feature",
            p.cast("double").alias("mean"),
        )
        .withColumn("scale", scale.cast("double"))
    )


def scaler_stats(
    spark: SparkSession, train: DataFrame, dense_features: list[str], levels: DataFrame
) -> tuple[DataFrame, list[tuple[str, float | None, float | None]]]:
    """Statistics of every feature, dense then indicators, and the dense ones as values."""
    dense = dense_stats(train, dense_features)
    head = spark.createDataFrame([(i + 1, f, m, s) for i, (f, m, s) in enumerate(dense)], STATS_SCHEMA)
    tail = indicator_stats(train, levels, len(dense_features) + 1)
    return head.unionByName(tail), dense


def _lit_or_null(x: float | None) -> Column:
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return F.lit(None).cast("double")
    return F.lit(float(x))


def scaled_array(stats: list[tuple[str, float | None, float | None]]) -> Column:
    """Array of ``(x - mean) / scale`` over the dense features, in feature order."""
    return F.array(*[((F.col(f) - _lit_or_null(m)) / _lit_or_null(s)) for f, m, s in stats])


def unscaled_array(features: list[str]) -> Column:
    return F.array(*[F.col(f).cast("double") for f in features])
