"""How far the distribution of values moves between groups of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Values equal to this many decimals count as equal.
VALUE_DECIMALS = 9


def ks_distance(rows: DataFrame, columns: list[str], group: str, base: str, others: list[str]) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov distance of each column between ``base`` and every other group.

    Returns ``feature``, ``dataset`` and ``ks_distance`` for every column and
    other group; the distance is NULL where either has no values. It is exact:
    rows are first counted per distinct value, Spark deals the counts out by
    ranges of (column, value), and each range keeps the extremes of the gap
    between the two running shares, to which the earlier ranges' sum is added.
    """
    groups = [base, *others]
    counts = [f"n{k}" for k in range(len(groups))]
    rounded = [F.round(F.col(f"`{c}`").cast("double"), VALUE_DECIMALS).alias(c) for c in columns]
    values = (
        rows.where(F.col(group).isin(groups))
        .select(F.col(group).alias("dataset"), *rounded)
        .unpivot(["dataset"], [F.col(f"`{c}`") for c in columns], "feature", "value")
        .where(F.col("value").isNotNull())
    )
    per_value = values.groupBy("feature", "value").agg(
        *[F.count_if(F.col("dataset") == g).alias(n) for g, n in zip(groups, counts)]
    )
    totals = per_value.groupBy("feature").agg(*[F.sum(n).alias(f"{n}_all") for n in counts])
    ranges = (
        per_value.join(F.broadcast(totals), "feature")  # one row per column
        .repartitionByRange("feature", "value")
        .withColumn("range", F.spark_partition_id())
    )
    upto = Window.partitionBy("feature", "range").orderBy("value")

    def share(n: str) -> Column:
        return F.sum(n).over(upto) / F.nullif(F.col(f"{n}_all"), F.lit(0))

    gaps = ranges.select("feature", "range", "value", *[(share("n0") - share(n)).alias(n) for n in counts[1:]])
    pieces = gaps.groupBy("feature", "range").agg(
        F.array(*[
            F.struct(F.lit(g).alias("dataset"), F.max(n).alias("high"), F.min(n).alias("low"), F.max_by(n, "value").alias("last"))
            for g, n in zip(others, counts[1:])
        ]).alias("pieces")
    )
    earlier = Window.partitionBy("feature", "dataset").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("last").over(earlier), F.lit(0.0))
    found = (
        pieces.select("feature", "range", F.inline("pieces"))
        .withColumn("gap", F.greatest(F.abs(before + F.col("high")), F.abs(before + F.col("low"))))
        .groupBy("feature", "dataset")
        .agg(F.max("gap").alias("ks_distance"))
    )
    wanted = rows.sparkSession.createDataFrame([(c, g) for c in columns for g in others], "feature string, dataset string")
    return wanted.join(found, ["feature", "dataset"], "left")
