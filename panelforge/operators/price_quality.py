"""Checks of daily prices: values that stray from the days around them, and distribution events.

All windows are partitioned by ticker and ordered by day, so a partition holds
at most one row per trading day, whatever the number of instruments.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows on either side that a price is compared with.
NEIGHBOURS = 10
# Deviations from the median at which a price is suspicious; the second factor makes a median deviation comparable to a standard one.
LIMIT = 3 * 1.4826

# Relative difference up to which two ratios of adjusted to plain price count as equal.
RATIO_TOLERANCE = 0.001


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out only once for a row, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _median(ordered: Column) -> Column:
    """Of a sorted array without nulls; the mean of the two middle values when their number is even."""
    n = F.size(ordered)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def _median_and_deviation(prices: Column) -> Column:
    """``median_price`` of a sorted array, and ``median_deviation`` from it."""

    def both(median: Column) -> Column:
        distances = F.sort_array(F.transform(prices, lambda price: F.abs(price - median)))
        return F.struct(median.alias("median_price"), _once(distances, _median).alias("median_deviation"))

    return _once(_median(prices), both)


def suspicious_prices(daily: DataFrame) -> DataFrame:
    """Daily prices too far from the median of the rows around them, with that median and the median deviation.

    The measures come out of a generator, since Spark would copy a plain
    column's expression into the filter, and sort again for each mention.
    """
    around = Window.partitionBy("ticker").orderBy("trade_date").rowsBetween(-NEIGHBOURS, NEIGHBOURS)
    measures = _once(F.sort_array("around"), _median_and_deviation)
    return (
        daily.select("ticker", "trade_date", "adj_close", F.collect_list("adj_close").over(around).alias("around"))
        .select("ticker", "trade_date", "adj_close", F.inline(F.array(measures)))
        .where(F.abs(F.col("adj_close") - F.col("median_price")) > LIMIT * F.col("median_deviation"))
    )


def distribution_events(daily: DataFrame) -> DataFrame:
    """Days on which the ratio of ``adj_close`` to ``close`` steps to a new level, with the size of the step.

    An adjusted price takes out what a distribution or split did to the plain
    one, so each event leaves a lasting step in their ratio. A day counts only
    if the day before or after it has the same ratio: a single wrong price is no
    event, and neither is a change on the last day.
    """
    days = Window.partitionBy("ticker").orderBy("trade_date")

    def differs(other: Column) -> Column:
        return F.abs(other - F.col("ratio")) > RATIO_TOLERANCE * F.col("ratio")

    settled = (
        daily.select("ticker", "trade_date", (F.col("adj_close") / F.col("close")).alias("ratio"))
        .withColumn("before", F.lag("ratio").over(days))
        .withColumn("after", F.lead("ratio").over(days))
        .where(~differs(F.col("before")) | ~differs(F.col("after")))
    )
    return (
        settled.withColumn("earlier", F.lag(F.struct("trade_date", "ratio")).over(days))
        .where(F.abs(F.col("ratio") - F.col("earlier.ratio")) > RATIO_TOLERANCE * F.col("earlier.ratio"))
        .select(
            "ticker",
            "trade_date",
            F.col("earlier.trade_date").alias("previous_date"),
            (F.col("earlier.ratio") / F.col("ratio")).alias("factor"),
        )
    )
