"""Economic series: alignment on dates, forward fill and the monthly snapshot.

The macro tables have a fixed size (a handful of daily series over the
study's span), so the date-ordered fill runs as one ordered window over a
daily calendar; the panel only ever sees the month-sized snapshot, which is
small enough to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelforge.config import SPREAD_COLUMN

# 4-digit years bound any month calendar to 12 * 10000 rows.
MAX_MONTHS = 120_000


def outer_align(series_values: DataFrame, series: tuple[tuple[str, str], ...]) -> DataFrame:
    """One row per date any chosen series reports, one column per series.

    The pivot lists its values, so Spark needs no extra pass to find them.
    A row with a NULL value still makes its date present.
    """
    codes = [code for code, _ in series]
    wide = (
        series_values.where(F.col("series_code").isin(codes))
        .groupBy("obs_date")
        .pivot("series_code", codes)
        .agg(F.first("value"))
    )
    return wide.select("obs_date", *[F.col(code).alias(name) for code, name in series])


def forward_fill(aligned: DataFrame, columns: list[str], order: str = "obs_date") -> DataFrame:
    """Each column becomes its latest non-null value at or before the row's date."""
    w = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return aligned.select(order, *[F.last(c, ignorenulls=True).over(w).alias(c) for c in columns])


def month_snapshot(filled: DataFrame, columns: list[str], order: str = "obs_date") -> DataFrame:
    """Filled values on the latest date of each month, over a dense month range.

    Months with no date at all stay NULL in every column: the fill happened on
    dates before the months were made dense, never after.
    """
    last = F.max(F.struct(order, *columns))
    monthly = filled.groupBy(F.last_day(order).alias("month_end")).agg(last.alias("_s"))
    monthly = monthly.select("month_end", *[F.col(f"_s.{c}").alias(c) for c in columns])
    months = filled.agg(
        F.trunc(F.min(order), "month").alias("lo"), F.trunc(F.max(order), "month").alias("hi")
    ).select(
        F.explode(
            F.transform(F.sequence("lo", "hi", F.expr("interval 1 month")), lambda d: F.last_day(d))
        ).alias("month_end")
    )
    return months.join(monthly, "month_end", "left")


def with_yield_spread(snapshot: DataFrame, long_col: str = "rate10y", short_col: str = "rate2y") -> DataFrame:
    """Ten-year minus two-year yield, in percentage points."""
    return snapshot.withColumn(SPREAD_COLUMN, F.col(long_col) - F.col(short_col))
