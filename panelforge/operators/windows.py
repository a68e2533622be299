"""Per-entity time-series features over a dense monthly calendar.

Every window here is partitioned by the entity and ordered by month, so all of
them share one shuffle and one sort; Spark chains the Window operators over
the same partitions. Row frames count months because the calendar is dense.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelforge.config import DRAWDOWN_WINDOW, MOMENTUM_HORIZONS, VOLATILITY_WINDOWS


def entity_window(entity: str = "ticker", order: str = "month_end"):
    return Window.partitionBy(entity).orderBy(order)


def carried_price(close: str = "close", entity: str = "ticker", order: str = "month_end") -> Column:
    """Latest non-null close at or before the month, without limit."""
    w = entity_window(entity, order).rowsBetween(Window.unboundedPreceding, 0)
    return F.last(close, ignorenulls=True).over(w)


def change_over(price: str, n: int, entity: str = "ticker", order: str = "month_end") -> Column:
    """``p[t] / p[t-n] - 1``; NULL when either is NULL or the base is 0."""
    return F.try_divide(F.col(price), F.lag(price, n).over(entity_window(entity, order))) - F.lit(1.0)


def full_window_stddev(value: str, n: int, entity: str = "ticker", order: str = "month_end") -> Column:
    """Sample standard deviation of the last n values, only when all n are present."""
    w = entity_window(entity, order).rowsBetween(-(n - 1), 0)
    return F.when(F.count(value).over(w) == n, F.stddev_samp(value).over(w))


def full_window_drawdown(price: str, n: int, entity: str = "ticker", order: str = "month_end") -> Column:
    """Current price over its n-month high, minus 1, only when all n prices are present."""
    w = entity_window(entity, order).rowsBetween(-(n - 1), 0)
    return F.when(F.count(price).over(w) == n, F.try_divide(F.col(price), F.max(price).over(w)) - F.lit(1.0))


def next_value(value: str, entity: str = "ticker", order: str = "month_end") -> Column:
    return F.lead(value, 1).over(entity_window(entity, order))


def grouped_diff(value: str, entity: str = "ticker", order: str = "month_end") -> Column:
    """One-step difference within the entity; NULL on the first row or a NULL side."""
    return F.col(value) - F.lag(value, 1).over(entity_window(entity, order))


def price_features(dense: DataFrame, entity: str = "ticker", order: str = "month_end", pad: bool = True) -> DataFrame:
    """Adds ``ret``, ``mom_{n}m``, ``vol_{n}m``, ``drawdown_12m`` and ``next_ret``.

    Returns and momentum read the price carried forward over gap months when
    ``pad`` is true (a gap month then has return 0); drawdown always reads the
    unfilled close, so a gap nulls that month and the next eleven.
    """
    price = "_p" if pad else "close"
    df = dense.withColumn("_p", carried_price("close", entity, order)) if pad else dense
    df = df.withColumn("ret", change_over(price, 1, entity, order))
    for n in MOMENTUM_HORIZONS:
        df = df.withColumn(f"mom_{n}m", F.col("ret") if n == 1 else change_over(price, n, entity, order))
    for n in VOLATILITY_WINDOWS:
        df = df.withColumn(f"vol_{n}m", full_window_stddev("ret", n, entity, order))
    df = df.withColumn(f"drawdown_{DRAWDOWN_WINDOW}m", full_window_drawdown("close", DRAWDOWN_WINDOW, entity, order))
    df = df.withColumn("next_ret", next_value("ret", entity, order))
    return df.drop("_p")


FEATURE_SUFFIXES = (
    ["ret"]
    + [f"mom_{n}m" for n in MOMENTUM_HORIZONS]
    + [f"vol_{n}m" for n in VOLATILITY_WINDOWS]
    + [f"drawdown_{DRAWDOWN_WINDOW}m"]
)
