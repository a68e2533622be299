"""Daily prices to month-end closes on a dense, gap-free month calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.functions import month_end


def month_end_close(daily: DataFrame) -> DataFrame:
    """Last available adjusted price of each ticker in each calendar month.

    ``close`` is the price of the latest trade_date of the month. A struct max
    on (trade_date, adj_close) is combined map-side before the shuffle.
    """
    last = F.max(F.struct("trade_date", "adj_close"))
    return (
        daily.groupBy("ticker", month_end("trade_date").alias("month_end"))
        .agg(last.alias("_l"))
        .select(
            "ticker",
            "month_end",
            F.col("_l.adj_close").alias("close"),
            F.col("_l.trade_date").alias("last_trade_date"),
        )
    )


def month_close_winners(valid_quotes: DataFrame) -> DataFrame:
    """The winning quote of each ticker's month, straight from validated quotes.

    The close of a month is the day winner of its latest trading day. A struct
    max led by trade_date, then the day's tie-break order (quote_ts,
    loaded_at, quote_id), picks exactly that quote without forming the daily
    table first: one shuffle on (ticker, month) that carries only map-side
    partial maxima, so a heavily quoted ticker sends one row per task and month.
    """
    w = F.max(F.struct("trade_date", "quote_ts", "loaded_at", "quote_id", "adj_close"))
    return valid_quotes.groupBy("ticker", month_end("trade_date").alias("month_end")).agg(w.alias("w"))


def closes_of(winners: DataFrame) -> DataFrame:
    """Month winners in the layout of :func:`month_end_close`."""
    return winners.select(
        "ticker", "month_end", F.col("w.adj_close").alias("close"), F.col("w.trade_date").alias("last_trade_date")
    )


def month_span(monthly: DataFrame, col: str = "month_end") -> tuple[dt.date | None, dt.date | None]:
    """Earliest and latest month end of a monthly table: one tiny aggregate row."""
    row = monthly.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    return row["lo"], row["hi"]


def months_between_ends(lo: dt.date | None, hi: dt.date | None) -> int:
    """Number of calendar months from ``lo`` to ``hi`` inclusive; 0 without bounds."""
    if lo is None or hi is None:
        return 0
    return (hi.year - lo.year) * 12 + (hi.month - lo.month) + 1


def month_sequence(lo: dt.date, hi: dt.date) -> F.Column:
    """Array of every month end from ``lo``'s month to ``hi``'s month.

    Built on month starts and then mapped to month ends, because stepping a
    month end by one month drifts (Jan 31 + 1 month is Feb 29, then Mar 29).
    """
    start = F.trunc(F.lit(lo), "month")
    stop = F.trunc(F.lit(hi), "month")
    return F.transform(F.sequence(start, stop, F.expr("interval 1 month")), lambda d: F.last_day(d))


def dense_month_calendar(monthly: DataFrame, tickers: DataFrame, lo: dt.date | None, hi: dt.date | None) -> DataFrame:
    """Every ticker of ``tickers`` in every month of ``[lo, hi]``, with its close or NULL.

    The bounds are global (passed in, computed once). Each ticker row expands
    to its months with ``explode``, so the calendar is generated in parallel
    per ticker partition, and one equi-join attaches the closes.
    """
    if lo is None or hi is None:
        return monthly.sparkSession.createDataFrame([], "ticker string, month_end date, close double")
    calendar = tickers.select("ticker", F.explode(month_sequence(lo, hi)).alias("month_end"))
    return calendar.join(monthly.select("ticker", "month_end", "close"), ["ticker", "month_end"], "left")


def month_coverage(monthly: DataFrame, tickers: DataFrame) -> DataFrame:
    """Per ticker: first and last month with a close, months with a close, inner gap months."""
    stats = monthly.groupBy("ticker").agg(
        F.min("month_end").alias("first_month"),
        F.max("month_end").alias("last_month"),
        F.count(F.lit(1)).alias("months_with_close"),
    )
    span = (
        (F.year("last_month") - F.year("first_month")) * 12 + F.month("last_month") - F.month("first_month") + 1
    )
    return tickers.join(stats, "ticker", "left").select(
        "ticker",
        "first_month",
        "last_month",
        F.coalesce("months_with_close", F.lit(0)).cast("bigint").alias("months_with_close"),
        F.coalesce(span - F.col("months_with_close"), F.lit(0)).cast("bigint").alias("gap_months"),
    )
