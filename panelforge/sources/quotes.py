"""Quote validation, quarantine and reduction to one adjusted price per day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.functions import normalize_ticker

REJECT_UNKNOWN_TICKER = "unknown_ticker"
REJECT_MISSING_PRICE = "missing_price"
REJECT_NONPOSITIVE_PRICE = "nonpositive_price"

DAILY_COLUMNS = ["ticker", "trade_date", "adj_close", "n_quotes"]


def known_tickers(instruments: DataFrame) -> DataFrame:
    """Distinct instrument codes, flagged so a left join can tell matches apart."""
    return instruments.select(F.col("ticker").alias("_known_ticker")).distinct()


def in_universe(instruments: DataFrame, sectors: tuple[str, ...] | None) -> DataFrame:
    """The benchmark and the instruments of the given sectors; all instruments if none are given."""
    if sectors is None:
        return instruments
    return instruments.where(F.col("is_benchmark") | F.col("sector").isin(*sectors))


def in_dates(quotes: DataFrame, first: dt.date | None, end: dt.date | None) -> DataFrame:
    """Quotes with ``first <= trade_date < end``, a filter that reaches the scan; a null bound is open."""
    if first is not None:
        quotes = quotes.where(F.col("trade_date") >= F.lit(first))
    return quotes if end is None else quotes.where(F.col("trade_date") < F.lit(end))


def classify_quotes(quotes: DataFrame, instruments: DataFrame) -> DataFrame:
    """Every raw quote with its normalized ticker and the first rule it fails.

    ``reason`` is NULL for valid rows. Rules in order: the normalized ticker
    is not an instrument; adj_close is NULL or NaN; adj_close is 0 or below.
    The instrument list is a dimension: AQE broadcasts it when it is small and
    falls back to a shuffle join when the universe is large.
    """
    q = quotes.withColumn("_norm_ticker", normalize_ticker("ticker"))
    q = q.join(known_tickers(instruments), q["_norm_ticker"] == F.col("_known_ticker"), "left")
    px = F.col("adj_close")
    reason = (
        F.when(F.col("_known_ticker").isNull(), F.lit(REJECT_UNKNOWN_TICKER))
        .when(px.isNull() | F.isnan(px), F.lit(REJECT_MISSING_PRICE))
        .when(px <= 0, F.lit(REJECT_NONPOSITIVE_PRICE))
    )
    return q.withColumn("reason", reason).drop("_known_ticker")


def valid_quotes(classified: DataFrame) -> DataFrame:
    return (
        classified.where(F.col("reason").isNull())
        .drop("ticker", "reason")
        .withColumnRenamed("_norm_ticker", "ticker")
    )


def quote_rejects(classified: DataFrame) -> DataFrame:
    """One row per distinct rejected quote_id, ticker exactly as delivered.

    Copies of a row share their quote_id and are identical, so any one of
    them stands for all.
    """
    return (
        classified.where(F.col("reason").isNotNull())
        .select("quote_id", "ticker", "trade_date", "reason")
        .dropDuplicates(["quote_id"])
    )


def daily_prices(valid: DataFrame) -> DataFrame:
    """One adjusted price per (ticker, trade_date) from validated quotes.

    The winner has the latest quote_ts, then the latest loaded_at, then the
    largest quote_id; a struct max expresses that order in one aggregate.
    n_quotes counts distinct quote_id values, so rows delivered twice count
    once. That count makes Spark shuffle every valid quote by its id first,
    which also spreads the heavily quoted benchmark over all tasks.
    """
    winner = F.max(F.struct("quote_ts", "loaded_at", "quote_id", "adj_close"))
    return (
        valid.groupBy("ticker", "trade_date")
        .agg(winner.alias("_w"), F.countDistinct("quote_id").alias("n_quotes"))
        .select("ticker", "trade_date", F.col("_w.adj_close").alias("adj_close"), "n_quotes")
    )


def quote_ingest(quotes: DataFrame, instruments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Daily price table and quarantine of one delivery of raw quotes."""
    classified = classify_quotes(quotes, instruments)
    return daily_prices(valid_quotes(classified)), quote_rejects(classified)


def benchmark_tickers(instruments: DataFrame) -> DataFrame:
    return instruments.where(F.col("is_benchmark")).select("ticker")


def price_scan(
    daily: DataFrame,
    instruments: DataFrame,
    start: dt.date,
    end: dt.date,
    sectors: list[str] | None = None,
) -> DataFrame:
    """Daily prices of the benchmark plus the chosen sectors, ``start <= date < end``.

    The universe is a semi join against the instrument list, so it works for a
    universe of any size; the date bounds are pushed into the daily table's scan.
    """
    inst = instruments.where(F.col("is_benchmark") | F.col("sector").isin(sectors or []))
    universe = inst.select("ticker").distinct()
    in_range = daily.where((F.col("trade_date") >= F.lit(start)) & (F.col("trade_date") < F.lit(end)))
    return in_range.join(universe, "ticker", "left_semi").select(*DAILY_COLUMNS)
