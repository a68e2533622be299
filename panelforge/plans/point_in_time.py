"""The labelled panel with every month's features as they were known when the month ended.

Prices and economic values have two times: the day or month they describe, and
the time they arrived. Each month-end close and each observation is reduced to
its versions, and a version gets the interval of month ends at which it was the
known one. It then goes to just those month ends whose look-back reads it, so a
later correction never changes an earlier month's features. Labels describe what
really happened and come from all rows.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelforge.config import DRAWDOWN_WINDOW, MOMENTUM_HORIZONS, SPREAD_COLUMN, VOLATILITY_WINDOWS, PanelSpec
from panelforge.functions import month_end
from panelforge.operators.joins import bounded_broadcast
from panelforge.operators.macro_ops import MAX_MONTHS
from panelforge.operators.resample import closes_of
from panelforge.operators.windows import FEATURE_SUFFIXES, price_features
from panelforge.plans.build import panel_schema
from panelforge.plans.panel import PanelBuild
from panelforge.session import new_run_folder, work_root
from panelforge.sources.macro import latest_revision, parse_observations
from panelforge.sources.quotes import classify_quotes, valid_quotes
from panelforge.sources.sinks import read_back, write_table
from panelforge.sources.tables import Tables

# Months before a month end that its features read.
LOOK_BACK = max(*MOMENTUM_HORIZONS, *VOLATILITY_WINDOWS, DRAWDOWN_WINDOW)


def month_number(date: str) -> Column:
    """Months since year 0, so that neighbouring months differ by 1."""
    return F.year(date) * 12 + F.month(date) - 1


def month_end_of(number: Column) -> Column:
    return F.last_day(F.make_date(F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"), F.lit(1)))


def versions(winners: DataFrame, key: list[str]) -> DataFrame:
    """Each key's values over time: ``w`` was the known one from the end of month ``since`` to that of ``until``.

    ``winners`` has the best row ``w`` of each key among those that arrived in
    month ``since``. The last version's ``until`` is null. A key has one row for
    each month in which something arrived for it, so its window is small.
    """
    order = Window.partitionBy(*key).orderBy("since")
    return winners.withColumn("w", F.max("w").over(order.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "until", F.lead("since").over(order) - 1
    )


def _months_known(first: Column, last: Column) -> Column:
    return F.explode(F.when(first <= last, F.sequence(first, last)))


def known_price_features(closes: DataFrame) -> DataFrame:
    """Price features per ticker and month end, from the closes known at that time.

    ``closes`` are :func:`versions` of (ticker, month) with the price in
    ``w.adj_close``. A close is read by the month ends up to ``LOOK_BACK`` months
    later, and beyond that for as long as no later close is known that could be
    carried to the start of the look-back in its place.
    """
    later = Window.partitionBy("ticker").orderBy("month").rangeBetween(1, Window.unboundedFollowing)
    following = F.min(F.struct("month", "since")).over(later)
    read = closes.withColumn("next", following).select(
        "ticker",
        "month",
        F.col("w.adj_close").alias("close"),
        _months_known(
            F.greatest("since", "month"),
            F.least("until", F.greatest(
                F.col("month") + LOOK_BACK, F.col("next.month") + LOOK_BACK - 1, F.col("next.since") - 1
            )),
        ).alias("at"),
    )
    age = F.col("at") - F.col("month")
    known = read.groupBy("ticker", "at").agg(
        *[F.max(F.when(age == k, F.col("close"))).alias(f"c{k}") for k in range(LOOK_BACK)],
        F.max(F.when(age >= LOOK_BACK, F.struct("month", "close")))["close"].alias(f"p{LOOK_BACK}"),
    )
    for k in reversed(range(LOOK_BACK)):  # gaps are filled from the month before
        known = known.withColumn(f"p{k}", F.coalesce(f"c{k}", f"p{k + 1}"))

    def change(start: int, end: int) -> Column:
        return F.try_divide(F.col(f"p{end}"), F.col(f"p{start}")) - 1

    known = known.select("*", *[change(k + 1, k).alias(f"r{k}") for k in range(LOOK_BACK)])

    def deviation(n: int) -> Column:
        returns = [F.col(f"r{k}") for k in range(n)]
        mean = sum(returns[1:], returns[0]) / n  # null if any return is
        squares = [(r - mean) * (r - mean) for r in returns]
        return F.sqrt(sum(squares[1:], squares[0]) / (n - 1))

    closes_read = [F.col(f"c{k}") for k in range(DRAWDOWN_WINDOW)]
    complete = closes_read[0].isNotNull()
    for c in closes_read[1:]:
        complete = complete & c.isNotNull()
    return known.select(
        "ticker",
        month_end_of(F.col("at")).alias("month_end"),
        F.col("r0").alias("ret"),
        *[change(n, 0).alias(f"mom_{n}m") for n in MOMENTUM_HORIZONS],
        *[deviation(n).alias(f"vol_{n}m") for n in VOLATILITY_WINDOWS],
        F.when(complete, F.try_divide("c0", F.greatest(*closes_read)) - 1).alias(f"drawdown_{DRAWDOWN_WINDOW}m"),
    )


def known_macro(observations: DataFrame, last_month: int, spec: PanelSpec = PanelSpec()) -> DataFrame:
    """Economic levels and one-month changes per month end, from the observations known at that time.

    A month's level is the last value on or before it, if any chosen series
    reports in that month. Every observation goes to all later month ends up to
    ``last_month``; the series have a fixed number of dates, whatever the number of instruments.
    """
    parsed = parse_observations(observations).where(F.col("obs_date_parsed").isNotNull())
    winners = (
        parsed.where(F.col("series_code").isin([code for code, _ in spec.macro_series]))
        .groupBy("series_code", F.col("obs_date_parsed").alias("obs_date"), month_number("published_at").alias("since"))
        .agg(F.max(F.struct("published_at", "obs_id", "value_num")).alias("w"))
    )
    month = month_number("obs_date")
    known = versions(winners, ["series_code", "obs_date"]).select(
        "series_code",
        "obs_date",
        month.alias("month"),
        F.col("w.value_num").alias("value"),
        _months_known(F.greatest("since", month), F.least(F.lit(last_month), F.coalesce("until", F.lit(last_month)))).alias("at"),
    )

    def level(code: str, back: int) -> Column:
        upto = F.col("month") <= F.col("at") - back
        valued = upto & (F.col("series_code") == code) & F.col("value").isNotNull()
        last = F.max(F.when(valued, F.struct("obs_date", "value")))["value"]
        return F.when(F.bool_or(F.col("month") == F.col("at") - back), last)

    levels = known.groupBy("at").agg(
        *[level(code, back).alias(f"{name}_{back}") for code, name in spec.macro_series for back in (0, 1)]
    )
    for back in (0, 1):
        levels = levels.withColumn(f"{SPREAD_COLUMN}_{back}", F.col(f"rate10y_{back}") - F.col(f"rate2y_{back}"))
    return levels.select(
        month_end_of(F.col("at")).alias("month_end"),
        *[F.col(f"{c}_0").alias(c) for c in spec.level_columns],
        *[(F.col(f"{c}_0") - F.col(f"{c}_1")).alias(f"{c}_change_1m") for c in spec.level_columns],
    )


class PointInTimeBuild(PanelBuild):
    """The panel build with features from the rows known at each month's end."""

    def __init__(self, quotes: DataFrame, instruments: DataFrame, observations: DataFrame, spec: PanelSpec = PanelSpec()):
        valid = valid_quotes(classify_quotes(quotes, instruments))
        winner = F.max(F.struct("trade_date", "quote_ts", "loaded_at", "quote_id", "adj_close")).alias("w")
        work_root(instruments.sparkSession)
        arrived = (
            valid.groupBy("ticker", month_end("trade_date").alias("month_end"), month_number("loaded_at").alias("since"))
            .agg(winner)
            .checkpoint()
        )
        closes = closes_of(arrived.groupBy("ticker", "month_end").agg(F.max("w").alias("w")))
        super().__init__(None, instruments, latest_revision(parse_observations(observations)), spec, month_close=closes)
        self.arrived = arrived.withColumn("month", month_number("month_end"))
        self.observations = observations

    @cached_property
    def price_features(self) -> DataFrame:
        """Features known at each month's end, beside the next return as it turned out."""
        outcome = price_features(self.dense_calendar).select("ticker", "month_end", "next_ret")
        known = known_price_features(versions(self.arrived, ["ticker", "month"]))
        return outcome.join(known, ["ticker", "month_end"], "left").select(
            "ticker", "month_end", *FEATURE_SUFFIXES, "next_ret"
        )

    @cached_property
    def with_changes(self) -> DataFrame:
        last = self.span[1]
        macro = known_macro(self.observations, last.year * 12 + last.month - 1 if last else 0, self.spec)
        return self.with_benchmark.join(bounded_broadcast(macro, MAX_MONTHS), "month_end", "left")


def point_in_time_panel(spark: SparkSession, tables_dir: str, spec: PanelSpec = PanelSpec()) -> DataFrame:
    """Complete rows of the labelled panel, without look-ahead in any feature."""
    t = Tables(spark, tables_dir)
    return PointInTimeBuild(t.price_quotes, t.instruments, t.macro_observations, spec).clean_panel


def point_in_time_panel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The panel free of look-ahead, stored with a header and read back."""
    folder = new_run_folder(spark, "point_in_time_panel") + "/panel"
    write_table(point_in_time_panel(spark, tables_dir), folder, fmt="csv")
    return read_back(spark, folder, panel_schema(), fmt="csv")
