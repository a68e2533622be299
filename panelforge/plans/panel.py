"""The labelled monthly feature panel, from validated daily prices and series values.

``PanelBuild`` exposes every intermediate table of the build as a lazy
DataFrame, so each stage can be inspected, tested or stored on its own, and
the full panel is one chain of DataFrame transformations:

1. month-end closes per ticker, on a dense calendar shared by all tickers;
2. returns, momentum, volatility, drawdown and forward return in one
   ticker-partitioned window pass (benchmark included);
3. the benchmark's features, computed once and broadcast to every entity row;
4. the monthly economic snapshot, broadcast and joined by calendar month;
5. one-month economic changes, the label, the identity level, and complete cases.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelforge.config import SPREAD_COLUMN, PanelSpec
from panelforge.operators.encoding import dense_feature_names, entity_levels, feature_list
from panelforge.operators.joins import bounded_broadcast
from panelforge.operators.macro_ops import MAX_MONTHS, forward_fill, month_snapshot, outer_align, with_yield_spread
from panelforge.operators.resample import (
    dense_month_calendar,
    month_coverage,
    month_end_close,
    month_span,
    months_between_ends,
)
from panelforge.operators.windows import FEATURE_SUFFIXES, grouped_diff, price_features
from panelforge.session import work_root

ENTITY_ROLE = "entity"
BENCHMARK_ROLE = "benchmark"


def entity_roles(instruments: DataFrame) -> DataFrame:
    """Each instrument's role: the benchmark supplies the benchmark columns, entities get rows."""
    role = F.when(F.col("is_benchmark"), F.lit(BENCHMARK_ROLE)).otherwise(F.lit(ENTITY_ROLE))
    return instruments.select("ticker", role.alias("role"))


def benchmark_ticker(instruments: DataFrame) -> str:
    """The single benchmark code; fails when there is not exactly one benchmark."""
    rows = instruments.where(F.col("is_benchmark")).select("ticker").limit(2).collect()
    if len(rows) != 1:
        n = instruments.where(F.col("is_benchmark")).count()
        raise ValueError(f"expected exactly one benchmark instrument, found {n}")
    return rows[0]["ticker"]


def panel_columns(spec: PanelSpec = PanelSpec()) -> list[str]:
    """Stored column order of the clean panel."""
    e, b = spec.entity_prefix, spec.benchmark_prefix
    entity_block = [e + s for s in FEATURE_SUFFIXES[1:]]
    bench_block = [b + s for s in FEATURE_SUFFIXES[1:]]
    return (
        ["ticker", "month_end", e + "ret", b + "ret", "next_" + e + "ret", "next_" + b + "ret"]
        + entity_block
        + bench_block
        + ["target"]
        + spec.level_columns
        + spec.change_columns
        + ["level_index"]
    )


def outperform_label(next_ret: str, next_bench_ret: str) -> F.Column:
    """1 when the entity's next return strictly beats the benchmark's; ties and NULLs give 0."""
    return F.when(F.col(next_ret) > F.col(next_bench_ret), F.lit(1)).otherwise(F.lit(0)).cast("int")


class PanelBuild:
    """All stages of the panel build over one set of daily prices and series values."""

    def __init__(
        self,
        daily: DataFrame | None,
        instruments: DataFrame,
        series_values: DataFrame,
        spec: PanelSpec = PanelSpec(),
        month_close: DataFrame | None = None,
        span: tuple[dt.date, dt.date] | None = None,
    ):
        """``month_close`` (ticker, month_end, close, last_trade_date), when given, replaces
        the month-end resampling of ``daily``; incremental refreshes keep it stored.
        ``span``, the first and last month end of the calendar, defaults to that of the closes."""
        if daily is None and month_close is None:
            raise ValueError("give daily prices or month-end closes")
        self.daily = daily
        self.instruments = instruments
        self.series_values = series_values
        self.spec = spec
        self._month_close = month_close
        self._span = span

    @property
    def spark(self) -> SparkSession:
        return self.instruments.sparkSession

    @cached_property
    def benchmark(self) -> str:
        return benchmark_ticker(self.instruments)

    # -- prices ---------------------------------------------------------------

    @cached_property
    def month_close(self) -> DataFrame:
        """Month-end closes, checkpointed to the shared work folder.

        The span, the entity rows and the benchmark's own row all read them;
        each ticker filter would otherwise push into its own full scan of the
        raw quotes. The checkpoint holds one row per ticker and month.
        """
        closes = self._month_close if self._month_close is not None else month_end_close(self.daily)
        work_root(self.spark)
        return closes.checkpoint(eager=True)

    @cached_property
    def span(self) -> tuple[dt.date | None, dt.date | None]:
        return self._span or month_span(self.month_close)

    @property
    def n_months(self) -> int:
        return months_between_ends(*self.span)

    @cached_property
    def dense_calendar(self) -> DataFrame:
        return dense_month_calendar(self.month_close, self.instruments.select("ticker"), *self.span)

    @cached_property
    def coverage(self) -> DataFrame:
        return month_coverage(self.month_close, self.instruments.select("ticker"))

    @cached_property
    def price_features(self) -> DataFrame:
        """Price features of every ticker, benchmark included, on the dense calendar."""
        return price_features(self.dense_calendar)

    @cached_property
    def benchmark_features(self) -> DataFrame:
        """The benchmark's features per month, named with the benchmark prefix."""
        b = self.spec.benchmark_prefix
        cols = [F.col(s).alias(b + s) for s in FEATURE_SUFFIXES]
        return self.price_features.where(F.col("ticker") == F.lit(self.benchmark)).select(
            "month_end",
            F.col("ret").alias(b + "ret"),
            F.col("next_ret").alias("next_" + b + "ret"),
            *cols[1:],
        )

    @cached_property
    def entity_features(self) -> DataFrame:
        """Non-benchmark rows with their price features under the entity prefix."""
        e = self.spec.entity_prefix
        return self.price_features.where(F.col("ticker") != F.lit(self.benchmark)).select(
            "ticker",
            "month_end",
            F.col("ret").alias(e + "ret"),
            F.col("next_ret").alias("next_" + e + "ret"),
            *[F.col(s).alias(e + s) for s in FEATURE_SUFFIXES[1:]],
        )

    @cached_property
    def with_benchmark(self) -> DataFrame:
        """Entity rows with the benchmark's features of the same month.

        The benchmark table has one row per month of the span, a bound known
        on the driver, so it is broadcast when that bound is small.
        """
        bench = bounded_broadcast(self.benchmark_features, self.n_months)
        return self.entity_features.join(bench, "month_end", "left")

    # -- economic series ------------------------------------------------------

    @cached_property
    def aligned_series(self) -> DataFrame:
        return outer_align(self.series_values, self.spec.macro_series)

    @cached_property
    def filled_series(self) -> DataFrame:
        return forward_fill(self.aligned_series, self.spec.macro_columns)

    @cached_property
    def macro_snapshot(self) -> DataFrame:
        return month_snapshot(self.filled_series, self.spec.macro_columns)

    @cached_property
    def macro_monthly(self) -> DataFrame:
        """Snapshot with the 10y-2y spread: the month-sized table the panel joins."""
        return with_yield_spread(self.macro_snapshot)

    @cached_property
    def with_macro(self) -> DataFrame:
        """Entity rows with that calendar month's economic values, NULL when absent."""
        macro = bounded_broadcast(self.macro_monthly, MAX_MONTHS)
        return self.with_benchmark.join(macro, "month_end", "left")

    @cached_property
    def with_changes(self) -> DataFrame:
        """Entity rows with each economic value's difference to the month before."""
        df = self.with_macro
        for c in self.spec.level_columns:
            df = df.withColumn(f"{c}_change_1m", grouped_diff(c))
        return df

    # -- assembly -------------------------------------------------------------

    @cached_property
    def levels(self) -> DataFrame:
        entities = self.instruments.where(~F.col("is_benchmark")).select("ticker")
        return entity_levels(entities, self.spec)

    @cached_property
    def full_panel(self) -> DataFrame:
        """Every entity-month with all panel columns, before complete cases."""
        e, b = self.spec.entity_prefix, self.spec.benchmark_prefix
        df = self.with_changes.withColumn("target", outperform_label("next_" + e + "ret", "next_" + b + "ret"))
        df = df.join(self.levels.select("ticker", "level_index"), "ticker", "left")
        return df.select(*panel_columns(self.spec))

    @cached_property
    def clean_panel(self) -> DataFrame:
        """Complete cases only, taken after labelling and after every window."""
        return self.full_panel.dropna(how="any")

    def features(self) -> DataFrame:
        return feature_list(self.spark, self.levels, self.spec)

    def dense_features(self) -> list[str]:
        return dense_feature_names(self.spec)


def value_columns(spec: PanelSpec = PanelSpec()) -> list[str]:
    """Panel columns other than the keys and the identity level."""
    return [c for c in panel_columns(spec) if c not in ("ticker", "month_end", "level_index")]


def incomplete_rows(full_panel: DataFrame, spec: PanelSpec = PanelSpec()) -> DataFrame:
    """Rows that complete cases drops, with how many and which column first is NULL or NaN."""
    cols = value_columns(spec)
    types = dict(full_panel.dtypes)
    missing = {c: F.col(c).isNull() | F.isnan(c) if types[c] == "double" else F.col(c).isNull() for c in cols}
    n_missing = sum((m.cast("int") for m in missing.values()), F.lit(0))
    first = F.coalesce(*[F.when(m, F.lit(c)) for c, m in missing.items()])
    return (
        full_panel.select("ticker", "month_end", n_missing.alias("n_missing"), first.alias("first_missing"))
        .where(F.col("n_missing") > 0)
        .withColumn("n_missing", F.col("n_missing").cast("int"))
    )


def row_order(clean: DataFrame) -> DataFrame:
    """1-based position of each panel row among its ticker's rows, by month."""
    w = Window.partitionBy("ticker").orderBy("month_end")
    return clean.select("ticker", "month_end", F.row_number().over(w).alias("row_in_ticker"))


def panel_profile(clean: DataFrame, n_columns: int) -> DataFrame:
    """Row count, column count, distinct tickers and month range of the panel."""
    return clean.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(n_columns).cast("int").alias("n_columns"),
        F.countDistinct("ticker").alias("n_tickers"),
        F.min("month_end").alias("first_month"),
        F.max("month_end").alias("last_month"),
    )


def month_counts(clean: DataFrame) -> DataFrame:
    """Panel rows, positive labels and tickers per month."""
    return clean.groupBy("month_end").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("target") == 1).alias("n_positive"),
        F.countDistinct("ticker").alias("n_tickers"),
    )


__all__ = [
    "PanelBuild",
    "SPREAD_COLUMN",
    "benchmark_ticker",
    "entity_roles",
    "incomplete_rows",
    "month_counts",
    "outperform_label",
    "panel_columns",
    "panel_profile",
    "row_order",
    "value_columns",
]
