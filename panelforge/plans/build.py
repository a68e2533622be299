"""Jobs from the raw tables of a folder to validated prices, series and the clean panel.

Each job takes ``(spark, tables_dir)``, where ``tables_dir`` holds the raw
Parquet tables (``price_quotes``, ``instruments``, ``macro_observations``,
``macro_series``, ``model_scores``), and returns a DataFrame. Jobs that store
a table write it under a fresh folder of the session's work root and return
what they stored, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.config import SPREAD_COLUMN, PanelSpec
from panelforge.operators.price_quality import suspicious_prices
from panelforge.operators.resample import closes_of, month_close_winners
from panelforge.plans.panel import (
    PanelBuild,
    benchmark_ticker,
    entity_roles,
    incomplete_rows,
    month_counts,
    panel_columns,
    panel_profile,
    row_order,
)
from panelforge.session import new_run_folder
from panelforge.sources.macro import (
    date_parse_report,
    macro_ingest,
    series_coverage,
    value_parse_report,
)
from panelforge.sources.quotes import (
    classify_quotes,
    daily_prices,
    in_dates,
    in_universe,
    price_scan,
    quote_ingest,
    quote_rejects,
    valid_quotes,
)
from panelforge.sources.sinks import read_back, write_table
from panelforge.sources.tables import Tables, arrived_before

DAILY_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("n_quotes", T.LongType()),
    ]
)

SERIES_SCHEMA = T.StructType(
    [
        T.StructField("series_code", T.StringType()),
        T.StructField("obs_date", T.DateType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("published_at", T.TimestampNTZType()),
    ]
)


def panel_schema(spec: PanelSpec = PanelSpec()) -> T.StructType:
    """Types of the stored clean panel."""
    fields = []
    for c in panel_columns(spec):
        if c == "ticker":
            t = T.StringType()
        elif c == "month_end":
            t = T.DateType()
        elif c in ("target", "level_index"):
            t = T.IntegerType()
        else:
            t = T.DoubleType()
        fields.append(T.StructField(c, t))
    return T.StructType(fields)


def panel_build_with_rejects(
    spark: SparkSession, tables_dir: str, spec: PanelSpec = PanelSpec()
) -> tuple[PanelBuild, DataFrame, DataFrame]:
    """The lazy panel build over the raw tables of ``tables_dir``, and both quarantines.

    Month-end closes come straight from the validated quotes in one
    aggregate; the daily table stays available on the build for inspection.
    The quarantine covers the quotes of every instrument in the spec's dates,
    whatever its universe.
    """
    t = Tables(spark, tables_dir)
    instruments = in_universe(t.instruments, spec.sectors)
    quotes = arrived_before(t.price_quotes, "loaded_at", spec.known_before)
    observations = arrived_before(t.macro_observations, "published_at", spec.known_before)
    classified = classify_quotes(in_dates(quotes, spec.first_date, spec.end_date), t.instruments)
    valid = valid_quotes(classified)
    if spec.sectors is not None:
        valid = valid.join(instruments.select("ticker"), "ticker", "left_semi")
    series, macro_rej = macro_ingest(observations)
    closes = closes_of(month_close_winners(valid))
    build = PanelBuild(daily_prices(valid), instruments, series, spec, month_close=closes)
    return build, quote_rejects(classified), macro_rej


def panel_build(spark: SparkSession, tables_dir: str, spec: PanelSpec = PanelSpec()) -> PanelBuild:
    """The lazy panel build over the raw tables of ``tables_dir``."""
    return panel_build_with_rejects(spark, tables_dir, spec)[0]


# -- quotes -------------------------------------------------------------------


def ingest_quotes_to(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    """Validate quotes, store the quarantine and the daily price table, return the stored table."""
    t = Tables(spark, tables_dir)
    daily, rejects = quote_ingest(t.price_quotes, t.instruments)
    write_table(rejects, f"{folder}/quote_rejects")
    write_table(daily, f"{folder}/daily_prices")
    return read_back(spark, f"{folder}/daily_prices", DAILY_SCHEMA)


def quote_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One adjusted price per instrument and trading day, stored with its quarantine."""
    return ingest_quotes_to(spark, tables_dir, new_run_folder(spark, "quote_ingest"))


def quote_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw quote rows that fail validation, one per quote_id, with the first failed rule."""
    t = Tables(spark, tables_dir)
    return quote_ingest(t.price_quotes, t.instruments)[1]


def suspicious_prices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily prices that stray far from the ten days before and after them."""
    t = Tables(spark, tables_dir)
    return suspicious_prices(quote_ingest(t.price_quotes, t.instruments)[0])


PRICE_SCAN_SECTORS = ["Energy"]
PRICE_SCAN_START = dt.date(2018, 1, 1)
PRICE_SCAN_END = dt.date(2021, 1, 1)


def price_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily prices of the benchmark and the Energy sector from 2018 through 2020."""
    t = Tables(spark, tables_dir)
    daily, _ = quote_ingest(t.price_quotes, t.instruments)
    return price_scan(daily, t.instruments, PRICE_SCAN_START, PRICE_SCAN_END, PRICE_SCAN_SECTORS)


# -- economic series ----------------------------------------------------------


def ingest_macro_to(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    """Parse observations, store the quarantine and the typed series table, return it."""
    t = Tables(spark, tables_dir)
    series, rejects = macro_ingest(t.macro_observations)
    write_table(rejects, f"{folder}/macro_rejects")
    write_table(series, f"{folder}/series_values")
    return read_back(spark, f"{folder}/series_values", SERIES_SCHEMA)


def macro_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed series values, latest revision of each date, stored with its quarantine."""
    return ingest_macro_to(spark, tables_dir, new_run_folder(spark, "macro_ingest"))


def macro_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observation rows whose date text is not a valid ISO date."""
    return macro_ingest(Tables(spark, tables_dir).macro_observations)[1]


def macro_date_parse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return date_parse_report(Tables(spark, tables_dir).macro_observations)


def macro_value_parse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return value_parse_report(Tables(spark, tables_dir).macro_observations)


def macro_series_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per catalogued series: dates covered, values missing, rows rejected."""
    t = Tables(spark, tables_dir)
    series, rejects = macro_ingest(t.macro_observations)
    return series_coverage(series, rejects, t.macro_series)


def series_outer_align_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return panel_build(spark, tables_dir).aligned_series


def macro_forward_fill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return panel_build(spark, tables_dir).filled_series


def macro_month_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return panel_build(spark, tables_dir).macro_snapshot


def yield_spread_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return panel_build(spark, tables_dir).macro_monthly.select("month_end", SPREAD_COLUMN)


# -- prices on the month calendar ---------------------------------------------


def month_end_close_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return panel_build(spark, tables_dir).month_close


def dense_month_calendar_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return panel_build(spark, tables_dir).dense_calendar


def entity_month_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return panel_build(spark, tables_dir).coverage


def monthly_return_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return panel_build(spark, tables_dir).price_features.select("ticker", "month_end", "ret")


def momentum_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return panel_build(spark, tables_dir).price_features.select(
        "ticker", "month_end", "mom_1m", "mom_3m", "mom_6m", "mom_12m"
    )


def rolling_volatility_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return panel_build(spark, tables_dir).price_features.select("ticker", "month_end", "vol_3m", "vol_6m", "vol_12m")


def rolling_drawdown_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return panel_build(spark, tables_dir).price_features.select("ticker", "month_end", "drawdown_12m")


def forward_return_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return panel_build(spark, tables_dir).price_features.select("ticker", "month_end", "next_ret")


def benchmark_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return panel_build(spark, tables_dir).benchmark_features


def benchmark_attach_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return panel_build(spark, tables_dir).with_benchmark.select(
        "ticker", "month_end", "etf_ret", "next_etf_ret", "spy_ret", "next_spy_ret"
    )


def outperform_label_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return panel_build(spark, tables_dir).full_panel.select("ticker", "month_end", "target")


def macro_month_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    spec = PanelSpec()
    return panel_build(spark, tables_dir, spec).with_macro.select("ticker", "month_end", *spec.level_columns)


def macro_change_1m_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    spec = PanelSpec()
    return panel_build(spark, tables_dir, spec).full_panel.select("ticker", "month_end", *spec.change_columns)


# -- identity, features and the clean panel -----------------------------------


def entity_select_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Role of every instrument; fails unless exactly one benchmark exists."""
    instruments = Tables(spark, tables_dir).instruments
    benchmark_ticker(instruments)
    return entity_roles(instruments)


def entity_dummy_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return panel_build(spark, tables_dir).levels


def feature_list_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return panel_build(spark, tables_dir).features()


def store_panel(build: PanelBuild, folder: str) -> DataFrame:
    """Store a build's clean panel and its feature list, return the panel."""
    write_table(build.clean_panel, f"{folder}/panel")
    write_table(build.features(), f"{folder}/feature_list")
    return read_back(build.spark, f"{folder}/panel", panel_schema(build.spec))


def build_panel_to(spark: SparkSession, tables_dir: str, folder: str, spec: PanelSpec = PanelSpec()) -> DataFrame:
    """Validate and quarantine inputs, store the clean panel and its feature list, return the panel."""
    build, quote_rej, macro_rej = panel_build_with_rejects(spark, tables_dir, spec)
    write_table(quote_rej, f"{folder}/quote_rejects")
    write_table(macro_rej, f"{folder}/macro_rejects")
    return store_panel(build, folder)


def feature_panel_build_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean labelled monthly panel, stored and read back."""
    return build_panel_to(spark, tables_dir, new_run_folder(spark, "feature_panel"))


STUDY_UNIVERSE = PanelSpec(
    sectors=(
        "Information Technology",
        "Financials",
        "Energy",
        "Health Care",
        "Consumer Discretionary",
        "Consumer Staples",
        "Industrials",
        "Utilities",
        "Materials",
        "Real Estate",
    ),
    first_date=dt.date(2015, 1, 1),
    end_date=dt.date(2023, 1, 1),
)


def universe_panel_build_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean panel of ten sectors over the years before the test period, stored with a header."""
    panel = panel_build(spark, tables_dir, STUDY_UNIVERSE).clean_panel
    folder = new_run_folder(spark, "universe_panel") + "/panel"
    write_table(panel, folder, fmt="csv")
    return read_back(spark, folder, panel_schema(STUDY_UNIVERSE), fmt="csv")


def panel_row_order_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return row_order(panel_build(spark, tables_dir).clean_panel)


def incomplete_panel_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incomplete_rows(panel_build(spark, tables_dir).full_panel)


def panel_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    spec = PanelSpec()
    return panel_profile(panel_build(spark, tables_dir, spec).clean_panel, len(panel_columns(spec)))


def panel_month_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return month_counts(panel_build(spark, tables_dir).clean_panel)


def panel_sink_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the clean panel twice into one new folder and read it back.

    The second write replaces the first; the read uses the stored column names.
    """
    spec = PanelSpec()
    clean = panel_build(spark, tables_dir, spec).clean_panel
    folder = new_run_folder(spark, "panel_sink") + "/panel"
    write_table(clean, folder, fmt="csv")
    write_table(clean, folder, fmt="csv")
    back = read_back(spark, folder, panel_schema(spec), fmt="csv")
    return back.select("ticker", "month_end", "target", "level_index", "etf_ret", "spy_ret")

