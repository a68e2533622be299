"""The stored panel, refreshed batch by batch where a batch can change it.

Month-end closes and series values are kept as tables of their own, so a batch
folds into them with its own rows alone. From there it follows which panel rows
it can affect:

- a new or corrected close reaches the month before it (the next return and the
  label), the months that carry it over a gap, and those whose look-back holds them;
- the benchmark and the economic series reach every instrument, in the months
  in which their own small table of values per month differs from before.

Only those rows are computed again, from a calendar just long enough for their
look-back, and only the months that hold them are written again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.config import PanelSpec
from panelforge.operators.encoding import entity_levels
from panelforge.operators.resample import closes_of, month_close_winners, month_span
from panelforge.operators.windows import grouped_diff
from panelforge.plans.build import panel_schema
from panelforge.plans.incremental import merge_macro_batch, quarantine, read_series
from panelforge.plans.panel import PanelBuild
from panelforge.plans.point_in_time import LOOK_BACK
from panelforge.session import new_run_folder
from panelforge.sources.quotes import classify_quotes, quote_rejects, valid_quotes
from panelforge.sources.sinks import write_table
from panelforge.sources.tables import Tables
from panelforge.streaming.state import BatchLog, merge_batches, path_exists, read_or_empty, upsert_partitions

PANEL_CUTOFF = dt.datetime(2025, 7, 1)
# A value that moves by no more than this has not changed.
TOLERANCE = 1e-9

KEY = ["ticker", "month_end"]

CLOSE_WINNER = T.StructType(
    [
        T.StructField("trade_date", T.DateType()),
        T.StructField("quote_ts", T.TimestampNTZType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("quote_id", T.LongType()),
        T.StructField("adj_close", T.DoubleType()),
    ]
)

CLOSE_STATE_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("month_end", T.DateType()),
        T.StructField("w", CLOSE_WINNER),
        T.StructField("month_year", T.IntegerType()),
    ]
)


def _moved(day: dt.date, months: int) -> dt.date:
    """The end of the month ``months`` after that of ``day``."""
    following = day.year * 12 + day.month + months
    return dt.date(following // 12, following % 12 + 1, 1) - dt.timedelta(days=1)


# -- closes ----------------------------------------------------------------------


def merge_month_close(old: DataFrame, new: DataFrame) -> DataFrame:
    """The greater winner per (ticker, month) stays, so merging a batch twice changes nothing."""
    key = [*KEY, "month_year"]
    j = old.alias("o").join(new.alias("n"), key, "full")
    return j.select(*key, F.greatest(F.col("o.w"), F.col("n.w")).alias("w"))


def read_month_close(spark: SparkSession, store: str) -> DataFrame:
    """The stored month-end closes in the layout of the month-end resampling."""
    return closes_of(read_or_empty(spark, f"{store}/month_close", CLOSE_STATE_SCHEMA))


def merge_closes(spark: SparkSession, store: str, batch_id: int, quotes: DataFrame, instruments: DataFrame) -> DataFrame:
    """Fold a batch's quotes into the stored closes; return (ticker, month_end) of the closes it supplies.

    They are found by comparing the batch with the merged table, not with the
    table before, so that repeating an interrupted batch finds the same ones.
    """
    classified = classify_quotes(quotes, instruments)
    quarantine(quote_rejects(classified), batch_id, f"{store}/quote_rejects")
    updates = month_close_winners(valid_quotes(classified)).withColumn("month_year", F.year("month_end")).checkpoint()
    upsert_partitions(spark, f"{store}/month_close", updates, "month_year", CLOSE_STATE_SCHEMA, merge_month_close)
    merged = read_or_empty(spark, f"{store}/month_close", CLOSE_STATE_SCHEMA)
    return updates.join(merged.withColumnRenamed("w", "best"), [*KEY, "month_year"]).where("w = best").select(*KEY)


# -- what a batch can affect -------------------------------------------------------


def shared_months(build: PanelBuild) -> DataFrame:
    """What all instruments share in each month: the benchmark's and the economic values. One row per month."""
    table = build.benchmark_features.join(build.macro_monthly, "month_end", "left").withColumn("ticker", F.lit(""))
    for c in build.spec.level_columns:
        table = table.withColumn(f"{c}_change_1m", grouped_diff(c))
    return table.drop("ticker")


def differing_months(before: DataFrame | None, now: DataFrame) -> list[dt.date]:
    """Months whose shared values differ between two such tables, or that only one of them has."""
    if before is not None:
        values = F.struct(*[c for c in now.columns if c != "month_end"])
        old, new = before.select("month_end", values.alias("old")), now.select("month_end", values.alias("new"))
        now = old.join(new, "month_end", "full").where(~F.col("old").eqNullSafe(F.col("new")))
    return sorted(r[0] for r in now.select("month_end").collect())


def reached_rows(supplied: DataFrame, closes: DataFrame, last: dt.date, besides: list[dt.date]) -> DataFrame:
    """(ticker, month_end) of the panel rows that read one of the ``supplied`` closes, without the months ``besides``.

    A close reaches more than a year of rows, so months that are computed again anyway are left out before the rows are shuffled.
    """
    following = closes.select(*KEY, F.lead("month_end").over(Window.partitionBy("ticker").orderBy("month_end")).alias("next"))
    until = F.coalesce(F.least(F.add_months("next", LOOK_BACK - 1), F.lit(last)), F.lit(last))
    months = F.sequence(F.trunc(F.add_months("month_end", -1), "month"), F.trunc(until, "month"), F.expr("interval 1 month"))
    reached = supplied.join(following, KEY).select("ticker", F.explode(months).alias("month"))
    reached = reached.select("ticker", F.last_day("month").alias("month_end"))
    return reached.where(~F.col("month_end").isin(besides)).distinct()


def fresh_rows(
    closes: DataFrame, instruments: DataFrame, series: DataFrame, levels: DataFrame, wanted: DataFrame,
    calendar: tuple[dt.date, dt.date], spec: PanelSpec,
) -> DataFrame | None:
    """Complete panel rows among ``wanted`` (ticker, month_end), from a calendar around their months.

    Older closes matter only as the price carried into the calendar's first
    month, so the latest of them takes that place; no drawdown window reaches it.
    """
    first, last = month_span(wanted)
    if first is None:
        return None
    start = max(calendar[0], _moved(first, -LOOK_BACK))
    end = min(calendar[1], _moved(last, 1))
    chosen = instruments.join(wanted.select("ticker").distinct(), "ticker", "left_semi").where(~F.col("is_benchmark"))
    chosen = chosen.unionByName(instruments.where(F.col("is_benchmark")))
    latest = F.max(F.struct("month_end", "close", "last_trade_date")).alias("latest")
    windowed = (
        closes.join(chosen.select("ticker"), "ticker", "left_semi")
        .where(F.col("month_end") <= F.lit(end))
        .groupBy("ticker", F.greatest("month_end", F.lit(start)).alias("at"))
        .agg(latest)
        .select("ticker", F.col("at").alias("month_end"), "latest.close", "latest.last_trade_date")
    )
    build = PanelBuild(None, chosen, series, spec, month_close=windowed, span=(start, end))
    build.levels = levels
    return build.clean_panel.join(wanted, KEY, "left_semi")


# -- the stored panel --------------------------------------------------------------


def stored_schema(spec: PanelSpec) -> T.StructType:
    """The panel with the batch that last changed a row; a row no longer complete stays as a mark."""
    marks = [T.StructField("changed_in", T.DateType()), T.StructField("complete", T.BooleanType())]
    return T.StructType([*panel_schema(spec).fields, *marks])


def merge_panel(spec: PanelSpec, batch_month: dt.date | None):
    """Merge for the stored panel: affected rows are replaced, inserted or marked as no longer complete."""
    values = [f for f in panel_schema(spec).fields if f.name not in KEY]

    def moved(field: T.StructField) -> Column:
        o, n = F.col(f"o.{field.name}"), F.col(f"n.{field.name}")
        return F.abs(o - n) > TOLERANCE if field.dataType == T.DoubleType() else o != n

    def merge(old: DataFrame, new: DataFrame) -> DataFrame:
        changed = ~F.coalesce(F.col("o.complete"), F.lit(False))
        for field in values:
            changed = changed | moved(field)
        reached, now = F.col("n.complete").isNotNull(), F.col("n.complete")
        joined = old.alias("o").join(new.alias("n"), KEY, "full").where(F.col("o.complete").isNotNull() | now)
        return joined.select(
            *KEY,
            *[F.when(now, F.col(f"n.{f.name}")).otherwise(F.col(f"o.{f.name}")).alias(f.name) for f in values],
            F.when(now & changed, F.lit(batch_month)).otherwise(F.col("o.changed_in")).cast("date").alias("changed_in"),
            F.when(reached, now).otherwise(F.col("o.complete")).alias("complete"),
        )

    return merge


def read_panel(spark: SparkSession, store: str, spec: PanelSpec = PanelSpec()) -> DataFrame:
    """The stored panel's complete rows, with ``changed_in``."""
    return read_or_empty(spark, f"{store}/panel", stored_schema(spec)).where("complete").select(
        *panel_schema(spec).names, "changed_in"
    )


def run_panel_refresh(
    spark: SparkSession,
    tables_dir: str,
    store: str,
    cutoff: dt.datetime = PANEL_CUTOFF,
    spec: PanelSpec = PanelSpec(),
    stop_after: int | None = None,
) -> DataFrame:
    """Keep the stored clean panel equal to a full build over the rows that have arrived.

    ``changed_in`` is the first day of the month whose batch last inserted a row
    or moved one of its values; null for rows as they were first built.
    """
    t = Tables(spark, tables_dir)
    instruments = t.instruments
    entities = instruments.where(~F.col("is_benchmark")).select("ticker")
    levels = entity_levels(entities, spec)

    def merge(batch_id: int, new: list[DataFrame]) -> None:
        quotes, observations = new
        arrived = [d.agg(F.max(c)).first()[0] for d, c in ((quotes, "loaded_at"), (observations, "published_at"))]
        latest = max(a for a in arrived if a is not None)
        supplied = merge_closes(spark, store, batch_id, quotes, instruments)
        merge_macro_batch(spark, store, batch_id, observations)

        closes, series = read_month_close(spark, store), read_series(spark, store)
        calendar = month_span(closes)
        if calendar[0] is None:
            return
        only_benchmark = instruments.where(F.col("is_benchmark"))
        benchmark_closes = closes.join(only_benchmark.select("ticker"), "ticker", "left_semi")
        shared = shared_months(PanelBuild(None, only_benchmark, series, spec, month_close=benchmark_closes, span=calendar))
        write_table(shared, f"{store}/shared_months/batch={batch_id}")
        shared = spark.read.parquet(f"{store}/shared_months/batch={batch_id}")
        earlier = f"{store}/shared_months/batch={batch_id - 1}"
        months = differing_months(spark.read.parquet(earlier) if path_exists(spark, earlier) else None, shared)

        everywhere = entities.select("ticker", F.explode(F.lit(months).cast("array<date>")).alias("month_end"))
        reached = reached_rows(supplied, closes, calendar[1], months).join(entities, "ticker", "left_semi")
        wanted = everywhere.unionByName(reached).distinct().checkpoint()
        # An old correction of a few instruments must not stretch the calendar of all others.
        recent = F.col("month_end") >= F.lit(min(months, default=calendar[0]))
        parts = [fresh_rows(closes, instruments, series, levels, wanted.where(part), calendar, spec) for part in (recent, ~recent)]
        fresh = spark.createDataFrame([], panel_schema(spec))
        for part in parts:
            fresh = fresh if part is None else fresh.unionByName(part)
        updates = wanted.join(fresh.withColumn("complete", F.lit(True)), KEY, "left").fillna(False, ["complete"])
        batch_month = latest.date().replace(day=1) if latest >= cutoff else None
        upsert_partitions(spark, f"{store}/panel", updates, "month_end", stored_schema(spec), merge_panel(spec, batch_month))

    feeds = [(t.price_quotes, "loaded_at"), (t.macro_observations, "published_at")]
    merge_batches(BatchLog(spark, f"{store}/_batches"), feeds, cutoff, merge, stop_after)
    return read_panel(spark, store, spec)


def panel_refresh_affected_only_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored panel after an initial build and monthly refreshes, with the batch that last changed each row."""
    return run_panel_refresh(spark, tables_dir, new_run_folder(spark, "panel_refresh"))


def panel_refresh_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored clean panel after an initial build and monthly refreshes."""
    return panel_refresh_affected_only_job(spark, tables_dir).drop("changed_in")
