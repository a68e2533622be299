"""Next month's forecast: which instruments will beat the benchmark, from what is known today.

The panel's latest month has features but no outcome yet, so training drops it.
Here the model is tuned and fitted on the rows known at a given time, and then
scores exactly that month.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.config import PanelSpec
from panelforge.operators import model as ML
from panelforge.operators.encoding import dense_feature_names
from panelforge.operators.explain import contributions
from panelforge.operators.ranking import with_position
from panelforge.operators.scaling import scaled_array
from panelforge.plans.build import panel_build, store_panel
from panelforge.plans.splits import read_splits, store_model_splits
from panelforge.plans.training import TunedModel, file_state, stored_assembler, tune
from panelforge.session import new_run_folder
from panelforge.sources.sinks import write_table

AS_OF = dt.datetime(2025, 10, 1)

FORECAST_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("month_end", T.DateType()),
        T.StructField("prob_up", T.DoubleType()),
        T.StructField("prediction", T.IntegerType()),
        T.StructField("rank", T.IntegerType()),
    ]
)


@dataclass
class ForecastModel:
    """The model as of some time, and the rows of the month to forecast.

    ``latest`` has ``ticker``, ``month_end``, ``level_index`` and the unscaled
    dense features; ``scored`` has the same rows as the model sees and scores them.
    """

    folder: str
    spec: PanelSpec
    tuned: TunedModel
    latest: DataFrame
    scored: DataFrame


# Models of this process, by application, tables folder, the state of its files and all settings.
_FITTED: dict[tuple, ForecastModel] = {}


def last_full_month(time: dt.datetime) -> dt.date:
    """The end of the latest month that was over at ``time``."""
    return time.date().replace(day=1) - dt.timedelta(days=1)


def fit_forecast(spark: SparkSession, tables_dir: str, spec: PanelSpec) -> ForecastModel:
    """Build, tune and fit on rows that arrived before ``spec.known_before``, and score the last full month.

    An instrument is scored when all its dense features are known; its missing
    outcome doesn't matter.
    """
    key = (spark.sparkContext.applicationId, tables_dir, file_state(spark, tables_dir), spec)
    if key in _FITTED:
        return _FITTED[key]
    folder = new_run_folder(spark, "forecast_model")
    build = panel_build(spark, tables_dir, spec)
    store_panel(build, f"{folder}/panel_build")
    store_model_splits(spark, f"{folder}/panel_build", f"{folder}/model_splits", spec)
    dense = dense_feature_names(spec)
    month = build.full_panel.where(F.col("month_end") == F.lit(last_full_month(spec.known_before)))
    write_table(month.dropna(subset=dense).select("ticker", "month_end", "level_index", *dense), f"{folder}/latest")
    latest = spark.read.parquet(f"{folder}/latest")

    tuned = tune(spark, folder, spec)
    stats = spark.read.parquet(f"{folder}/model_splits/scaler_stats").where(F.col("feature_index") <= len(dense))
    scaled = scaled_array([(r["feature"], r["mean"], r["scale"]) for r in stats.orderBy("feature_index").collect()])
    rows = latest.select("ticker", "month_end", "level_index", scaled.alias("features"))
    scored = ML.score(tuned.model, stored_assembler(spark, folder, spec).transform(rows))
    _FITTED[key] = ForecastModel(folder, spec, tuned, latest, scored)
    return _FITTED[key]


def ranked(scored: DataFrame) -> DataFrame:
    """Forecasts of one month with their ``rank`` by probability, ties to the smaller ticker."""
    placed = with_position(
        scored.select("ticker", "month_end", "prob_up", "prediction"), [F.desc("prob_up"), F.asc("ticker")], "_place"
    )
    return placed.withColumn("rank", (F.col("_place") + 1).cast("int")).drop("_place")


def write_forecast(forecast: DataFrame, path: str) -> DataFrame:
    """Add a month's forecast to the table at ``path``, in place of an earlier one for that month; return the table."""
    (
        forecast.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month_end")
        .parquet(path)
    )
    table = forecast.sparkSession.read.schema(FORECAST_SCHEMA).parquet(path)
    return table.select(*FORECAST_SCHEMA.names)


def next_month_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every instrument's probability to beat the benchmark in October 2025, as known when that month began."""
    fitted = fit_forecast(spark, tables_dir, PanelSpec(known_before=AS_OF))
    table = write_forecast(ranked(fitted.scored), f"{fitted.folder}/forecasts")
    return table.where(F.col("month_end") == F.lit(last_full_month(AS_OF)))


def explained(spark: SparkSession, fitted: ForecastModel) -> DataFrame:
    """One row per forecast and feature: its unscaled value, and how far it moved the log-odds from ``base``.

    All instrument indicators together are the feature 'ETF', without a value.
    """
    dense = dense_feature_names(fitted.spec)
    train = read_splits(spark, f"{fitted.folder}/model_splits/splits", fitted.spec.splits[0][0])
    keys = ["ticker", "month_end"]
    moved = contributions(fitted.tuned.model, train, fitted.scored, len(dense), [*keys, "prob_up"])
    values = [*[F.col(name).cast("double") for name in dense], F.lit(None).cast("double")]
    parts = [
        F.struct(F.lit(name).alias("feature"), value.alias("value"), F.get("contributions", F.lit(k)).alias("contribution"))
        for k, (name, value) in enumerate(zip([*dense, "ETF"], values, strict=True))
    ]
    rows = moved.join(fitted.latest.select(*keys, *dense), keys)
    return rows.select(*keys, F.inline(F.array(*parts)), "base", "prob_up")


def forecast_explanations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much every feature moved each instrument's forecast for October 2025."""
    return explained(spark, fit_forecast(spark, tables_dir, PanelSpec(known_before=AS_OF)))
