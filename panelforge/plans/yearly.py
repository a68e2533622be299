"""Tuning and forecasting year by year, each year with a model of earlier years only.

A single split by date may favour a candidate by chance. Here the training window
grows from year to year; scaling statistics and every candidate's trees come from
its rows alone. Fits of several years run at once as concurrent Spark jobs. The
last years have the most rows and begin first, so that none of them runs alone at the end.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.config import PanelSpec
from panelforge.operators import metrics as M
from panelforge.operators import model as ML
from panelforge.operators.encoding import dense_feature_names
from panelforge.operators.ranking import GRID_SCHEMA, HYPERPARAMETERS, grid_table
from panelforge.operators.scaling import dense_stats, scaled_array
from panelforge.plans.build import panel_schema
from panelforge.plans.point_in_time import PointInTimeBuild
from panelforge.plans.training import prepared_folder, stored_assembler, tune
from panelforge.session import new_run_folder
from panelforge.sources.sinks import read_back, write_table
from panelforge.sources.tables import Tables

TUNED_YEARS = range(2017, 2023)
# Years whose models are fitted at once; each fits several candidates at once as well.
YEARS_AT_ONCE = 3

YEARLY_SCHEMA = T.StructType(
    [
        GRID_SCHEMA["run_id"],
        T.StructField("valid_year", T.IntegerType()),
        *[GRID_SCHEMA[c] for c in HYPERPARAMETERS],
        T.StructField("n_train", T.LongType()),
        T.StructField("n_valid", T.LongType()),
        T.StructField("valid_accuracy", T.DoubleType()),
        T.StructField("valid_roc_auc", T.DoubleType()),
        T.StructField("mean_roc_auc", T.DoubleType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("split_rank", T.IntegerType()),
    ]
)


def in_years(panel: DataFrame, first: int, last: int) -> DataFrame:
    """Panel rows from the beginning of ``first`` to the end of ``last``."""
    return panel.where(F.col("month_end").between(F.lit(dt.date(first, 1, 1)), F.lit(dt.date(last, 12, 31))))


@dataclass
class FittedPeriod:
    """Every candidate fitted on the rows of some years, with the scaling of those rows."""

    models: dict[int, GBTClassificationModel]
    n_rows: int
    assembler: ML.FeatureAssembler
    stats: list[tuple[str, float | None, float | None]]

    def assembled(self, panel: DataFrame) -> DataFrame:
        """Panel rows with the vectors that the models read, beside their own columns."""
        return self.assembler.transform(panel.withColumn("features", scaled_array(self.stats)))


def fit_period(
    panel: DataFrame, assembler: ML.FeatureAssembler, first: int, last: int, spec: PanelSpec = PanelSpec()
) -> FittedPeriod | None:
    """Scale and fit on the years ``first`` to ``last``, reading no other row; None when they have no rows."""
    rows = in_years(panel, first, last)
    n_rows = rows.count()
    if n_rows == 0:
        return None
    fitted = FittedPeriod({}, n_rows, assembler, dense_stats(rows, dense_feature_names(spec)))
    train = ML.training_rows(fitted.assembled(rows), spec.train_partitions).persist()
    fitted.models = ML.fit_all(train, spec.grid)
    train.unpersist()
    return fitted


def scores_by_year(
    panel: DataFrame, assembler: ML.FeatureAssembler, years: range, spec: PanelSpec = PanelSpec()
) -> DataFrame | None:
    """Every candidate's scores of each year's rows, by models of all earlier years; None without any such year."""
    start = spec.splits[0][1].year

    def scored(year: int) -> DataFrame | None:
        fitted = fit_period(panel, assembler, start, year - 1, spec)
        if fitted is None:
            return None
        valid = fitted.assembled(in_years(panel, year, year))
        return ML.score_all(fitted.models, valid, ["target"]).select(
            "*", F.lit(year).alias("valid_year"), F.lit(fitted.n_rows).cast("bigint").alias("n_train")
        )

    with ThreadPoolExecutor(YEARS_AT_ONCE) as pool:
        found = [s for s in pool.map(scored, sorted(years, reverse=True)) if s is not None]
    return reduce(DataFrame.unionByName, found) if found else None


def yearly_report(scored: DataFrame, grid: DataFrame, board: DataFrame) -> DataFrame:
    """Measures per candidate and year, and the candidates' ranks by their mean ROC-AUC and on the single split.

    The ranking runs over one row per candidate.
    """
    key = ["run_id", "valid_year", "n_train"]
    measures = M.evaluate(scored, key, "prob_up").select(
        *key,
        (F.col("pred_0") + F.col("pred_1")).alias("n_valid"),
        F.col("accuracy").alias("valid_accuracy"),
        F.col("roc_auc").alias("valid_roc_auc"),
    ).checkpoint()
    means = measures.groupBy("run_id").agg(F.avg("valid_roc_auc").alias("mean_roc_auc"))
    order = Window.orderBy(F.desc_nulls_last("mean_roc_auc"), "run_id")
    ranks = means.withColumn("rank", F.row_number().over(order))
    split_ranks = board.select("run_id", F.col("rank").alias("split_rank"))
    return measures.join(ranks, "run_id").join(grid, "run_id").join(split_ranks, "run_id", "left").select(
        *YEARLY_SCHEMA.names
    )


def grid_search_by_year(spark: SparkSession, run_folder: str, spec: PanelSpec = PanelSpec()) -> DataFrame:
    """The yearly tuning table of a stored panel, written to its run folder in place of an older one."""
    panel = read_back(spark, f"{run_folder}/panel_build/panel", panel_schema(spec))
    scored = scores_by_year(panel, stored_assembler(spark, run_folder, spec), TUNED_YEARS, spec)
    if scored is None:
        report = spark.createDataFrame([], YEARLY_SCHEMA)
    else:
        report = yearly_report(scored, grid_table(spark, spec.grid), tune(spark, run_folder, spec).board)
    write_table(report, f"{run_folder}/grid_search/by_year")
    return read_back(spark, f"{run_folder}/grid_search/by_year", YEARLY_SCHEMA)


def grid_search_by_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every candidate fitted on all years before each of 2017 to 2022 and judged on that year."""
    return grid_search_by_year(spark, prepared_folder(spark, tables_dir))


# -- a new model every year ------------------------------------------------------

BACKTEST_YEARS = range(2019, 2026)
# Years before the forecast one that choose among the candidates; they fit none.
CHOOSING_YEARS = 2

BACKTEST_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("month_end", T.DateType()),
        T.StructField("run_id", T.IntegerType()),
        T.StructField("prob_up", T.DoubleType()),
        T.StructField("prediction", T.IntegerType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("target", T.IntegerType()),
        T.StructField("next_etf_ret", T.DoubleType()),
        T.StructField("next_spy_ret", T.DoubleType()),
    ]
)


def best_run(scored: DataFrame, spec: PanelSpec) -> int:
    """The candidate with the highest ROC-AUC, ties and missing values to the smaller run."""
    measured = M.exact_roc_auc(scored, ["run_id"], "prob_up").orderBy(F.desc_nulls_last("roc_auc"), "run_id").first()
    return measured["run_id"] if measured else min(c.run_id for c in spec.grid)


def walk_forward(panel: DataFrame, assembler: ML.FeatureAssembler, years: range, spec: PanelSpec = PanelSpec()) -> DataFrame:
    """Forecast each year's months with a model fitted and chosen on earlier years only.

    The two years before the forecast one choose the candidate, all years before
    those fit it. A year without rows to fit on is left out.
    """
    start = spec.splits[0][1].year
    spark = panel.sparkSession

    def forecast(year: int) -> DataFrame | None:
        fitted = fit_period(panel, assembler, start, year - CHOOSING_YEARS - 1, spec)
        if fitted is None:
            return None
        choosing = fitted.assembled(in_years(panel, year - CHOOSING_YEARS, year - 1))
        run_id = best_run(ML.score_all(fitted.models, choosing, ["target"]), spec)
        rows = fitted.assembled(in_years(panel, year, year))
        return ML.score_all({run_id: fitted.models[run_id]}, rows, ["ticker", "month_end", "target", "next_etf_ret", "next_spy_ret"])

    with ThreadPoolExecutor(YEARS_AT_ONCE) as pool:
        found = [s for s in pool.map(forecast, sorted(years, reverse=True)) if s is not None]
    if not found:
        return spark.createDataFrame([], BACKTEST_SCHEMA)
    month = Window.partitionBy("month_end").orderBy(F.desc("prob_up"), "ticker")
    return reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(month)).select(*BACKTEST_SCHEMA.names)


def walk_forward_backtest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecasts of every month from 2019 on, each by a model made before its year from features known at the time."""
    t = Tables(spark, tables_dir)
    build = PointInTimeBuild(t.price_quotes, t.instruments, t.macro_observations)
    folder = new_run_folder(spark, "walk_forward")
    write_table(build.clean_panel, f"{folder}/panel")
    panel = read_back(spark, f"{folder}/panel", panel_schema())
    assembler = ML.FeatureAssembler(spark, build.levels.count())
    write_table(walk_forward(panel, assembler, BACKTEST_YEARS), f"{folder}/forecasts")
    return read_back(spark, f"{folder}/forecasts", BACKTEST_SCHEMA)
