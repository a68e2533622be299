"""Jobs from the stored model splits to a tuned, refit, evaluated and explained model.

The grid is tuned on the date split only: every candidate is fit on Train and
judged on Validation; Validation and Test rows never reach a fit. The winner
is refit on Train alone with the same seed, scored on all three splits and
reported. Fitted models are kept for the life of the Python process, keyed by
the stored splits they were trained on, so the reports of one run share one
tuning pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.config import Candidate, PanelSpec
from panelforge.operators import metrics as M
from panelforge.operators.encoding import dense_feature_names
from panelforge.operators import model as ML
from panelforge.operators.ranking import grid_table, leaderboard, top_k
from panelforge.plans.evaluation import METRICS_SCHEMA, dataset_order, leaderboard_schema
from panelforge.plans.splits import model_splits_build_to, read_splits
from panelforge.session import new_run_folder
from panelforge.sources.sinks import read_back, write_report, write_sorted

TOP_K = 15


@dataclass
class TunedModel:
    """Outcome of tuning on stored splits."""

    board: DataFrame
    best: Candidate
    model: GBTClassificationModel
    scored: DataFrame
    feature_list: DataFrame


# Tuned models of this process, by application, run folder and all settings.
_TUNED: dict[tuple[str, str, PanelSpec], TunedModel] = {}


def _candidate_of(grid: tuple[Candidate, ...], run_id: int) -> Candidate:
    return next(c for c in grid if c.run_id == run_id)


def stored_assembler(spark: SparkSession, run_folder: str, spec: PanelSpec = PanelSpec()) -> ML.FeatureAssembler:
    """Makes model vectors for the instruments of a stored panel."""
    features = spark.read.parquet(f"{run_folder}/panel_build/feature_list")
    n_levels = features.where(F.col("feature_index") > len(dense_feature_names(spec))).count() + 1
    return ML.FeatureAssembler(spark, n_levels)


def assembled_splits(
    spark: SparkSession, run_folder: str, spec: PanelSpec = PanelSpec()
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Stored split rows as feature vectors, their training layout, and the feature list."""
    features = spark.read.parquet(f"{run_folder}/panel_build/feature_list")
    rows = read_splits(spark, f"{run_folder}/model_splits/splits")
    assembled = stored_assembler(spark, run_folder, spec).transform(rows)
    train = ML.training_rows(assembled.where(F.col("split") == spec.splits[0][0]), spec.train_partitions).persist()
    return assembled, train, features


def tune(spark: SparkSession, run_folder: str, spec: PanelSpec = PanelSpec(), parallelism: int = 4) -> TunedModel:
    """Grid search on Train/Validation, refit of the winner on Train, scores of every split."""
    key = (spark.sparkContext.applicationId, run_folder, spec)
    if key in _TUNED:
        return _TUNED[key]
    assembled, train, features = assembled_splits(spark, run_folder, spec)
    models = ML.fit_all(train, spec.grid, parallelism)
    names = [spec.splits[0][0], spec.splits[1][0]]
    held = assembled.where(F.col("split").isin(names))
    scored = ML.score_all(models, held, ["split", "target"])
    report = M.evaluate(scored, ["run_id", "split"], "prob_up").withColumnRenamed("split", "dataset")
    board = leaderboard(report, grid_table(spark, spec.grid)).checkpoint()
    top = board.where(F.col("rank") == 1).select("run_id").first()
    best = _candidate_of(spec.grid, top["run_id"])
    refit = ML.fit(train, best)
    train.unpersist()
    final = ML.score(refit, assembled).select("ticker", "month_end", "split", "target", "prob_up", "prediction")
    tuned = TunedModel(board, best, refit, final, features)
    _TUNED[key] = tuned
    return tuned


def prepared_run(spark: SparkSession, tables_dir: str) -> str:
    """A run folder holding the stored panel and model splits of ``tables_dir``."""
    folder = new_run_folder(spark, "model_run")
    model_splits_build_to(spark, tables_dir, folder)
    return folder


# Run folders of this process, by application, tables folder and the state of its files.
_PREPARED: dict[tuple[str, str, tuple], str] = {}


def file_state(spark: SparkSession, tables_dir: str) -> tuple:
    """Name, size and change time of every file of the tables the panel is built from."""
    jvm = spark.sparkContext._jvm
    found = []
    for table in ("price_quotes", "instruments", "macro_observations"):
        path = jvm.org.apache.hadoop.fs.Path(f"{tables_dir}/{table}.parquet")
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
        while files.hasNext():
            file = files.next()
            found.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return tuple(sorted(found))


def _prepared(spark: SparkSession, tables_dir: str) -> str:
    key = (spark.sparkContext.applicationId, tables_dir, file_state(spark, tables_dir))
    if key not in _PREPARED:
        _PREPARED[key] = prepared_run(spark, tables_dir)
    return _PREPARED[key]


def prepared_folder(spark: SparkSession, tables_dir: str) -> str:
    """The run folder of ``tables_dir`` shared by the model jobs of this application."""
    return _prepared(spark, tables_dir)


def evaluate_scored(scored: DataFrame) -> DataFrame:
    """Metrics of the refit model per split, in the saved-score report's layout."""
    return (
        M.evaluate(scored, ["split"], "prob_up")
        .withColumnRenamed("split", "dataset")
        .select("dataset", "accuracy", "precision", "recall", "f1", "roc_auc", "pred_0", "pred_1")
    )


def train_and_report_in(spark: SparkSession, run_folder: str, spec: PanelSpec = PanelSpec()) -> DataFrame:
    """Tune, refit, evaluate and store the tuning, metrics and importance reports."""
    tuned = tune(spark, run_folder, spec)
    reports = f"{run_folder}/reports"
    write_report(tuned.board, f"{reports}/tuning", ["rank"])
    write_report(evaluate_scored(tuned.scored), f"{reports}/metrics", [dataset_order()])
    imp = ML.importances(spark, tuned.model, tuned.feature_list)
    write_sorted(imp, f"{reports}/feature_importance", [F.col("importance").desc(), "feature_index"])
    fields = [f for f in METRICS_SCHEMA.fields if f.name != "run_id"]
    return read_back(spark, f"{reports}/metrics", T.StructType(fields), fmt="csv")


def grid_search_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every grid candidate fit on Train, with training and validation measures, ranked."""
    folder = _prepared(spark, tables_dir)
    board = tune(spark, folder).board
    write_report(board, f"{folder}/grid_search/tuning", ["rank"])
    return read_back(spark, f"{folder}/grid_search/tuning", leaderboard_schema(), fmt="csv")


def gbt_fit_job(spark: SparkSession, tables_dir: str, candidate: Candidate | None = None) -> DataFrame:
    """Fit one candidate on Train (by default the last grid entry) and describe its trees."""
    spec = PanelSpec()
    c = candidate or spec.grid[-1]
    folder = _prepared(spark, tables_dir)
    _, train, _ = assembled_splits(spark, folder)
    model = ML.fit(train, c)
    train.unpersist()
    return ML.tree_summary(spark, model).withColumn("run_id", F.lit(c.run_id))


def refit_best_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The winning candidate refit on Train only: its parameters and its trees."""
    tuned = tune(spark, _prepared(spark, tables_dir))
    b = tuned.best
    return ML.tree_summary(spark, tuned.model).select(
        F.lit(b.run_id).alias("run_id"),
        F.lit(b.n_estimators).alias("n_estimators"),
        F.lit(b.learning_rate).alias("learning_rate"),
        F.lit(b.max_depth).alias("max_depth"),
        F.lit(b.min_samples_leaf).alias("min_samples_leaf"),
        F.lit(b.subsample).alias("subsample"),
        "*",
    )


def score_panel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every split row scored by the refit winner: probability and predicted class."""
    return tune(spark, _prepared(spark, tables_dir)).scored


def feature_importance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impurity importance of each feature in the refit winner, stored highest first."""
    folder = _prepared(spark, tables_dir)
    tuned = tune(spark, folder)
    imp = ML.importances(spark, tuned.model, tuned.feature_list)
    write_sorted(imp, f"{folder}/importance/feature_importance", [F.col("importance").desc(), "feature_index"])
    return imp


def importance_top_k_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen most important features, ties to the smaller feature index."""
    tuned = tune(spark, _prepared(spark, tables_dir))
    imp = ML.importances(spark, tuned.model, tuned.feature_list)
    return top_k(imp, "importance", "feature_index", TOP_K).select("rank", "feature_index", "feature", "importance")


def train_and_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From stored splits to the refit winner's metrics, with all reports stored."""
    return train_and_report_in(spark, _prepared(spark, tables_dir))
