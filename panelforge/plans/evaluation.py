"""Jobs that evaluate saved model scores against the realized labels of the panel.

Saved scores (one probability per model run, instrument and month) are
paired with the chronological split of the clean panel, then reduced to
per-(run, split) metrics, a tuning leaderboard and its winner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.config import PanelSpec
from panelforge.operators import metrics as M
from panelforge.operators.intervals import measure_intervals
from panelforge.operators.ranking import LEADERBOARD_COLUMNS, best_candidate, grid_table, leaderboard
from panelforge.operators.scaling import chronological_split
from panelforge.plans.build import panel_build
from panelforge.session import new_run_folder
from panelforge.sources.scores import latest_scores
from panelforge.sources.sinks import read_back, write_report
from panelforge.sources.tables import Tables

GROUP = ["run_id", "split"]

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.IntegerType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("precision", T.DoubleType()),
        T.StructField("recall", T.DoubleType()),
        T.StructField("f1", T.DoubleType()),
        T.StructField("roc_auc", T.DoubleType()),
        T.StructField("pred_0", T.LongType()),
        T.StructField("pred_1", T.LongType()),
    ]
)


def predicted_class(prob: str = "prob_up", threshold: float = 0.5) -> F.Column:
    """1 when the probability is strictly above the threshold, else 0."""
    return F.when(F.col(prob) > F.lit(threshold), F.lit(1)).otherwise(F.lit(0)).cast("int")


def pair_scores(scores: DataFrame, split_rows: DataFrame) -> DataFrame:
    """Latest score per (run, ticker, month) joined to its split row and label."""
    latest = latest_scores(scores)
    labels = split_rows.select("ticker", "month_end", "split", "target")
    return latest.join(labels, ["ticker", "month_end"], "inner").select(
        "run_id", "ticker", "month_end", "split", "target", "prob_up", predicted_class().alias("prediction")
    )


def split_rows_of(spark: SparkSession, tables_dir: str, spec: PanelSpec = PanelSpec()) -> DataFrame:
    clean = panel_build(spark, tables_dir, spec).clean_panel
    return chronological_split(clean, spec.splits)


def scored_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pair_scores(Tables(spark, tables_dir).model_scores, split_rows_of(spark, tables_dir))


def metrics_report(scored: DataFrame) -> DataFrame:
    """evaluate_splits' report: one row per (run_id, dataset)."""
    return M.evaluate(scored, GROUP, "prob_up").withColumnRenamed("split", "dataset")


def scored_outcomes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each saved score with its realized label, split and predicted class."""
    return scored_outcomes(spark, tables_dir)


def split_accuracy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.threshold_metrics(scored_outcomes(spark, tables_dir), GROUP).select(*GROUP, "n", "accuracy")


def split_precision_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.threshold_metrics(scored_outcomes(spark, tables_dir), GROUP).select(*GROUP, "precision")


def split_recall_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.threshold_metrics(scored_outcomes(spark, tables_dir), GROUP).select(*GROUP, "recall")


def split_f1_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.threshold_metrics(scored_outcomes(spark, tables_dir), GROUP).select(*GROUP, "f1")


def split_roc_auc_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.exact_roc_auc(scored_outcomes(spark, tables_dir), GROUP, "prob_up")


def approx_roc_auc_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.approx_roc_auc(scored_outcomes(spark, tables_dir), GROUP, "prob_up")


def prediction_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.confusion_counts(scored_outcomes(spark, tables_dir), GROUP).select(*GROUP, "pred_0", "pred_1")


def confusion_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.confusion_matrix(scored_outcomes(spark, tables_dir), GROUP)


def classification_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.classification_report(scored_outcomes(spark, tables_dir), GROUP)


def dataset_order() -> F.Column:
    """Sort key putting Train, then Validation, then Test."""
    return F.when(F.col("dataset") == "Train", 0).when(F.col("dataset") == "Validation", 1).otherwise(2)


def evaluate_splits_to(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    """Store the metrics report as one header-bearing file and return it read back."""
    report = metrics_report(scored_outcomes(spark, tables_dir))
    write_report(report, f"{folder}/metrics", [F.col("run_id"), dataset_order()])
    return read_back(spark, f"{folder}/metrics", METRICS_SCHEMA, fmt="csv")


def evaluate_splits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All measures per model run and split, stored as one report file."""
    return evaluate_splits_to(spark, tables_dir, new_run_folder(spark, "evaluate_splits"))


def tuning_leaderboard_of(spark: SparkSession, tables_dir: str, spec: PanelSpec = PanelSpec()) -> DataFrame:
    report = metrics_report(scored_outcomes(spark, tables_dir))
    return leaderboard(report, grid_table(spark, spec.grid))


def tuning_leaderboard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved runs ranked by validation ROC-AUC, stored as one file sorted by rank."""
    board = tuning_leaderboard_of(spark, tables_dir)
    folder = new_run_folder(spark, "tuning_leaderboard")
    write_report(board, f"{folder}/tuning", ["rank"])
    return read_back(spark, f"{folder}/tuning", leaderboard_schema(), fmt="csv")


def leaderboard_schema() -> T.StructType:
    ints = {"rank", "run_id", "n_estimators", "max_depth", "min_samples_leaf"}
    longs = {"valid_pred_0", "valid_pred_1"}
    return T.StructType(
        [
            T.StructField(c, T.IntegerType() if c in ints else T.LongType() if c in longs else T.DoubleType())
            for c in LEADERBOARD_COLUMNS
        ]
    )


def best_candidate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return best_candidate(tuning_leaderboard_of(spark, tables_dir))


def report_sink_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the tuning and metrics reports as single files twice, read the metrics back."""
    scored = scored_outcomes(spark, tables_dir).persist()
    report = metrics_report(scored)
    board = leaderboard(report, grid_table(spark, PanelSpec().grid))
    folder = new_run_folder(spark, "report_sink")
    for _ in range(2):
        write_report(board, f"{folder}/tuning", ["rank"])
        write_report(report, f"{folder}/metrics", [F.col("run_id"), dataset_order()])
    scored.unpersist()
    return read_back(spark, f"{folder}/metrics", METRICS_SCHEMA, fmt="csv")


def metric_confidence_intervals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How certain each measure of every saved run is, as the months could have been others."""
    found = measure_intervals(scored_outcomes(spark, tables_dir), GROUP, "prob_up")
    return found.select("run_id", F.col("split").alias("dataset"), "measure", "value", "n_months", "ci_low", "ci_high")


# -- monthly order -------------------------------------------------------------

# Weights of the products of values 0 to 3 months apart in the variance of a mean of correlated months.
LAG_WEIGHTS = (1.0, 1.5, 1.0, 0.5)


def _average_rank(value: str, group: list[str]) -> F.Column:
    """Rank within the group; tied values share the average of their ranks."""
    ties = F.count(F.lit(1)).over(Window.partitionBy(*group, value))
    return F.rank().over(Window.partitionBy(*group).orderBy(value)) + (ties - 1) / 2


def score_rank_correlation(scored: DataFrame) -> DataFrame:
    """How well scores order the instruments of each month by next month's return, and the mean over months.

    ``scored`` has ``run_id``, ``month_end``, ``split``, ``prob_up`` and
    ``next_ret``. A month in which either has a single value has no correlation.
    """
    month = ["run_id", "split", "month_end"]
    ranks = scored.select(*month, "prob_up", "next_ret").select(
        "*", _average_rank("prob_up", month).alias("p"), _average_rank("next_ret", month).alias("r")
    )
    varies = (F.min("p") < F.max("p")) & (F.min("r") < F.max("r"))
    monthly = ranks.groupBy(*month).agg(F.count(F.lit(1)).alias("n"), F.when(varies, F.corr("p", "r")).alias("rank_corr"))
    run = Window.partitionBy("run_id", "split")
    dated = Window.partitionBy("run_id", "split", F.col("rank_corr").isNull()).orderBy("month_end")
    d = F.col("rank_corr") - F.col("mean_corr")
    monthly = monthly.withColumn("mean_corr", F.avg("rank_corr").over(run)).withColumn("_d", d)
    products = sum(w * F.col("_d") * F.coalesce(F.lag("_d", k).over(dated), F.lit(0.0)) for k, w in enumerate(LAG_WEIGHTS))
    m = F.count("rank_corr").over(run)
    return monthly.withColumn("_products", products).select(
        "run_id",
        "month_end",
        F.col("split").alias("dataset"),
        "n",
        "rank_corr",
        "mean_corr",
        F.when(m >= 2, F.sqrt(F.greatest(F.sum("_products").over(run), F.lit(0.0))) / m).alias("std_error"),
    )


def score_rank_correlation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank correlation of every saved run's scores with next month's returns; returns equal to 9 decimals tie."""
    split_rows = split_rows_of(spark, tables_dir)
    returns = split_rows.select("ticker", "month_end", F.round("next_etf_ret", 9).alias("next_ret"))
    scored = pair_scores(Tables(spark, tables_dir).model_scores, split_rows)
    return score_rank_correlation(scored.join(returns, ["ticker", "month_end"]))
