"""Leaderboards and top-k lists over small report tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.config import Candidate
from panelforge.session import work_root

GRID_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.IntegerType()),
        T.StructField("n_estimators", T.IntegerType()),
        T.StructField("learning_rate", T.DoubleType()),
        T.StructField("max_depth", T.IntegerType()),
        T.StructField("min_samples_leaf", T.IntegerType()),
        T.StructField("subsample", T.DoubleType()),
    ]
)

HYPERPARAMETERS = ["n_estimators", "learning_rate", "max_depth", "min_samples_leaf", "subsample"]

LEADERBOARD_COLUMNS = (
    ["rank", "run_id"]
    + HYPERPARAMETERS
    + [
        "train_accuracy",
        "train_roc_auc",
        "valid_accuracy",
        "valid_roc_auc",
        "valid_precision",
        "valid_recall",
        "valid_f1",
        "valid_pred_0",
        "valid_pred_1",
    ]
)


def grid_table(spark: SparkSession, grid: tuple[Candidate, ...]) -> DataFrame:
    """The tuning grid as a table keyed by run_id (its grid position)."""
    rows = [(c.run_id, c.n_estimators, c.learning_rate, c.max_depth, c.min_samples_leaf, c.subsample) for c in grid]
    return spark.createDataFrame(rows, GRID_SCHEMA)


def leaderboard(
    metrics: DataFrame,
    grid: DataFrame,
    train_name: str = "Train",
    valid_name: str = "Validation",
    split_col: str = "dataset",
) -> DataFrame:
    """Runs ranked by validation ROC-AUC, highest first, NULLs last, ties to the smaller run_id.

    ``metrics`` has one row per (run_id, split) and is read once, since it may
    stand for scoring every row with every model. The ranking window runs over
    one row per run, a report-sized table.
    """

    def of(split: str, measure: str, name: str) -> Column:
        return F.max(F.when(F.col(split_col) == split, F.col(measure))).alias(f"{name}_{measure}")

    runs = metrics.groupBy("run_id").agg(
        *[of(train_name, c, "train") for c in ("accuracy", "roc_auc")],
        *[of(valid_name, c, "valid") for c in ("accuracy", "roc_auc", "precision", "recall", "f1", "pred_0", "pred_1")],
    )
    board = runs.join(F.broadcast(grid), "run_id", "left")
    w = Window.orderBy(F.col("valid_roc_auc").desc_nulls_last(), F.col("run_id").asc())
    return board.withColumn("rank", F.row_number().over(w).cast("int")).select(*LEADERBOARD_COLUMNS)


def best_candidate(board: DataFrame) -> DataFrame:
    """The rank-1 run's id and hyperparameters; no row for an empty board."""
    return board.where(F.col("rank") == 1).select(
        F.col("run_id").cast("int"),
        F.col("n_estimators").cast("int"),
        F.col("learning_rate").cast("double"),
        F.col("max_depth").cast("int"),
        F.col("min_samples_leaf").cast("int"),
        F.col("subsample").cast("double"),
    )


def top_k(df: DataFrame, value: str, tie: str, k: int) -> DataFrame:
    """The k rows with the highest ``value``, ties to the smaller ``tie``, ranked from 1.

    ``orderBy(...).limit(k)`` plans as a TakeOrderedAndProject: each task
    keeps its own top k and only those reach the final merge.
    """
    top = df.orderBy(F.col(value).desc(), F.col(tie).asc()).limit(k)
    w = Window.orderBy(F.col(value).desc(), F.col(tie).asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def top_k_per_group(df: DataFrame, group: list[str], order: list[F.Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows of each group under ``order``, numbered from 1.

    Written as ``row_number() <= k`` so Spark plans a partial group limit
    before the shuffle: every task forwards at most k rows per group, and a
    group holding most of the rows never reaches one task whole.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= F.lit(k))


def with_position(rows: DataFrame, order: list[str | Column], name: str = "position") -> DataFrame:
    """``rows`` with their 0-based place in the order of the whole table; ties follow in any order.

    Rows are dealt out by ranges of the order and sorted within each, so no
    task sees the whole table. They are checkpointed, because drawing the
    ranges a second time could give others; one number per range then shifts
    the places within it.
    """
    work_root(rows.sparkSession)
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    # The id counts the rows of a partition in its lower 33 bits; the partition stands above them.
    numbered = sorted_rows.withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    numbered = numbered.withColumn("_range", F.shiftright("_id", 33))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    sizes = numbered.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    place = F.col("_offset") + F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    return numbered.join(F.broadcast(offsets), "_range").select(*rows.columns, place.alias(name))
