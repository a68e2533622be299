"""Boosted-tree classification on the stored splits with MLlib.

Rows carry the scaled dense features as an array and the entity level as an
integer; the model sees the dense features followed by one indicator per
level above 0, as a sparse vector, so the stored rows stay small however many
entities there are. A fit over many entities gets only the indicators that can
win a split, see ``level_splits``. (Trees split on order only, so 0/1 indicators and
their standardized values give the same partitions of the rows.)
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import OneHotEncoder, OneHotEncoderModel, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.config import SEED, Candidate
from panelforge.operators.joins import bounded_broadcast
from panelforge.operators.level_splits import overlooked_levels, telling_levels, with_level_columns

FEATURES_COL = "_x"

# Training rows that one task takes, unless the number of tasks is given. Every tree starts
# all tasks again, which costs more than reading a few ten thousand rows.
ROWS_PER_TASK = 100_000

# Rows times levels up to which a fit gets the indicators of all levels at once.
INDICATOR_CELLS = 20_000_000


class FeatureAssembler:
    """Turns (features array, level_index) rows into MLlib feature vectors."""

    def __init__(self, spark: SparkSession, n_levels: int):
        self.n_levels = n_levels
        self.encoder: OneHotEncoderModel | None = None
        if n_levels > 1:
            # Level k >= 1 maps to slot k - 1; level 0 maps to the last slot,
            # which dropLast removes, so level 0 is all zeros. Fitting on every
            # level fixes the vector size whatever levels a split contains.
            levels = spark.range(n_levels).select(self._slot(F.col("id")).alias("_slot"))
            self.encoder = OneHotEncoder(inputCols=["_slot"], outputCols=["_onehot"], dropLast=True).fit(levels)

    def _slot(self, level: F.Column) -> F.Column:
        return F.when(level == 0, F.lit(self.n_levels - 1)).otherwise(level - 1).cast("double")

    def transform(self, rows: DataFrame) -> DataFrame:
        df = rows.withColumn("_dense", array_to_vector("features"))
        if self.encoder is None:
            return df.withColumnRenamed("_dense", FEATURES_COL)
        df = self.encoder.transform(df.withColumn("_slot", self._slot(F.col("level_index"))))
        out = VectorAssembler(inputCols=["_dense", "_onehot"], outputCol=FEATURES_COL).transform(df)
        return out.drop("_dense", "_onehot", "_slot")


def classifier(c: Candidate, seed: int = SEED) -> GBTClassifier:
    """MLlib booster for one candidate: no early stopping, all features per split."""
    return GBTClassifier(
        featuresCol=FEATURES_COL,
        labelCol="_label",
        maxIter=c.n_estimators,
        stepSize=c.learning_rate,
        maxDepth=c.max_depth,
        minInstancesPerNode=c.min_samples_leaf,
        subsamplingRate=c.subsample,
        featureSubsetStrategy="all",
        lossType="logistic",
        seed=seed,
    )


def training_rows(assembled: DataFrame, partitions: int | None = None) -> DataFrame:
    """Training rows in a fixed layout, so a seed always gives the same model.

    Without a number of ``partitions`` it follows from the number of rows.
    MLlib samples per partition; hash partitioning by key to a given count and
    sorting within partitions makes the row layout independent of how the
    input happened to be read.
    """
    if partitions is None:
        partitions = 1 + assembled.count() // ROWS_PER_TASK
    return (
        assembled.withColumn("_label", F.col("target").cast("double"))
        .repartition(partitions, "ticker", "month_end")
        .sortWithinPartitions("ticker", "month_end")
    )


def _fit_together(train: DataFrame, candidates: list[Candidate], seed: int, parallelism: int) -> list[GBTClassificationModel]:
    """A model for each candidate; several fits run at once as concurrent Spark jobs."""
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(candidates)))) as pool:
        return list(pool.map(lambda c: classifier(c, seed).fit(train), candidates))


def fit_each(
    train: DataFrame, candidates: list[Candidate], seed: int = SEED, parallelism: int = 4, cells: int = INDICATOR_CELLS
) -> dict[Candidate, GBTClassificationModel]:
    """A model for each candidate over the dense features and the indicators of all levels.

    With more than ``cells`` rows times levels, fits get the indicators of some
    levels, and are repeated with any other that would have won a split.
    """
    n_rows, top, n_dense = train.agg(F.count(F.lit(1)), F.max("level_index"), F.max(F.size("features"))).first()
    if n_rows * (top or 0) <= cells:
        return dict(zip(candidates, _fit_together(train, candidates, seed, parallelism)))
    levels = sorted(telling_levels(train, min(c.min_samples_leaf for c in candidates)))
    fitted: dict[Candidate, GBTClassificationModel] = {}
    waiting = candidates
    while waiting:
        # Array positions count from 1, and 0 stands for every level that is not in the list.
        place = F.array_position(F.lit(levels).cast("array<int>"), F.col("level_index"))
        assembler = FeatureAssembler(train.sparkSession, len(levels) + 1)
        rows = assembler.transform(train.select("features", "_label", place.alias("level_index")))
        rows = rows.select(FEATURES_COL, "_label").persist()  # each fit reads them several times before it starts
        models = _fit_together(rows, waiting, seed, parallelism)
        rows.unpersist()
        fresh = {c: with_level_columns(m, levels, n_dense) for c, m in zip(waiting, models)}
        fitted |= fresh
        if not levels:  # no level has enough rows for a split of its own
            break
        overlooked = overlooked_levels(train, fresh, levels, n_dense, seed)
        waiting = [c for c in waiting if overlooked[c]]
        levels = sorted({*levels, *(level for found in overlooked.values() for level in found)})
    return fitted


def fit(train: DataFrame, c: Candidate, seed: int = SEED) -> GBTClassificationModel:
    return fit_each(train, [c], seed)[c]


def first_trees(model: GBTClassificationModel, n: int) -> GBTClassificationModel:
    """The model as it was after ``n`` boosting steps: each step only adds a tree."""
    if n >= model.getNumTrees:
        return model
    jvm = SparkSession.active().sparkContext._jvm
    tree_class = jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel
    trees = JavaWrapper._new_java_array([t._java_obj for t in model.trees[:n]], tree_class)
    weights = JavaWrapper._new_java_array(list(model.treeWeights[:n]), jvm.double)
    shorter = JavaWrapper._new_java_obj(
        "org.apache.spark.ml.classification.GBTClassificationModel", f"{model.uid}_{n}", trees, weights
    )
    return GBTClassificationModel(shorter).setFeaturesCol(FEATURES_COL)


def fit_all(train: DataFrame, grid: tuple[Candidate, ...], parallelism: int = 4) -> dict[int, GBTClassificationModel]:
    """A model for every candidate; several fits run at once as concurrent Spark jobs.

    Candidates that differ only in their number of trees share one fit, of the
    largest number, and take their first trees from it.
    """
    longest: dict[Candidate, int] = {}
    for c in grid:
        alike = replace(c, run_id=0, n_estimators=0)
        longest[alike] = max(longest.get(alike, 0), c.n_estimators)
    fits = {alike: replace(alike, n_estimators=n) for alike, n in longest.items()}
    found = fit_each(train, list(fits.values()), parallelism=parallelism)
    models = {alike: found[c] for alike, c in fits.items()}
    return {c.run_id: first_trees(models[replace(c, run_id=0, n_estimators=0)], c.n_estimators) for c in grid}


def score_all(models: dict[int, GBTClassificationModel], rows: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` and every model's ``run_id``, ``prob_up`` and ``prediction``, from one pass over the rows."""
    for run_id, model in models.items():
        only = model.copy().setRawPredictionCol("").setPredictionCol("").setProbabilityCol(f"_p{run_id}")
        rows = only.transform(rows)
    scores = [
        F.struct(F.lit(run_id).alias("run_id"), vector_to_array(f"_p{run_id}")[1].alias("prob_up")) for run_id in models
    ]
    return rows.select(*keep, F.inline(F.array(*scores))).withColumn("prediction", _predicted(0.5))


def _predicted(threshold: float) -> F.Column:
    return F.when(F.col("prob_up") > F.lit(threshold), F.lit(1)).otherwise(F.lit(0)).cast("int")


def score(model: GBTClassificationModel, assembled: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Probability of class 1 and the class predicted by the strict threshold."""
    out = model.transform(assembled)
    prob = vector_to_array("probability")[1]
    return out.withColumn("prob_up", prob).withColumn("prediction", _predicted(threshold))


IMPORTANCE_SCHEMA = T.StructType(
    [
        T.StructField("feature_index", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("importance", T.DoubleType()),
    ]
)


def importances(spark: SparkSession, model: GBTClassificationModel, feature_list: DataFrame) -> DataFrame:
    """Impurity importance per feature of the ordered feature list (0 for unused ones).

    The model holds values only for features it splits on, so their number is
    bounded by its nodes, not by the features.
    """
    used = model.featureImportances
    values = [(int(i) + 1, float(v)) for i, v in zip(used.indices, used.values)]
    imp = bounded_broadcast(spark.createDataFrame(values, "feature_index int, importance double"), len(values))
    return feature_list.join(imp, "feature_index", "left").select(
        "feature_index", "feature", F.coalesce("importance", F.lit(0.0)).alias("importance")
    )


def tree_summary(spark: SparkSession, model: GBTClassificationModel) -> DataFrame:
    """One row per tree of a fitted ensemble: its weight, depth and node count."""
    rows = [
        (i, float(w), int(t.depth), int(t.numNodes))
        for i, (w, t) in enumerate(zip(model.treeWeights, model.trees))
    ]
    return spark.createDataFrame(rows, "tree_index int, tree_weight double, depth int, num_nodes int")
