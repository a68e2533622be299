"""Boosted trees over many instruments without a column for each one.

MLlib holds a bin for every feature of every row while it fits, so one indicator
per instrument makes memory and time grow with instruments times rows. Yet a
tree only needs the indicators that win a split. A fit therefore gets the dense
features and the indicators of a few telling levels. Then every split of every
tree is compared with what each left-out indicator would have gained on the
same sampled rows. Winners among them join, and the fit is repeated until there
are none: the trees are those of a fit on all indicators.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.config import Candidate

# Indicators of the first fit: the levels whose labels differ most from the others'.
FIRST_LEVELS = 16
# Levels whose rows one group holds; each has at most one row a month.
LEVELS_PER_GROUP = 200
# Gains are sums in another order than MLlib's; closer ones count as equal.
TOLERANCE = 1e-9

FOUND = "fit int, tree int, node int, gain double, level int"


@dataclass(frozen=True)
class Node:
    """A node of a fitted tree with the sampled rows it was made from; leaves have no ``column``."""

    prediction: float
    rows: float
    gain: float = 0.0
    column: int | None = None
    threshold: float = 0.0
    at_most_left: bool = True
    left: Node | None = None
    right: Node | None = None


def read_node(node) -> Node:
    """A node of an MLlib tree, with all below it."""
    rows = node.impurityStats().count()
    if node.getClass().getSimpleName() == "LeafNode":
        return Node(node.prediction(), rows)
    split = node.split()
    if split.getClass().getSimpleName() == "CategoricalSplit":  # an indicator: 0 or 1
        threshold, at_most_left = 0.5, 0.0 in list(split.leftCategories())
    else:
        threshold, at_most_left = split.threshold(), True
    children = read_node(node.leftChild()), read_node(node.rightChild())
    return Node(node.prediction(), rows, node.gain(), split.featureIndex(), threshold, at_most_left, *children)


def telling_levels(train: DataFrame, min_rows: int, n: int = FIRST_LEVELS) -> list[int]:
    """The ``n`` levels whose mean label is furthest from the others' for their number of rows.

    Only levels that a split may take alone count: those with an indicator and ``min_rows`` rows.
    """
    mean = train.agg(F.avg("_label")).first()[0]
    levels = train.where(F.col("level_index") > 0).groupBy("level_index").agg(F.count(F.lit(1)).alias("n"), F.avg("_label").alias("mean"))
    distance = F.col("n") * (F.col("mean") - F.lit(mean)) ** 2
    return [r[0] for r in levels.where(F.col("n") >= min_rows).orderBy(distance.desc(), "level_index").limit(n).collect()]


def with_level_columns(model: GBTClassificationModel, levels: list[int], n_dense: int) -> GBTClassificationModel:
    """The model of a fit on the indicators of ``levels``, reading vectors with the indicators of all levels."""
    jvm = SparkSession.active().sparkContext._jvm
    tree = jvm.org.apache.spark.ml.tree

    def moved(node):
        if node.getClass().getSimpleName() == "LeafNode":
            return node
        split = node.split()
        if split.featureIndex() >= n_dense:
            left = JavaWrapper._new_java_array(list(split.leftCategories()), jvm.double)
            split = tree.CategoricalSplit(n_dense + levels[split.featureIndex() - n_dense] - 1, left, 2)
        children = moved(node.leftChild()), moved(node.rightChild())
        return tree.InternalNode(node.prediction(), node.impurity(), node.gain(), *children, split, node.impurityStats())

    tree_class = jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel
    trees = [tree_class(t.uid, moved(t._java_obj.rootNode()), -1) for t in model.trees]
    weights = JavaWrapper._new_java_array(list(model.treeWeights), jvm.double)
    all_levels = JavaWrapper._new_java_obj(
        "org.apache.spark.ml.classification.GBTClassificationModel",
        f"{model.uid}_levels", JavaWrapper._new_java_array(trees, tree_class), weights,
    )
    return GBTClassificationModel(all_levels).setFeaturesCol(model.getFeaturesCol())


class _Search:
    """Looks through the rows of some levels for indicators that beat the splits of fitted trees."""

    def __init__(self, rows: pd.DataFrame, known: list[int], n_dense: int):
        self.dense = np.array(rows["features"].tolist(), dtype=float).reshape(len(rows), -1)
        self.level = rows["level_index"].to_numpy()
        self.label = 2.0 * rows["_label"].to_numpy() - 1
        self.sampled = np.array(rows["sampled"].tolist(), dtype=bool)
        self.levels, self.place = np.unique(self.level, return_inverse=True)
        self.left_out = (self.levels > 0) & ~np.isin(self.levels, known)
        self.n_dense = n_dense

    def best(self, node: Node, rows: np.ndarray, aim: np.ndarray, min_rows: int) -> tuple[float, int] | None:
        """Gain and level of the best left-out indicator at ``node``, if it is no worse than the node's split."""
        n = np.bincount(self.place[rows], minlength=len(self.levels))
        total = np.bincount(self.place[rows], aim[rows], minlength=len(self.levels))
        others = node.rows - n
        possible = self.left_out & (n >= min_rows) & (others >= min_rows)
        if not possible.any():
            return None
        n, total, others = n[possible], total[possible], others[possible]
        apart = total / n - (node.rows * node.prediction - total) / others
        gain = n * others / node.rows**2 * apart**2
        k = int(np.argmax(gain))
        if gain[k] <= TOLERANCE or gain[k] < node.gain * (1 - TOLERANCE):
            return None
        return float(gain[k]), int(self.levels[possible][k])

    def winners(self, trees: list[Node], weights: list[float], c: Candidate) -> Iterator[tuple[int, int, float, int]]:
        """(tree, node, gain, level) of left-out indicators, following the trees as they were boosted."""
        score = np.zeros(len(self.label))
        for m, (root, weight) in enumerate(zip(trees, weights, strict=True)):
            # Each tree after the first is fitted to the negative gradient of the log loss.
            aim = self.label if m == 0 else 4 * self.label / (1 + np.exp(2 * self.label * score))
            added = np.zeros(len(score))
            open_nodes = [(1, root, np.ones(len(score), dtype=bool))]
            while open_nodes:
                place, node, inside = open_nodes.pop()
                if place < 1 << c.max_depth:
                    found = self.best(node, inside & self.sampled[:, m], aim, c.min_samples_leaf)
                    if found:
                        yield m, place, *found
                if node.column is None:
                    added[inside] = node.prediction
                    continue
                dense = node.column < self.n_dense
                column = self.dense[:, node.column] if dense else self.level == node.column - self.n_dense + 1
                left = (column <= node.threshold) == node.at_most_left
                open_nodes += [(2 * place, node.left, inside & left), (2 * place + 1, node.right, inside & ~left)]
            score += weight * added


def overlooked_levels(
    train: DataFrame, models: dict[Candidate, GBTClassificationModel], known: list[int], n_dense: int, seed: int
) -> dict[Candidate, set[int]]:
    """For each model the levels outside ``known`` whose indicators would have won a split of its trees.

    ``train`` must be laid out as it was for the fits: tree m of a fit samples
    the rows whose ``rand(seed + m + 1)`` is below the candidate's share.
    """
    fits = [(c, [read_node(t._java_obj.rootNode()) for t in m.trees], list(m.treeWeights)) for c, m in models.items()]
    n_trees = max(len(trees) for _, trees, _ in fits)
    found: dict[Candidate, set[int]] = {c: set() for c in models}
    for share in {c.subsample for c in models}:
        alike = [(k, *fit) for k, fit in enumerate(fits) if fit[0].subsample == share]

        def search(rows: pd.DataFrame) -> pd.DataFrame:
            levels = _Search(rows, known, n_dense)
            won = [(k, *w) for k, c, trees, weights in alike for w in levels.winners(trees, weights, c)]
            return pd.DataFrame(won, columns=["fit", "tree", "node", "gain", "level"])

        sampled = F.array(*[F.rand(seed + m + 1) < share for m in range(n_trees)]).alias("sampled")
        rows = train.select("features", "level_index", "_label", sampled)
        group = F.floor(F.col("level_index") / LEVELS_PER_GROUP).alias("levels")
        won = rows.groupBy(group).applyInPandas(search, FOUND)
        best = F.max(F.struct("gain", (-F.col("level")).alias("level"))).alias("best")
        for row in won.groupBy("fit", "tree", "node").agg(best).collect():
            found[fits[row["fit"]][0]].add(-row["best"]["level"])
    return found
