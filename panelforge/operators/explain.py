"""How much each feature moved a boosted model's score: exact Shapley values.

The value of a set of features is the mean log-odds of the training rows when
each takes those features from the explained row and keeps its own others. A
leaf is reached when every feature on its path passes its tests, so its part of
that mean is a share of training rows, counted once for each combination of
passed tests. From these counts the Shapley values of a leaf follow by going
through the few features on its path, and a row's are the sums over all leaves.
All indicators of instruments together count as one feature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Condition:
    """Whether a column is at most ``threshold``, or above it."""

    column: int
    threshold: float
    at_most: bool


@dataclass(frozen=True)
class Leaf:
    """What a leaf adds to the log-odds, and the tests on its path by feature."""

    log_odds: float
    tests: dict[int, tuple[Condition, ...]]


def model_leaves(model: GBTClassificationModel, n_dense: int) -> list[Leaf]:
    """All leaves; columns from ``n_dense`` on are indicators, which share the feature number ``n_dense``."""
    leaves: list[Leaf] = []

    def walk(node, weight: float, path: list[Condition]) -> None:
        if node.getClass().getSimpleName() == "LeafNode":
            tests: dict[int, tuple[Condition, ...]] = {}
            for test in path:
                feature = min(test.column, n_dense)
                tests[feature] = (*tests.get(feature, ()), test)
            # The probability is the logistic function of twice the trees' sum.
            leaves.append(Leaf(2 * weight * node.prediction(), tests))
            return
        split = node.split()
        if split.getClass().getSimpleName() == "CategoricalSplit":  # an indicator: 0 or 1
            threshold, left = 0.5, 0.0 in list(split.leftCategories())
        else:
            threshold, left = split.threshold(), True
        walk(node.leftChild(), weight, [*path, Condition(split.featureIndex(), threshold, left)])
        walk(node.rightChild(), weight, [*path, Condition(split.featureIndex(), threshold, not left)])

    for tree, weight in zip(model.trees, model.treeWeights, strict=True):
        walk(tree._java_obj.rootNode(), weight, [])
    return leaves


def _passed(leaves: list[Leaf], rows: pd.DataFrame, n_dense: int) -> Iterator[np.ndarray]:
    """For each leaf the features whose tests each row passes, as bits in the order of the leaf's features."""
    dense = np.array(rows["features"].tolist(), dtype=float).reshape(len(rows), -1)
    level = rows["level_index"].to_numpy()
    for leaf in leaves:
        bits = np.zeros(len(rows), dtype=np.int64)
        for k, tests in enumerate(leaf.tests.values()):
            passed = np.ones(len(rows), dtype=bool)
            for test in tests:
                # The first indicator belongs to level 1; level 0 has none.
                column = dense[:, test.column] if test.column < n_dense else level == test.column - n_dense + 1
                passed &= (column <= test.threshold) == test.at_most
            bits |= passed.astype(np.int64) << k
        yield bits


def _leaf_shares(leaves: list[Leaf], train: DataFrame, n_dense: int) -> list[np.ndarray]:
    """For each leaf and set of its features (as bits), the share of training rows that pass all their tests.

    Tasks only return counts, so their number is bounded by the model.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [np.unique(bits, return_counts=True) for bits in _passed(leaves, rows, n_dense)]
            yield pd.concat(pd.DataFrame({"leaf": k, "passed": p, "n": n}) for k, (p, n) in enumerate(found))

    counted = train.select("features", "level_index").mapInPandas(count, "leaf bigint, passed bigint, n bigint")
    shares = [np.zeros(1 << len(leaf.tests)) for leaf in leaves]
    for row in counted.groupBy("leaf", "passed").agg(F.sum("n").alias("n")).collect():
        shares[row["leaf"]][row["passed"]] = row["n"]
    for share in shares:
        share /= share.sum()
        sets = np.arange(len(share))
        share[:] = [share[sets & wanted == wanted].sum() for wanted in sets]
    return shares


def _leaf_contributions(leaf: Leaf, share: np.ndarray) -> np.ndarray:
    """Shapley values of a leaf's features, for every combination of tests that the explained row passes."""
    n = len(leaf.tests)
    everything = (1 << n) - 1
    passed = np.arange(1 << n)
    out = np.zeros((1 << n, n))
    for k in range(n):
        others = [j for j in range(n) if j != k]
        for size in range(n):
            weight = factorial(size) * factorial(n - size - 1) / factorial(n)
            for chosen in combinations(others, size):
                before = sum(1 << j for j in chosen)
                after = before | 1 << k
                gain = (passed & after == after) * share[everything & ~after] - (passed & before == before) * share[everything & ~before]
                out[:, k] += weight * leaf.log_odds * gain
    return out


def contributions(model: GBTClassificationModel, train: DataFrame, rows: DataFrame, n_dense: int, keep: list[str]) -> DataFrame:
    """``keep`` of every row, with ``contributions`` (dense features in order, then all indicators) and ``base``.

    ``train`` and ``rows`` have the dense ``features`` as the model sees them
    and ``level_index``. ``base``, the mean log-odds of the training rows, plus
    a row's contributions gives its log-odds. No rows to explain give no rows.
    """
    leaves = model_leaves(model, n_dense)
    shares = _leaf_shares(leaves, train, n_dense)
    tables = [_leaf_contributions(leaf, share) for leaf, share in zip(leaves, shares, strict=True)]
    base = float(sum(leaf.log_odds * share[-1] for leaf, share in zip(leaves, shares, strict=True)))

    def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            total = np.zeros((len(batch), n_dense + 1))
            for leaf, table, bits in zip(leaves, tables, _passed(leaves, batch, n_dense), strict=True):
                total[:, list(leaf.tests)] += table[bits]
            yield batch[keep].assign(contributions=list(total), base=base)

    kept = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in keep)
    inputs = rows.select(*keep, "features", "level_index")
    return inputs.mapInPandas(explain, f"{kept}, contributions array<double>, base double")
