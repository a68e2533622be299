"""Gradient-boosted trees for a few thousand rows of a few features, fitted and applied in numpy."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class BoostedTrees:
    """Trees of depth two: a first split, and one split on either side of it."""

    base: float = 0.0
    # Each tree: three (feature, threshold) splits and four leaf values.
    trees: list[tuple[list[tuple[int, float]], np.ndarray]] = field(default_factory=list)

    def probability(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.base)
        for splits, leaves in self.trees:
            total += leaves[_leaf(rows, splits)]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _leaf(rows: np.ndarray, splits: list[tuple[int, float]]) -> np.ndarray:
    first = rows[:, splits[0][0]] > splits[0][1]
    second = np.where(first, rows[:, splits[2][0]] > splits[2][1], rows[:, splits[1][0]] > splits[1][1])
    return 2 * first.astype(int) + second


def _best_split(rows: np.ndarray, gradient: np.ndarray, hessian: np.ndarray) -> tuple[int, float]:
    """The split with the largest gain, between neighbouring values of a feature."""
    best = (0.0, 0, np.inf)
    for k in range(rows.shape[1]):
        order = np.argsort(rows[:, k], kind="stable")
        value, g, h = rows[order, k], np.cumsum(gradient[order]), np.cumsum(hessian[order])
        at = np.flatnonzero(value[1:] > value[:-1])
        if len(at):
            gain = g[at] ** 2 / (h[at] + 1) + (g[-1] - g[at]) ** 2 / (h[-1] - h[at] + 1) - g[-1] ** 2 / (h[-1] + 1)
            top = int(np.argmax(gain))
            if gain[top] > best[0] + 1e-9:
                best = (float(gain[top]), k, float((value[at[top]] + value[at[top] + 1]) / 2))
    return best[1], best[2]


def fit_trees(rows: np.ndarray, labels: np.ndarray, rounds: int = 60, rate: float = 0.2) -> BoostedTrees:
    """Fit on logistic loss with second-order steps; with one class only, the smoothed share of ones."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = BoostedTrees(float(np.log(share / (1 - share))))
    if len(set(labels.tolist())) < 2:
        return model
    total = np.full(len(rows), model.base)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-total))
        gradient, hessian = labels - p, p * (1 - p)
        first = _best_split(rows, gradient, hessian)
        splits = [first]
        for side in (rows[:, first[0]] <= first[1], rows[:, first[0]] > first[1]):
            splits.append(_best_split(rows[side], gradient[side], hessian[side]) if side.any() else (0, np.inf))
        leaf = _leaf(rows, splits)
        leaves = rate * np.bincount(leaf, gradient, 4) / (np.bincount(leaf, hessian, 4) + 1)
        model.trees.append((splits, leaves))
        total += leaves[leaf]
    return model
