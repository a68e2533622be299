"""Confidence intervals of classification measures, from resampled months.

Instruments of one month share a market, so whole months are drawn. Every
measure of a resample follows from sums per month; only the ROC-AUC needs pairs
of rows. Those are counted once for every pair of months: then any resample's
AUC is a weighted sum of the counts, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelforge.config import SEED

MEASURES = ["accuracy", "precision", "recall", "f1", "roc_auc"]
RESAMPLES = 4000
# Share of resamples left out on either side.
TAIL = 0.025
# Rows, by distinct score and month, that one task compares.
RANGE_ROWS = 200_000
# Distinct scores that are compared with all months at once.
_BLOCK = 1024


def month_pairs(rows: pd.DataFrame) -> pd.DataFrame:
    """Per pair of months: how many (1 in the first, 0 in the second) have the right order; ties count one half.

    ``rows`` has ``month_end``, ``prob``, ``pos`` and ``neg``.
    """
    month, months = pd.factorize(rows["month_end"])
    values, place = np.unique(rows["prob"].to_numpy(), return_inverse=True)
    order = np.argsort(place, kind="stable")
    month, place = month[order], place[order]
    pos, neg = (rows[c].to_numpy(dtype=float)[order] for c in ("pos", "neg"))
    pairs, below = np.zeros((len(months), len(months))), np.zeros(len(months))
    for start in range(0, len(values), _BLOCK):
        at = slice(*np.searchsorted(place, [start, start + _BLOCK]))
        ones, zeros = np.zeros((2, min(_BLOCK, len(values) - start), len(months)))
        np.add.at(ones, (place[at] - start, month[at]), pos[at])
        np.add.at(zeros, (place[at] - start, month[at]), neg[at])
        pairs += ones.T @ (below + np.cumsum(zeros, axis=0) - zeros / 2)
        below += zeros.sum(axis=0)
    first, second = np.nonzero(pairs)
    return pd.DataFrame({"month_end": months[first], "other_month": months[second], "pairs": pairs[first, second]})


def _measures(weights: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """The measures for each row of month weights; NaN where an AUC lacks either class."""
    tp, fp, fn, tn = (weights @ counts).T

    def share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return np.divide(part, whole, out=np.zeros(len(part)), where=whole > 0)

    classes = (tp + fn) * (fp + tn)
    right = ((weights @ pairs) * weights).sum(axis=1)
    auc = np.divide(right, classes, out=np.full(len(right), np.nan), where=classes > 0)
    return np.array([
        share(tp + tn, tp + fp + fn + tn), share(tp, tp + fp), share(tp, tp + fn), share(2 * tp, 2 * tp + fp + fn), auc
    ])


def resampled_intervals(counts: np.ndarray, pairs: np.ndarray) -> Iterator[tuple[str, float, float, float]]:
    """Each measure with its value and the bounds that enclose the middle resamples.

    ``counts`` has tp, fp, fn and tn per month, ``pairs`` the ordered pairs per
    pair of months. A bound is always the measure of some resample.
    """
    n = len(counts)
    weights = np.random.default_rng(SEED).multinomial(n, np.full(n, 1 / n), RESAMPLES).astype(float)
    values = _measures(np.ones((1, n)), counts, pairs)[:, 0]
    for name, value, drawn in zip(MEASURES, values, _measures(weights, counts, pairs), strict=True):
        drawn = np.sort(drawn[~np.isnan(drawn)])
        if np.isnan(value) or not len(drawn):
            yield name, value, value, value
        else:
            out = max(0, int(np.ceil(TAIL * len(drawn))) - 1)
            yield name, value, drawn[out], drawn[-1 - out]


def measure_intervals(scored: DataFrame, by: list[str], score: str = "score") -> DataFrame:
    """Per group and measure: its value, the number of months, and the bounds of the middle 95% of resamples.

    ``scored`` has ``month_end``, ``target``, ``prediction`` and a known score. Its
    rows are counted by distinct score and month and dealt out by ranges of
    scores; each range also gets, month by month, how many zeros lie below it,
    so it counts its pairs alone. What then comes together for a group is one
    row for each pair of months, however many rows were scored. The same rows
    give the same bounds in any order. An empty table gives no rows.
    """
    t, p = F.col("target"), F.col("prediction")
    cells = [F.count_if((p == a) & (t == b)).alias(c) for c, a, b in (("tp", 1, 1), ("fp", 1, 0), ("fn", 0, 1), ("tn", 0, 0))]
    names = ["tp", "fp", "fn", "tn"]
    pos, neg = (F.col("tp") + F.col("fn")).alias("pos"), (F.col("fp") + F.col("tn")).alias("neg")
    counted = scored.groupBy(*by, "month_end", F.col(score).alias("prob")).agg(*cells)
    # Stored, as both uses below must see the same ranges.
    parts = counted.repartitionByRange(*by, "prob").withColumn("_part", F.spark_partition_id()).checkpoint()
    size = parts.agg(F.count(F.lit(1)).alias("rows"), F.max("_part").alias("last")).first()
    # Each range returns its pairs of months, so small neighbours are joined to one.
    joined = max(1, RANGE_ROWS * ((size["last"] or 0) + 1) // max(size["rows"], 1))
    ranges = parts.withColumn("_range", F.floor(F.col("_part") / joined).cast("int"))

    here = ranges.select(*by, "_range", "month_end", "prob", pos, neg)
    zeros = here.groupBy(*by, "month_end", F.col("_range").alias("_from")).agg(F.sum("neg").alias("neg"))
    # Running sums by month, carried up to the range in which the month has rows again, or else to the group's last.
    upto = Window.partitionBy(*by, "month_end").orderBy("_from")
    last = F.max("_from").over(Window.partitionBy(*by))
    lower = (
        zeros.select(*by, "month_end", "_from", F.sum("neg").over(upto).alias("neg"), F.coalesce(F.lead("_from").over(upto), last).alias("_until"))
        .where(F.col("_from") < F.col("_until"))
        .withColumn("_range", F.explode(F.sequence(F.col("_from") + 1, F.col("_until"))))
        .select(*by, "_range", "month_end", F.lit(float("-inf")).alias("prob"), F.lit(0).cast("long").alias("pos"), "neg")
    )
    keys = scored.select(*by).schema

    def pairs_of(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        found = month_pairs(rows)
        for name, value in zip(by, key):
            found[name] = value
        return found

    key_ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in keys)
    pairs = (
        here.unionByName(lower)
        .groupBy(*by, "_range")
        .applyInPandas(pairs_of, f"{key_ddl}, month_end date, other_month date, pairs double")
        .groupBy(*by, "month_end", "other_month")
        .agg(F.sum("pairs").alias("pairs"))
    )
    months = ranges.groupBy(*by, "month_end").agg(*[F.sum(c).cast("double").alias(c) for c in names])
    both = months.unionByName(pairs, allowMissingColumns=True)

    def intervals_of(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        of_month = rows["other_month"].isna()
        counts = rows[of_month].sort_values("month_end")
        place = {month: k for k, month in enumerate(counts["month_end"])}
        table = np.zeros((len(place), len(place)))
        crossed = rows[~of_month]
        table[crossed["month_end"].map(place), crossed["other_month"].map(place)] = crossed["pairs"]
        found = pd.DataFrame(
            resampled_intervals(counts[names].to_numpy(), table), columns=["measure", "value", "ci_low", "ci_high"]
        )
        found["n_months"] = len(place)
        for name, value in zip(by, key):
            found[name] = value
        return found

    result = both.groupBy(*by).applyInPandas(
        intervals_of, f"{key_ddl}, measure string, value double, n_months bigint, ci_low double, ci_high double"
    )
    bounds = [F.when(~F.isnan(c), F.col(c)).alias(c) for c in ("ci_low", "ci_high")]
    return result.select(*by, "measure", F.when(~F.isnan("value"), F.col("value")).alias("value"), "n_months", *bounds)
