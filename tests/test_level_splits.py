"""Fits that get only some instruments' indicators, against fits on all of them."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from panelforge.config import Candidate
from panelforge.operators import model as ML
from panelforge.operators import level_splits

N_LEVELS = 40


@pytest.fixture(scope="module")
def rows(spark):
    pick = random.Random(5)
    made = []
    for level in range(N_LEVELS):
        lift = pick.choice([-0.3, 0.0, 0.0, 0.3])
        for month in range(40):
            dense = [pick.random() for _ in range(3)]
            made.append((f"t{level:02}", f"m{month:02}", dense, level, int(pick.random() < 0.45 + lift * (dense[0] > 0.3) + 0.1 * dense[1])))
    return spark.createDataFrame(made, "ticker string, month_end string, features array<double>, level_index int, target int")


@pytest.mark.parametrize("first", [4, 64])
def test_trees_are_those_of_a_fit_on_all_indicators(spark, rows, monkeypatch, first):
    monkeypatch.setattr(level_splits.telling_levels, "__defaults__", (first,))
    assembled = ML.FeatureAssembler(spark, N_LEVELS).transform(rows)
    train = ML.training_rows(assembled, 3).persist()
    grid = [Candidate(1, 6, 0.1, 1, 10), Candidate(2, 12, 0.2, 2, 8)]
    whole, partly = ML.fit_each(train, grid), ML.fit_each(train, grid, cells=0)
    for c in grid:
        assert any(i >= 3 for i in whole[c].featureImportances.indices)
        assert dict(zip(partly[c].featureImportances.indices, partly[c].featureImportances.values)) == pytest.approx(
            dict(zip(whole[c].featureImportances.indices, whole[c].featureImportances.values))
        )
        scores = [ML.score(m[c], assembled).select("ticker", "month_end", F.col("prob_up").alias(n)) for m, n in ((whole, "a"), (partly, "b"))]
        both = scores[0].join(scores[1], ["ticker", "month_end"])
        assert both.count() == rows.count()
        assert both.where(F.abs(F.col("a") - F.col("b")) > 1e-9).count() == 0
    train.unpersist()


def test_fits_on_some_indicators_share_their_assembled_rows(spark, rows, monkeypatch):
    kept, fit_together = [], ML._fit_together

    def fit(train, *rest):
        kept.append(train.storageLevel.useMemory)
        return fit_together(train, *rest)

    monkeypatch.setattr(ML, "_fit_together", fit)
    train = ML.training_rows(ML.FeatureAssembler(spark, N_LEVELS).transform(rows), 1).persist()
    ML.fit_each(train, [Candidate(1, 2, 0.1, 1, 10)], cells=0)
    train.unpersist()
    assert kept and all(kept)
