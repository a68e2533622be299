"""Model invariants: tree shape follows the parameters, probabilities and importances are valid,
the winner has the best validation AUC, and no held-out row reaches a fit."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from panelforge.config import Candidate, PanelSpec
from panelforge.operators import model as ML
from panelforge.plans import rotation, training
from panelforge.plans.build import panel_schema
from panelforge.sources.sinks import read_back
from panelforge.plans.splits import model_splits_build_to
from panelforge.session import new_run_folder

SMALL_GRID = (Candidate(1, 5, 0.1, 1, 5), Candidate(2, 8, 0.05, 2, 10), Candidate(3, 5, 0.1, 2, 5))


@pytest.fixture(scope="module")
def prepared(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    folder = new_run_folder(spark, "model-test")
    model_splits_build_to(spark, tables, folder)
    return folder


def test_tree_shape_follows_parameters(spark, prepared):
    _, train, _ = training.assembled_splits(spark, prepared)
    c = SMALL_GRID[1]
    m = ML.fit(train, c)
    assert m.getNumTrees == c.n_estimators
    assert all(t.depth <= c.max_depth for t in m.trees)
    assert list(m.treeWeights)[1:] == [c.learning_rate] * (c.n_estimators - 1)


def test_candidates_with_fewer_trees_share_a_fit(spark, prepared):
    assembled, train, _ = training.assembled_splits(spark, prepared)
    grid = (Candidate(1, 3, 0.1, 2, 5), Candidate(2, 6, 0.1, 2, 5), Candidate(3, 4, 0.1, 1, 5))
    keys = ["ticker", "month_end"]
    together = ML.score_all(ML.fit_all(train, grid), assembled, keys)
    for c in grid:
        alone = ML.score(ML.fit(train, c), assembled).select(*keys, F.col("prob_up").alias("expected"))
        both = together.where(F.col("run_id") == c.run_id).join(alone, keys)
        assert both.count() == assembled.count()
        assert both.where(F.abs(F.col("prob_up") - F.col("expected")) > 1e-12).count() == 0


def test_fit_uses_train_rows_only(spark, prepared):
    _, train, _ = training.assembled_splits(spark, prepared)
    assert {r.split for r in train.select("split").distinct().collect()} == {"Train"}


def test_few_tasks_share_the_training_rows(spark):
    made = [F.lit("t").alias("ticker"), F.col("id").alias("month_end"), F.lit(1).alias("target")]
    for n_rows, tasks in ((90_000, 1), (250_000, 3)):
        assert ML.training_rows(spark.range(n_rows).select(*made)).rdd.getNumPartitions() == tasks


def test_tuning_invariants(spark, prepared):
    spec = PanelSpec(grid=SMALL_GRID)
    tuned = training.tune(spark, prepared, spec)
    board = tuned.board.collect()
    assert sorted(r.rank for r in board) == [1, 2, 3]
    best = min(board, key=lambda r: r.rank)
    assert best.valid_roc_auc == max(r.valid_roc_auc for r in board if r.valid_roc_auc is not None)
    assert tuned.best.run_id == best.run_id
    scored = tuned.scored
    bad = scored.where(
        (F.col("prob_up") < 0) | (F.col("prob_up") > 1) | ((F.col("prob_up") > 0.5) != (F.col("prediction") == 1))
    )
    assert bad.count() == 0
    imp = ML.importances(spark, tuned.model, tuned.feature_list).collect()
    total = sum(r.importance for r in imp)
    assert all(r.importance >= 0 for r in imp)
    assert total == pytest.approx(1.0) or total == 0.0
    assert len(imp) == tuned.feature_list.count()


def test_refit_rotation_backtest_matches_brute_force(spark, prepared):
    spec = PanelSpec(grid=SMALL_GRID)
    tuned = training.tune(spark, prepared, spec)
    got = {r.split: r for r in rotation.refit_rotation_backtest_in(spark, prepared, spec).collect()}
    panel = read_back(spark, f"{prepared}/panel_build/panel", panel_schema()).toPandas()
    scores = tuned.scored.toPandas().merge(panel[["ticker", "month_end", "next_etf_ret", "next_spy_ret"]])
    scores["excess"] = scores["next_etf_ret"] - scores["next_spy_ret"]
    assert set(got) == set(scores["split"])
    for split, part in scores.groupby("split"):
        months = []
        for _, m in part.groupby("month_end"):
            top = m.sort_values(["prob_up", "ticker"], ascending=[False, True]).head(rotation.TOP_K)
            months.append((len(top), top["target"].sum(), top["excess"].mean(), m["excess"].mean()))
        r = got[split]
        assert r.run_id == tuned.best.run_id
        assert r.months == len(months) and r.picks == sum(m[0] for m in months)
        assert r.hit_rate == pytest.approx(sum(m[1] for m in months) / r.picks)
        assert r.base_rate == pytest.approx(part["target"].mean())
        assert r.mean_excess_picks == pytest.approx(sum(m[2] for m in months) / len(months))
        assert r.mean_excess_universe == pytest.approx(sum(m[3] for m in months) / len(months))
