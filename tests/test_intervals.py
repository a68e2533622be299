"""Confidence intervals of measures against all resamples of a few months, and against the plain report."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from panelforge.operators import intervals
from panelforge.operators.intervals import MEASURES, measure_intervals
from panelforge.plans import evaluation

SCHEMA = "run int, month_end date, target int, prediction int, score double"


def _plain(rows: list[tuple]) -> dict[str, float | None]:
    """Measures of (target, prediction, score) rows by their definitions."""
    tp = sum(t == p == 1 for t, p, _ in rows)
    tn = sum(t == p == 0 for t, p, _ in rows)
    predicted, actual = sum(p for _, p, _ in rows), sum(t for t, _, _ in rows)
    ones, zeros = [s for t, _, s in rows if t], [s for t, _, s in rows if not t]
    right = sum((a > b) + (a == b) / 2 for a in ones for b in zeros)
    return {
        "accuracy": (tp + tn) / len(rows), "precision": tp / predicted if predicted else 0.0, "recall": tp / actual if actual else 0.0,
        "f1": 2 * tp / (predicted + actual) if predicted + actual else 0.0, "roc_auc": right / (len(ones) * len(zeros)) if ones and zeros else None,
    }


def _rows(run: int, months: int, size: int, seed: int, targets=(0, 1)) -> list[tuple]:
    pick = random.Random(seed)
    scores = [(m, pick.choice(targets), pick.randrange(20) / 20) for m in range(months) for _ in range(size)]
    return [(run, dt.date(2020, m + 1, 1), t, int(s > 0.5), s) for m, t, s in scores]


@pytest.mark.parametrize(("partitions", "range_rows"), [(7, 1), (7, 40), (7, 200_000)])
def test_bounds_enclose_the_middle_of_all_resamples(spark, monkeypatch, partitions, range_rows):
    monkeypatch.setattr(intervals, "RANGE_ROWS", range_rows)
    runs = {1: _rows(1, 4, 9, 1), 2: _rows(2, 5, 6, 2), 3: _rows(3, 1, 12, 3), 4: _rows(4, 3, 5, 4, targets=(1,))}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        table = spark.createDataFrame([r for rows in runs.values() for r in rows], SCHEMA)
        found = {(r.run, r.measure): r for r in measure_intervals(table, ["run"]).collect()}
        again = {(r.run, r.measure): r for r in measure_intervals(table.orderBy(F.rand(3)), ["run"]).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert found == again and set(found) == {(run, m) for run in runs for m in MEASURES}
    for run, rows in runs.items():
        months = {m: [r[2:] for r in rows if r[1] == m] for m in {r[1] for r in rows}}
        plain = _plain([r[2:] for r in rows])
        drawn = [_plain([r for m in draw for r in months[m]]) for draw in itertools.product(months, repeat=len(months))]
        for measure in MEASURES:
            row = found[run, measure]
            assert row.n_months == len(months)
            if plain[measure] is None:
                assert row.value is row.ci_low is row.ci_high is None
                continue
            assert row.value == pytest.approx(plain[measure])
            known = [d[measure] for d in drawn if d[measure] is not None]
            low, high = row.ci_low, row.ci_high
            assert low <= high
            assert sum(v < low - 1e-9 for v in known) <= 0.04 * len(known) and sum(v <= low + 1e-9 for v in known) >= 0.01 * len(known)
            assert sum(v > high + 1e-9 for v in known) <= 0.04 * len(known) and sum(v >= high - 1e-9 for v in known) >= 0.01 * len(known)


def test_no_rows_give_no_intervals(spark):
    assert measure_intervals(spark.createDataFrame([], SCHEMA), ["run"]).collect() == []


def test_values_are_those_of_the_report(spark, sf_small):
    found = evaluation.metric_confidence_intervals_job(spark, sf_small).collect()
    report = {(r.run_id, r.dataset): r for r in evaluation.metrics_report(evaluation.scored_outcomes(spark, sf_small)).collect()}
    assert len(found) == len(report) * len(MEASURES) > 0
    for r in found:
        value = report[r.run_id, r.dataset][r.measure]
        assert r.value == (None if value is None else pytest.approx(value, abs=1e-12))
        assert value is None or 0 <= r.ci_low <= r.ci_high <= 1
