"""Forecasts and yearly tuning: later rows change nothing, and every year is judged by earlier years only."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from panelforge.config import Candidate, PanelSpec
from panelforge.operators.ranking import with_position
from panelforge.plans import forecast, yearly
from panelforge.plans.build import panel_schema
from panelforge.plans.splits import model_splits_build_to
from panelforge.plans.training import stored_assembler, tune
from panelforge.session import new_run_folder
from panelforge.sources.sinks import read_back
from tests.compare import same_rows

GRID = (Candidate(1, 4, 0.1, 1, 5), Candidate(2, 6, 0.1, 1, 5), Candidate(3, 4, 0.05, 2, 10))


@pytest.fixture(scope="module")
def prepared(spark, data_root):
    folder = new_run_folder(spark, "yearly-test")
    model_splits_build_to(spark, os.path.join(data_root, "sf0.01"), folder)
    return folder


def test_position_in_the_whole_table(spark):
    rows = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("value"), F.lit("x").alias("position_of"))
    assert with_position(rows, [F.desc("value")]).where(F.col("position") != 4999 - F.col("value")).count() == 0
    assert with_position(rows.limit(0), ["value"]).count() == 0


def test_rows_that_arrive_later_do_not_change_the_forecast(spark, data_root, tmp_path):
    tables, early = os.path.join(data_root, "sf0.01"), str(tmp_path / "early")
    spark.read.parquet(f"{tables}/instruments.parquet").write.parquet(f"{early}/instruments.parquet")
    for name, time in (("price_quotes", "loaded_at"), ("macro_observations", "published_at")):
        rows = spark.read.parquet(f"{tables}/{name}.parquet")
        rows.where(F.col(time) < F.lit(forecast.AS_OF)).write.parquet(f"{early}/{name}.parquet")
    spec = PanelSpec(grid=GRID, known_before=forecast.AS_OF)
    now = forecast.ranked(forecast.fit_forecast(spark, tables, spec).scored).collect()
    then = forecast.ranked(forecast.fit_forecast(spark, early, spec).scored).collect()
    assert now and same_rows(now, then) is None
    by_rank = sorted(now, key=lambda r: r["rank"])
    assert [r["rank"] for r in by_rank] == list(range(1, len(now) + 1))
    assert by_rank == sorted(now, key=lambda r: (-r.prob_up, r.ticker))
    assert {r.month_end for r in now} == {dt.date(2025, 9, 30)}


def test_forecast_replaces_that_of_its_month_only(spark, tmp_path):
    def rows(month, prob):
        return spark.createDataFrame([("A", month, prob, 1, 1)], forecast.FORECAST_SCHEMA)

    path = str(tmp_path / "forecasts")
    forecast.write_forecast(rows(dt.date(2025, 8, 31), 0.6), path)
    forecast.write_forecast(rows(dt.date(2025, 9, 30), 0.7), path)
    table = forecast.write_forecast(rows(dt.date(2025, 9, 30), 0.8), path)
    assert sorted((r.month_end.month, r.prob_up) for r in table.collect()) == [(8, 0.6), (9, 0.8)]


def test_yearly_tuning(spark, prepared):
    spec = PanelSpec(grid=GRID)
    report = yearly.grid_search_by_year(spark, prepared, spec).collect()
    panel = read_back(spark, f"{prepared}/panel_build/panel", panel_schema())
    years = {r[0]: r[1] for r in panel.groupBy(F.year("month_end")).count().collect()}
    assert {(r.run_id, r.valid_year) for r in report} == {(c.run_id, y) for c in GRID for y in range(2017, 2023)}
    means = {}
    for r in report:
        assert r.n_valid == years[r.valid_year] and r.n_train == sum(n for y, n in years.items() if y < r.valid_year)
        means.setdefault(r.run_id, []).append(r.valid_roc_auc)
    means = {run: sum(v for v in values if v is not None) / len(values) for run, values in means.items()}
    order = sorted(means, key=lambda run: (-means[run], run))
    split_ranks = {r.run_id: r["rank"] for r in tune(spark, prepared, spec).board.collect()}
    for r in report:
        assert r.mean_roc_auc == pytest.approx(means[r.run_id])
        assert (r["rank"], r.split_rank) == (order.index(r.run_id) + 1, split_ranks[r.run_id])


def test_no_row_of_a_scored_year_or_later_reaches_its_model(spark, prepared):
    """Made-up features from 2020 on leave the scores of 2019 as they were."""
    spec = PanelSpec(grid=GRID)
    panel = read_back(spark, f"{prepared}/panel_build/panel", panel_schema())
    assembler = stored_assembler(spark, prepared, spec)
    later = F.year("month_end") >= 2020
    spoilt = panel.withColumn("etf_ret", F.when(later, 9.0).otherwise(F.col("etf_ret"))).withColumn(
        "target", F.when(later, 1 - F.col("target")).otherwise(F.col("target"))
    )
    for scores in (
        lambda rows: yearly.scores_by_year(rows, assembler, range(2019, 2020), spec),
        lambda rows: yearly.walk_forward(rows, assembler, range(2019, 2020), spec),
    ):
        found = scores(panel).collect()
        assert found and same_rows(scores(spoilt).collect(), found) is None


def test_walk_forward_chooses_on_the_two_years_before(spark, prepared):
    spec = PanelSpec(grid=GRID)
    panel = read_back(spark, f"{prepared}/panel_build/panel", panel_schema())
    # The year 2023 has the dates of the single split, so it has its model too.
    found = yearly.walk_forward(panel, stored_assembler(spark, prepared, spec), range(2023, 2024), spec)
    tuned = tune(spark, prepared, spec)
    expected = tuned.scored.where(F.year("month_end") == 2023).select("ticker", "month_end", "prob_up", "prediction")
    assert same_rows(found.select("ticker", "month_end", "prob_up", "prediction").collect(), expected.collect()) is None
    assert {r.run_id for r in found.select("run_id").distinct().collect()} == {tuned.best.run_id}
    assert yearly.walk_forward(panel.limit(0), stored_assembler(spark, prepared, spec), range(2023, 2024), spec).count() == 0


def test_the_years_with_the_most_rows_begin_first(spark, monkeypatch):
    begun = []
    monkeypatch.setattr(yearly, "YEARS_AT_ONCE", 1)
    monkeypatch.setattr(yearly, "fit_period", lambda panel, assembler, first, last, spec: begun.append(last))
    panel = spark.createDataFrame([], panel_schema())
    yearly.walk_forward(panel, None, range(2019, 2022))
    assert yearly.scores_by_year(panel, None, range(2019, 2022)) is None
    assert begun == [2018, 2017, 2016, 2020, 2019, 2018]
