"""Stops, restarts and replays of the incremental and stream jobs give the uninterrupted result."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from panelforge.config import PanelSpec
from panelforge.plans import build, run
from panelforge.plans.incremental import merge_quote_batch, read_daily, run_macro_upsert, run_quote_upsert
from panelforge.plans.refresh import read_month_close, run_panel_refresh
from panelforge.session import work_root
from panelforge.sources.tables import Tables
from panelforge.plans.evaluation import metrics_report, scored_outcomes, split_rows_of
from panelforge.streaming.feeds import month_close_stream, score_metrics_stream
from panelforge.streaming.state import BatchLog
from tests.compare import same_rows


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def _folder(spark, name):
    return f"{work_root(spark)}/test-{name}-{uuid.uuid4().hex[:8]}"


def test_quote_upsert_resumes_and_replays(spark, tables):
    store = _folder(spark, "quotes")
    run_quote_upsert(spark, tables, store, stop_after=1)
    resumed = run_quote_upsert(spark, tables, store).collect()
    full = build.quote_ingest_job(spark, tables).collect()
    assert same_rows(resumed, full) is None
    # Replaying an already merged batch changes nothing.
    t = Tables(spark, tables)
    first_month = t.price_quotes.where(F.date_trunc("month", "loaded_at") == F.lit(dt.datetime(2025, 7, 1)))
    merge_quote_batch(spark, store, 1, first_month, t.instruments)
    assert same_rows(read_daily(spark, store).collect(), full) is None


def test_macro_upsert_resumes(spark, tables):
    store = _folder(spark, "macro")
    run_macro_upsert(spark, tables, store, stop_after=2)
    resumed = run_macro_upsert(spark, tables, store).collect()
    assert same_rows(resumed, build.macro_ingest_job(spark, tables).collect()) is None


def _panel_then(spark, tables, time):
    spec = PanelSpec(known_before=time)
    return {(r.ticker, r.month_end): r for r in build.panel_build(spark, tables, spec).clean_panel.collect()}


def test_panel_refresh_marks_what_each_batch_changed(spark, tables):
    store = _folder(spark, "panel")
    cutoff = dt.datetime(2025, 10, 1)
    run_panel_refresh(spark, tables, store, cutoff, stop_after=1)

    def old_files():
        return {f for f in spark.read.parquet(f"{store}/panel").inputFiles() if "month_end=2025" not in f}

    files = old_files()
    found = run_panel_refresh(spark, tables, store, cutoff).collect()
    # Months long past are not even written again.
    assert files and files == old_files()
    # The stored month-end closes, fed only by batch rows, equal a resampling of all rows.
    assert same_rows(read_month_close(spark, store).collect(), build.month_end_close_job(spark, tables).collect()) is None

    panel, changed = _panel_then(spark, tables, cutoff), {}
    for month in range(2025 * 12 + 9, 2026 * 12 + 2):
        start = dt.date(month // 12, month % 12 + 1, 1)
        after = _panel_then(spark, tables, dt.datetime((month + 1) // 12, (month + 1) % 12 + 1, 1))
        for key, row in after.items():
            old = panel.get(key)
            if old is None or any(abs(a - b) > 1e-9 for a, b in zip(old[2:], row[2:])):
                changed[key] = start
        changed = {key: value for key, value in changed.items() if key in after}
        panel = after
    assert same_rows(found, [(*row, changed.get(key)) for key, row in panel.items()]) is None


def test_month_close_stream_restart(spark, tables):
    t = Tables(spark, tables)
    quotes = t.price_quotes.withColumn("_ts", F.unix_micros(F.col("loaded_at").cast("timestamp")))
    root = _folder(spark, "stream")
    feed = f"{root}/feed"
    store = f"{root}/store"
    edges = quotes.approxQuantile("_ts", [0.5], 0.0)
    first = quotes.where(F.col("_ts") < edges[0]).drop("_ts")
    second = quotes.where(F.col("_ts") >= edges[0]).drop("_ts")
    first.repartition(3).write.mode("overwrite").parquet(f"{feed}/a")
    month_close_stream(spark, f"{feed}/*", t.instruments, store, max_files=1)
    second.repartition(3).write.mode("overwrite").parquet(f"{feed}/b")
    out = month_close_stream(spark, f"{feed}/*", t.instruments, store, max_files=1).collect()
    assert same_rows(out, build.month_end_close_job(spark, tables).collect()) is None


def test_score_stream_replaces_later_scores(spark, tables):
    t = Tables(spark, tables)
    root = _folder(spark, "scores")
    split_rows = split_rows_of(spark, tables)
    split_rows.write.parquet(f"{root}/split_rows")
    split_rows = spark.read.parquet(f"{root}/split_rows")
    scores = t.model_scores
    mid = scores.approxQuantile("score_id", [0.5], 0.0)[0]
    scores.where(F.col("score_id") < mid).write.parquet(f"{root}/feed/a")
    score_metrics_stream(spark, f"{root}/feed/*", split_rows, f"{root}/store")
    scores.where(F.col("score_id") >= mid).write.parquet(f"{root}/feed/b")
    out = score_metrics_stream(spark, f"{root}/feed/*", split_rows, f"{root}/store").collect()
    expected = metrics_report(scored_outcomes(spark, tables)).collect()
    assert same_rows(out, expected) is None


def test_end_to_end_resumes_after_a_stage(spark, tables):
    folder = _folder(spark, "e2e")
    assert run.run_all(spark, tables, folder, stop_after="panel") is None
    assert run.stage_done(spark, folder, "panel") and not run.stage_done(spark, folder, "splits")
    out = run.run_all(spark, tables, folder).collect()
    assert {r.dataset for r in out} == {"Train", "Validation", "Test"}
    for r in out:
        for v in (r.accuracy, r.precision, r.recall, r.f1):
            assert 0.0 <= v <= 1.0
        assert r.roc_auc is None or 0.0 <= r.roc_auc <= 1.0
    again = run.run_all(spark, tables, folder).collect()
    assert same_rows(again, out) is None


def test_rows_that_arrive_late_within_a_merged_month_are_merged(spark, tables, tmp_path):
    """Stop within a month, let more rows of that month arrive, and go on."""
    early = str(tmp_path / "early")
    stop = dt.datetime(2025, 10, 10)
    for name in ("instruments", "macro_series", "model_scores"):
        spark.read.parquet(f"{tables}/{name}.parquet").write.parquet(f"{early}/{name}.parquet")
    for name, time in (("price_quotes", "loaded_at"), ("macro_observations", "published_at")):
        rows = spark.read.parquet(f"{tables}/{name}.parquet")
        rows.where(F.col(time) < F.lit(stop)).write.parquet(f"{early}/{name}.parquet")
    for job, once in (
        (run_quote_upsert, build.quote_ingest_job),
        (run_macro_upsert, build.macro_ingest_job),
        (run_panel_refresh, build.feature_panel_build_job),
    ):
        store = _folder(spark, "late")
        job(spark, early, store)
        expected = once(spark, tables)
        assert same_rows(job(spark, tables, store).select(expected.columns).collect(), expected.collect()) is None


class Stop(Exception):
    """Made up for the test: a run that ends after merging a batch and before recording it."""


def test_stop_between_merging_and_recording(spark, tables, tmp_path, monkeypatch):
    """More rows of the unfinished batch's month arrive before the next run."""
    early, stop = str(tmp_path / "early"), dt.datetime(2025, 10, 10)
    for name, time in (("instruments", None), ("price_quotes", "loaded_at"), ("macro_observations", "published_at")):
        rows = spark.read.parquet(f"{tables}/{name}.parquet")
        rows = rows.where(F.col(time) < F.lit(stop)) if time else rows
        rows.write.parquet(f"{early}/{name}.parquet")
    record = BatchLog.record

    def stopped(log, batch_id, high_water, *more):
        if high_water > dt.datetime(2025, 10, 1):
            raise Stop
        record(log, batch_id, high_water, *more)

    for job, once in (
        (run_quote_upsert, build.quote_ingest_job),
        (run_macro_upsert, build.macro_ingest_job),
        (run_panel_refresh, build.feature_panel_build_job),
    ):
        store = _folder(spark, "stopped")
        with monkeypatch.context() as patched:
            patched.setattr(BatchLog, "record", stopped)
            with pytest.raises(Stop):
                job(spark, early, store)
        resumed = job(spark, tables, store)
        expected = once(spark, tables)
        assert same_rows(resumed.select(expected.columns).collect(), expected.collect()) is None


def test_text_with_a_line_break_is_no_number_or_date(spark):
    from panelforge.functions.parsing import parse_decimal, parse_iso_date

    row = spark.createDataFrame([("1.5\n", "2024-01-05\n")], "v string, d string").select(
        parse_decimal("v").alias("v"), parse_iso_date("d").alias("d")
    )
    assert tuple(row.first()) == (None, None)
