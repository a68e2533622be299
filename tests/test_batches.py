"""What batches read again, and which panel rows they reach."""

from __future__ import annotations

import datetime as dt
import uuid

from panelforge.plans.refresh import reached_rows
from panelforge.session import work_root
from panelforge.streaming.state import BatchLog, merge_batches


def test_later_batches_read_rows_set_aside_once(spark):
    times = [dt.datetime(2025, m, d) for m in (5, 6, 7, 8, 9) for d in (3, 20)]
    feed = spark.createDataFrame([(k, t) for k, t in enumerate(times)], "id int, time timestamp_ntz")
    seen = []

    def merge(batch_id, new):
        cached = "InMemoryRelation" in new[0]._jdf.queryExecution().withCachedData().toString()
        seen.append((batch_id, cached, sorted(r.id for r in new[0].collect())))

    log = BatchLog(spark, f"{work_root(spark)}/test-batches-{uuid.uuid4().hex[:8]}")
    merge_batches(log, [(feed, "time")], dt.datetime(2025, 7, 1), merge, stop_after=1)
    merge_batches(log, [(feed, "time")], dt.datetime(2025, 7, 1), merge)
    assert seen == [(0, False, [0, 1, 2, 3]), (1, True, [4, 5]), (2, True, [6, 7]), (3, True, [8, 9])]


def test_reached_rows_leave_out_months_computed_anyway(spark):
    ends = [dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 31), dt.date(2024, 4, 30)]
    closes = spark.createDataFrame([("A", e) for e in ends], "ticker string, month_end date")
    supplied = closes.where("month_end = date'2024-02-29'")
    every = {r.month_end for r in reached_rows(supplied, closes, ends[-1], []).collect()}
    assert every == set(ends)
    assert {r.month_end for r in reached_rows(supplied, closes, ends[-1], ends[2:]).collect()} == set(ends[:2])
