"""Distribution distances against brute force, and wide deliveries of several fields."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from panelforge.operators.drift import ks_distance
from panelforge.sources.wide import adjusted_closes, unpivot_prices


def test_ks_distance_equals_brute_force(spark):
    pick = random.Random(4)
    rows = [(g, pick.gauss(shift, 1), float(pick.randrange(4) + shift)) for g, shift in (("a", 0), ("b", 1)) for _ in range(300)]
    rows += [("a", None, 1.0), (None, 9.0, 9.0), ("unused", 9.0, 9.0)]
    found = ks_distance(spark.createDataFrame(rows, "part string, `x.y` double, z double"), ["x.y", "z"], "part", "a", ["b", "none"])
    got = {(r.feature, r.dataset): r.ks_distance for r in found.collect()}
    for k, name in ((1, "x.y"), (2, "z")):
        a, b = ([round(r[k], 9) for r in rows if r[0] == g and r[k] is not None] for g in "ab")
        gaps = [abs(sum(v <= x for v in a) / len(a) - sum(v <= x for v in b) / len(b)) for x in a + b]
        assert got[name, "b"] == pytest.approx(max(gaps))
        assert got[name, "none"] is None
    assert len(got) == 4


def test_adjusted_closes_takes_no_other_field(spark):
    day = dt.date(2024, 1, 2)
    wide = spark.createDataFrame([(5.0, day, 1.5, None)], "`('Close', 'A.B')` double, trade_date date, `('Adj Close', 'A.B')` double, `('Adj Close', 'C')` double")
    assert [tuple(r) for r in adjusted_closes(wide).collect()] == [("A.B", day, 1.5)]
    single = spark.createDataFrame([(day, 5.0, 4.5)], "trade_date date, Close double, `Adj Close` double")
    assert [tuple(r) for r in adjusted_closes(single, "D").collect()] == [("D", day, 4.5)]
    with pytest.raises(ValueError, match="ticker"):
        adjusted_closes(single)
    with pytest.raises(ValueError, match="Adj Close"):
        adjusted_closes(single.drop("Adj Close"), "D")


def test_wide_tables_need_no_projection_for_each_instrument(spark):
    day, names = dt.date(2024, 1, 2), [f"A.{k}" for k in range(120)] + ['B"\'\\C']
    schema = ", ".join(["trade_date date", *[f"`{n}` double" for n in names]])
    long = unpivot_prices(spark.createDataFrame([(day, None, *[float(k) for k in range(1, len(names))])], schema))
    assert {tuple(r) for r in long.collect()} == {(n, day, float(k)) for k, n in enumerate(names) if k}
    assert "Expand" not in long._jdf.queryExecution().optimizedPlan().toString()
