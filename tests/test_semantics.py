"""Hand-computed cases for the rules that a plain Spark call would get wrong."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from panelforge.config import Candidate
from panelforge.functions import normalize_ticker, parse_decimal, parse_iso_date
from panelforge.operators import metrics as M
from panelforge.operators.encoding import entity_levels
from panelforge.operators.macro_ops import forward_fill, month_snapshot, outer_align, with_yield_spread
from panelforge.operators.ranking import grid_table, leaderboard, top_k, top_k_per_group
from panelforge.operators.resample import dense_month_calendar, month_end_close, month_span
from panelforge.operators.scaling import chronological_split, dense_stats, scaled_array
from panelforge.operators.windows import carried_price, change_over, full_window_drawdown, full_window_stddev
from panelforge.plans.panel import benchmark_ticker, outperform_label
from panelforge.plans.rotation import rotation_backtest, rotation_picks
from panelforge.sources.quotes import quote_ingest
from panelforge.sources.series_csv import detect_columns

D = dt.date


def approx(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= tol


def test_month_ends_gap_and_warmup(spark):
    # One entity: a NULL price inside January, nothing in March.
    daily = spark.createDataFrame(
        [
            ("X", D(2020, 1, 30), 100.0),
            ("X", D(2020, 2, 14), 105.0),
            ("X", D(2020, 2, 28), 110.0),
            ("X", D(2020, 4, 30), 99.0),
            ("X", D(2020, 5, 29), 118.8),
            ("X", D(2020, 6, 30), 89.1),
        ],
        "ticker string, trade_date date, adj_close double",
    )
    monthly = month_end_close(daily)
    dense = dense_month_calendar(monthly, daily.select("ticker").distinct(), *month_span(monthly))
    w = Window.partitionBy("ticker").orderBy("month_end")
    df = dense.withColumn("_p", carried_price()).withColumn("ret", change_over("_p", 1))
    df = df.withColumn("mom", change_over("_p", 3)).withColumn("vol", full_window_stddev("ret", 3))
    df = df.withColumn("dd", full_window_drawdown("close", 3)).withColumn("fwd", F.lead("ret").over(w))
    rows = {r.month_end: r for r in df.collect()}
    expected = {
        D(2020, 1, 31): (100, None, None, None, None, 0.1),
        D(2020, 2, 29): (110, 0.1, None, None, None, 0.0),
        D(2020, 3, 31): (None, 0.0, None, None, None, -0.1),
        D(2020, 4, 30): (99, -0.1, -0.01, 0.1, None, 0.2),
        D(2020, 5, 31): (118.8, 0.2, 0.08, 0.152753, None, -0.25),
        D(2020, 6, 30): (89.1, -0.25, -0.19, 0.229129, -0.25, None),
    }
    assert set(rows) == set(expected)
    for m, (close, ret, mom, vol, dd, fwd) in expected.items():
        r = rows[m]
        assert approx(r.close, close) and approx(r.ret, ret) and approx(r.mom, mom)
        assert approx(r.vol, vol) and approx(r.dd, dd) and approx(r.fwd, fwd), (m, r)


def test_macro_fill_before_densifying(spark):
    series = spark.createDataFrame(
        [
            ("A", D(2020, 1, 30), 1.5),
            ("A", D(2020, 1, 31), None),
            ("A", D(2020, 4, 15), 2.0),
            ("B", D(2020, 1, 31), 0.5),
            ("B", D(2020, 2, 10), 0.75),
        ],
        "series_code string, obs_date date, value double",
    )
    spec = (("A", "a"), ("B", "b"))
    snap = month_snapshot(forward_fill(outer_align(series, spec), ["a", "b"]), ["a", "b"])
    snap = with_yield_spread(snap, "a", "b").withColumn(
        "chg", F.col("yield_spread_10y_2y") - F.lag("yield_spread_10y_2y").over(Window.orderBy("month_end"))
    )
    got = {r.month_end: (r.a, r.b, r.yield_spread_10y_2y, r.chg) for r in snap.collect()}
    assert got[D(2020, 1, 31)] == (1.5, 0.5, 1.0, None)
    assert got[D(2020, 2, 29)][:3] == (1.5, 0.75, 0.75) and approx(got[D(2020, 2, 29)][3], -0.25)
    assert got[D(2020, 3, 31)] == (None, None, None, None)
    assert got[D(2020, 4, 30)] == (2.0, 0.75, 1.25, None)


def test_number_and_date_parsing(spark):
    # Made-up delivered values and dates, including malformed ones.
    values = ["1.5", "1e2", ".", "", "NaN", "1d", "-.5", "+3.", "2f", " 1", "1e999", "inf"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_decimal("v")).collect()]
    assert got == [1.5, 100.0, None, None, None, None, -0.5, 3.0, None, None, None, None]
    dates = ["2020-01-31", "2019-02-30", "31/01/2020", "n/a", "2020-1-31", " 2020-01-31"]
    df = spark.createDataFrame([(v,) for v in dates], "v string")
    got = [r[0] for r in df.select(parse_iso_date("v")).collect()]
    assert got == [D(2020, 1, 31), None, None, None, None, None]


def test_ticker_normalization(spark):
    df = spark.createDataFrame([("  abc ",), ("ABC",), ("\tabc",)], "t string")
    assert {r[0] for r in df.select(normalize_ticker("t")).collect()} == {"ABC"}


def test_header_detection():
    assert detect_columns(["DATE", "X"]) == ("DATE", "X")
    assert detect_columns(["X", "observation_date"]) == ("observation_date", "X")
    assert detect_columns(["day", "X", "Y"]) == ("day", "X")
    assert detect_columns(["date", "X"]) == ("date", "X")


def test_label_ties_and_missing(spark):
    df = spark.createDataFrame(
        [(0.02, 0.01), (0.01, 0.01), (None, 0.01)], "next_etf_ret double, next_spy_ret double"
    )
    got = [r[0] for r in df.select(outperform_label("next_etf_ret", "next_spy_ret")).collect()]
    assert got == [1, 0, 0]


def test_dummies_drop_first_level(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",)], "ticker string")
    got = {r.ticker: (r.level_index, r.feature) for r in entity_levels(df).collect()}
    assert got == {"a": (0, None), "b": (1, "ETF_b"), "c": (2, "ETF_c")}


def test_scaler_population_and_constant(spark):
    train = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "x double, k double")
    stats = dense_stats(train, ["x", "k"])
    held = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (2.0, 7.0)], "x double, k double")
    got = [r[0] for r in held.select(scaled_array(stats)).collect()]
    assert [round(v[0], 6) for v in got[:3]] == [-1.224745, 0.0, 1.224745]
    assert [v[1] for v in got[:3]] == [0.0, 0.0, 0.0] and got[3][1] == 2.0


def test_split_edges(spark):
    ranges = (
        ("Train", D(2015, 1, 1), D(2020, 12, 31)),
        ("Validation", D(2021, 1, 1), D(2022, 12, 31)),
        ("Test", D(2023, 1, 1), D(2025, 12, 31)),
    )
    df = spark.createDataFrame([(D(2020, 12, 31),), (D(2021, 1, 31),), (D(2026, 1, 31),)], "month_end date")
    got = {r.month_end: r.split for r in chronological_split(df, ranges).collect()}
    assert got == {D(2020, 12, 31): "Train", D(2021, 1, 31): "Validation"}


def test_leaderboard_tie_goes_to_earlier_run(spark):
    report = spark.createDataFrame(
        [(1, "Validation", 0.5), (2, "Validation", 0.6), (3, "Validation", 0.6)],
        "run_id int, dataset string, roc_auc double",
    )
    for c in ["accuracy", "precision", "recall", "f1"]:
        report = report.withColumn(c, F.lit(0.5))
    report = report.withColumn("pred_0", F.lit(1).cast("bigint")).withColumn("pred_1", F.lit(1).cast("bigint"))
    grid = grid_table(spark, tuple(Candidate(i, 10, 0.1, 1, 1) for i in (1, 2, 3)))
    got = {r.run_id: r.rank for r in leaderboard(report, grid).collect()}
    assert got == {2: 1, 3: 2, 1: 3}


def test_leaderboard_reads_the_measures_once(spark):
    measures = ["accuracy", "roc_auc", "precision", "recall", "f1", "pred_0", "pred_1"]
    report = spark.range(4).select(
        F.floor(F.col("id") / 2).cast("int").alias("run_id"),
        F.when(F.col("id") % 2 == 0, "Train").otherwise("Validation").alias("dataset"),
        *[(F.col("id") + k).alias(c) for k, c in enumerate(measures)],
    )
    board = leaderboard(report, grid_table(spark, (Candidate(0, 5, 0.1, 1, 5), Candidate(1, 8, 0.1, 1, 5))))
    assert [(r.run_id, r.train_accuracy, r.train_roc_auc, r.valid_accuracy, r.valid_pred_1) for r in board.collect()] == [
        (1, 2, 3, 3, 9),
        (0, 0, 1, 1, 7),
    ]
    assert board._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 2  # the measures and the grid



def test_top_k_ties(spark):
    df = spark.createDataFrame([(1, 0.2), (2, 0.5), (3, 0.5), (4, 0.1)], "feature_index int, importance double")
    got = [(r.rank, r.feature_index) for r in top_k(df, "importance", "feature_index", 3).collect()]
    assert sorted(got) == [(1, 2), (2, 3), (3, 1)]


def _scored(spark, rows):
    return spark.createDataFrame(rows, "g string, target int, score double").withColumn(
        "prediction", F.when(F.col("score") > 0.5, 1).otherwise(0)
    )


def test_auc_with_tied_scores(spark):
    df = _scored(spark, [("a", 0, 0.1), ("a", 0, 0.4), ("a", 1, 0.4), ("a", 1, 0.8)])
    assert M.exact_roc_auc(df, ["g"]).first().roc_auc == pytest.approx(0.875)
    assert M.approx_roc_auc(df, ["g"]).first().roc_auc_approx == pytest.approx(0.875)


def test_auc_matches_brute_force_on_many_ties(spark):
    import random

    rng = random.Random(7)
    rows = [("a", rng.randint(0, 1), rng.randint(0, 20) / 20) for _ in range(400)]
    pos = [s for _, t, s in rows if t == 1]
    neg = [s for _, t, s in rows if t == 0]
    brute = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))
    got = M.exact_roc_auc(_scored(spark, rows), ["g"]).first().roc_auc
    assert got == pytest.approx(brute, abs=1e-12)


def test_auc_of_closely_packed_and_unbounded_scores(spark):
    import random

    rng = random.Random(11)
    rows = [("close", 1, 0.5000012), ("close", 0, 0.5000011)]
    rows += [("many", int(rng.random() < 0.1), 0.5 + rng.random() * 1e-9) for _ in range(3000)]
    rows += [("wide", rng.randint(0, 1), rng.choice([-7.0, 0.25, 3.0, rng.gauss(0, 50)])) for _ in range(500)]
    scored = _scored(spark, rows).repartition(7)
    exact = {r.g: r.roc_auc for r in M.exact_roc_auc(scored, ["g"]).collect()}
    approx = {r.g: r.roc_auc_approx for r in M.approx_roc_auc(scored, ["g"]).collect()}
    full = {r.g: r for r in M.evaluate(scored, ["g"]).collect()}
    assert exact["close"] == approx["close"] == 1.0
    for g in ("close", "many", "wide"):
        pos = [s for k, t, s in rows if k == g and t == 1]
        neg = [s for k, t, s in rows if k == g and t == 0]
        brute = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))
        assert exact[g] == pytest.approx(brute, abs=1e-12) and full[g].roc_auc == exact[g]
        assert approx[g] == pytest.approx(brute, rel=0.01)
        assert full[g].pred_0 + full[g].pred_1 == len(pos) + len(neg)


def test_benchmark_must_be_the_only_one(spark):
    for flags in ([False, False], [True, True]):
        instruments = spark.createDataFrame([(str(k), f) for k, f in enumerate(flags)], "ticker string, is_benchmark boolean")
        with pytest.raises(ValueError, match="exactly one benchmark"):
            benchmark_ticker(instruments)


def test_latest_quote_wins_and_first_failed_rule_counts(spark):
    t = dt.datetime
    rows = [
        (1, "a ", D(2020, 1, 2), t(2020, 1, 2, 16), t(2020, 1, 3), 1.0),
        (2, "A", D(2020, 1, 2), t(2020, 1, 2, 17), t(2020, 1, 3), 2.0),
        (3, "A", D(2020, 1, 2), t(2020, 1, 2, 17), t(2020, 1, 4), 3.0),
        (4, "A", D(2020, 1, 2), t(2020, 1, 2, 17), t(2020, 1, 4), 4.0),
        (4, "A", D(2020, 1, 2), t(2020, 1, 2, 17), t(2020, 1, 4), 4.0),
        (5, "A", D(2020, 1, 2), t(2020, 1, 2, 18), t(2020, 1, 5), None),
        (6, "zz", D(2020, 1, 2), t(2020, 1, 2, 18), t(2020, 1, 5), None),
        (7, "A", D(2020, 1, 2), t(2020, 1, 2, 18), t(2020, 1, 5), 0.0),
    ]
    schema = "quote_id long, ticker string, trade_date date, quote_ts timestamp, loaded_at timestamp, adj_close double"
    instruments = spark.createDataFrame([("A",)], "ticker string")
    daily, rejects = quote_ingest(spark.createDataFrame(rows, schema), instruments)
    assert [tuple(r) for r in daily.collect()] == [("A", D(2020, 1, 2), 4.0, 4)]
    got = {r.quote_id: r.reason for r in rejects.collect()}
    assert got == {5: "missing_price", 6: "unknown_ticker", 7: "nonpositive_price"}


def test_degenerate_groups(spark):
    df = _scored(spark, [("a", 0, 0.1), ("a", 0, 0.2), ("b", 1, 0.3), ("b", 1, 0.4)])
    m = {r.g: r for r in M.threshold_metrics(df, ["g"]).collect()}
    for g in "ab":
        assert (m[g].precision, m[g].recall, m[g].f1) == (0.0, 0.0, 0.0)
    auc = {r.g: r.roc_auc for r in M.exact_roc_auc(df, ["g"]).collect()}
    assert auc == {"a": None, "b": None}


@pytest.mark.parametrize(
    "tn,fp,fn,tp,acc,prec,rec,f1",
    [
        (284, 38, 216, 53, 0.570220, 0.582418, 0.197026, 0.294444),
        (86, 27, 106, 21, 0.445833, 0.437500, 0.165354, 0.240000),
        (169, 34, 126, 21, 0.542857, 0.381818, 0.142857, 0.207921),
    ],
)
def test_published_threshold_metrics(spark, tn, fp, fn, tp, acc, prec, rec, f1):
    rows = [("s", 0, 0.1)] * tn + [("s", 0, 0.9)] * fp + [("s", 1, 0.1)] * fn + [("s", 1, 0.9)] * tp
    r = M.threshold_metrics(_scored(spark, rows), ["g"]).first()
    assert (round(r.accuracy, 6), round(r.precision, 6), round(r.recall, 6), round(r.f1, 6)) == (acc, prec, rec, f1)
    assert (r.pred_0, r.pred_1) == (tn + fn, fp + tp)
    cm = {(c.actual, c.predicted): c.n for c in M.confusion_matrix(_scored(spark, rows), ["g"]).collect()}
    assert cm == {(0, 0): tn, (0, 1): fp, (1, 0): fn, (1, 1): tp}


def test_classification_report_rows(spark):
    rows = [("s", 0, 0.1)] * 169 + [("s", 0, 0.9)] * 34 + [("s", 1, 0.1)] * 126 + [("s", 1, 0.9)] * 21
    rep = {r.label: r for r in M.classification_report(_scored(spark, rows), ["g"]).collect()}
    assert set(rep) == {"0", "1", "accuracy", "macro avg", "weighted avg"}
    assert rep["1"].support == 147 and rep["0"].support == 203 and rep["accuracy"].support == 350
    assert rep["accuracy"].precision is None and round(rep["accuracy"].f1, 6) == 0.542857
    assert rep["macro avg"].precision == pytest.approx((rep["0"].precision + rep["1"].precision) / 2)


def test_top_k_per_group_ties_and_short_groups(spark):
    # Month 1 has a tie at the cut; month 2 has fewer rows than k.
    df = spark.createDataFrame(
        [(1, "B", 0.9), (1, "A", 0.7), (1, "C", 0.7), (1, "D", 0.7), (1, "E", 0.1), (2, "Z", 0.4), (2, "Y", 0.4)],
        "g int, ticker string, p double",
    )
    out = top_k_per_group(df, ["g"], [F.col("p").desc(), F.col("ticker").asc()], 3).collect()
    got = sorted((r.g, r["rank"], r.ticker) for r in out)
    assert got == [(1, 1, "B"), (1, 2, "A"), (1, 3, "C"), (2, 1, "Y"), (2, 2, "Z")]


def test_rotation_backtest_by_hand(spark):
    # Two months of four instruments, k = 2; excess returns chosen so the averages are exact.
    rows = [
        (1, "Test", D(2023, 1, 31), "A", 0.9, 1, 0.04),
        (1, "Test", D(2023, 1, 31), "B", 0.8, 0, -0.02),
        (1, "Test", D(2023, 1, 31), "C", 0.2, 1, 0.02),
        (1, "Test", D(2023, 1, 31), "D", 0.1, 0, -0.04),
        (1, "Test", D(2023, 2, 28), "A", 0.3, 0, -0.01),
        (1, "Test", D(2023, 2, 28), "B", 0.6, 1, 0.03),
        (1, "Test", D(2023, 2, 28), "C", 0.6, 1, 0.05),
        (1, "Test", D(2023, 2, 28), "D", 0.5, 0, -0.03),
    ]
    scored = spark.createDataFrame(
        rows, "run_id int, split string, month_end date, ticker string, prob_up double, target int, excess_next_ret double"
    )
    picks = sorted((r.month_end, r["rank"], r.ticker) for r in rotation_picks(scored, k=2).collect())
    assert picks == [(D(2023, 1, 31), 1, "A"), (D(2023, 1, 31), 2, "B"), (D(2023, 2, 28), 1, "B"), (D(2023, 2, 28), 2, "C")]
    (r,) = rotation_backtest(scored, k=2).collect()
    assert (r.months, r.picks) == (2, 4)
    assert approx(r.hit_rate, 0.75) and approx(r.base_rate, 0.5)
    assert approx(r.mean_excess_picks, (0.01 + 0.04) / 2)
    assert approx(r.mean_excess_universe, (0.0 + 0.01) / 2)
    assert approx(r.excess_spread, 0.025 - 0.005)
