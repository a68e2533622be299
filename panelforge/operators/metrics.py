"""Classification metrics of a scored table, grouped by any key columns.

Every metric takes a DataFrame with group columns, an integer ``target``, an
integer ``prediction`` and a ``score``, so it can be checked without a model.
Threshold metrics are ``count_if`` aggregates of one partially-aggregated
``groupBy``. The exact ROC-AUC collapses rows to distinct scores and lets
Spark range-partition those, so however closely the scores lie together, no
single task has to order a whole hot group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Quantiles that bound the bins of the approximate AUC: a power of two, for the binary search.
APPROX_AUC_QUANTILES = 1024

# What is counted per group, or per group and score.
COUNTS = ["n", "tp", "fp", "fn", "tn", "pred_0", "pred_1"]


def _safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_counts(scored: DataFrame, by: list[str]) -> DataFrame:
    """Per group: n, tp, fp, fn, tn, pred_0, pred_1 in one aggregate."""
    t, p = F.col("target"), F.col("prediction")
    return scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((p == 1) & (t == 1)).alias("tp"),
        F.count_if((p == 1) & (t == 0)).alias("fp"),
        F.count_if((p == 0) & (t == 1)).alias("fn"),
        F.count_if((p == 0) & (t == 0)).alias("tn"),
        F.count_if(p == 0).alias("pred_0"),
        F.count_if(p == 1).alias("pred_1"),
    )


def accuracy() -> Column:
    return _safe_ratio(F.col("tp") + F.col("tn"), F.col("n"))


def precision() -> Column:
    return _safe_ratio(F.col("tp"), F.col("tp") + F.col("fp"))


def recall() -> Column:
    return _safe_ratio(F.col("tp"), F.col("tp") + F.col("fn"))


def f1() -> Column:
    """F1 of class 1 only: 2 TP / (2 TP + FP + FN), 0 when undefined."""
    return _safe_ratio(F.lit(2) * F.col("tp"), F.lit(2) * F.col("tp") + F.col("fp") + F.col("fn"))


def _threshold_columns() -> list[Column]:
    return [accuracy().alias("accuracy"), precision().alias("precision"), recall().alias("recall"), f1().alias("f1")]


def threshold_metrics(scored: DataFrame, by: list[str]) -> DataFrame:
    """Accuracy, precision, recall, F1 and all counts per group."""
    return confusion_counts(scored, by).select(*by, *_threshold_columns(), *COUNTS)


def _ranked_counts(per_score: DataFrame, by: list[str], score: str) -> DataFrame:
    """Sums of ``COUNTS`` and ``roc_auc`` per group, from one row per group and distinct score.

    AUC = sum over scores of pos (below + neg / 2) / (P N), with ``below`` the
    negatives that score lower. Spark deals the rows out by ranges of (group,
    score) taken from their own distribution; each range sums what lies below
    within it, and a running sum over a group's few ranges adds the rest.
    """
    pos, neg = F.col("tp") + F.col("fn"), F.col("fp") + F.col("tn")
    ranges = per_score.repartitionByRange(*by, score).withColumn("_range", F.spark_partition_id())
    inside = Window.partitionBy(*by, "_range").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum(neg).over(inside), F.lit(0)).cast("double")
    pairs = ranges.withColumn("_pairs", pos.cast("double") * (below + neg.cast("double") / F.lit(2.0)))
    sums = pairs.groupBy(*by, "_range").agg(F.sum("_pairs").alias("_pairs"), *[F.sum(c).alias(c) for c in COUNTS])
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum(neg).over(earlier), F.lit(0)).cast("double")
    totals = (
        sums.withColumn("_pairs", F.col("_pairs") + pos.cast("double") * offset)
        .groupBy(*by)
        .agg(F.sum("_pairs").alias("_pairs"), *[F.sum(c).alias(c) for c in COUNTS])
    )
    auc = F.when((pos > 0) & (neg > 0), F.col("_pairs") / (pos.cast("double") * neg.cast("double")))
    return totals.select(*by, *COUNTS, auc.alias("roc_auc"))


def exact_roc_auc(scored: DataFrame, by: list[str], score: str = "score") -> DataFrame:
    """Exact area under the ROC curve per group, for any scores; tied scores count one half.

    NULL for a group lacking either class.
    """
    return _ranked_counts(confusion_counts(scored, [*by, score]), by, score).select(*by, "roc_auc")


def _lower_bounds(score: str, bounds: str) -> Column:
    """How many of the ascending ``bounds`` lie below the score, by binary search."""
    steps = F.array(*[F.lit(2**k) for k in reversed(range(APPROX_AUC_QUANTILES.bit_length() - 1))])
    return F.aggregate(
        steps, F.lit(0), lambda at, step: F.when(F.get(bounds, at + step - 1) < F.col(score), at + step).otherwise(at)
    )


def approx_roc_auc(scored: DataFrame, by: list[str], score: str = "score") -> DataFrame:
    """ROC-AUC per group from a histogram between the quantiles of its own scores.

    Scores that lie strictly between two neighbouring quantiles count as tied.
    Such a bin holds about a thousandth of the group at most, and the error is
    at most about that share, whatever the scores. A score that is itself a
    quantile has its own bin, so frequent scores stay exact. The table is read
    twice; after that, the work per group is bounded by the bins.
    """
    shares = [k / APPROX_AUC_QUANTILES for k in range(1, APPROX_AUC_QUANTILES)]
    quantiles = scored.groupBy(*by).agg(F.percentile_approx(score, shares, 10_000).alias("_bounds"))
    placed = scored.join(quantiles, by).withColumn("_at", _lower_bounds(score, "_bounds"))
    on_bound = F.coalesce(F.get("_bounds", F.col("_at")) == F.col(score), F.lit(False))
    binned = placed.withColumn("_bin", 2 * F.col("_at") + on_bound.cast("int"))
    counts = confusion_counts(binned, [*by, "_bin"])
    return _ranked_counts(counts, by, "_bin").select(*by, F.col("roc_auc").alias("roc_auc_approx"))


def confusion_matrix(scored: DataFrame, by: list[str]) -> DataFrame:
    """Four rows per group, (actual, predicted, n), empty cells as 0."""
    c = confusion_counts(scored, by)
    cells = F.expr("stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) as (actual, predicted, n)")
    return c.select(*by, cells).select(
        *by, F.col("actual").cast("int"), F.col("predicted").cast("int"), F.col("n").cast("bigint")
    )


def _f1_of(p: Column, r: Column) -> Column:
    return _safe_ratio(F.lit(2.0) * p * r, p + r)


def classification_report(scored: DataFrame, by: list[str]) -> DataFrame:
    """Per group: rows '0', '1', 'accuracy', 'macro avg', 'weighted avg'."""
    c = confusion_counts(scored, by)
    tp, fp, fn, tn, n = (F.col(x) for x in ("tp", "fp", "fn", "tn", "n"))
    p1, r1 = _safe_ratio(tp, tp + fp), _safe_ratio(tp, tp + fn)
    p0, r0 = _safe_ratio(tn, tn + fn), _safe_ratio(tn, tn + fp)
    s1, s0 = tp + fn, tn + fp
    base = c.select(
        *by,
        p0.alias("p0"),
        r0.alias("r0"),
        _f1_of(p0, r0).alias("f0"),
        s0.alias("s0"),
        p1.alias("p1"),
        r1.alias("r1"),
        _f1_of(p1, r1).alias("f1_"),
        s1.alias("s1"),
        _safe_ratio(tp + tn, n).alias("acc"),
        n.alias("n"),
    )
    w0, w1 = _safe_ratio(F.col("s0"), F.col("n")), _safe_ratio(F.col("s1"), F.col("n"))
    base = base.select(
        "*",
        ((F.col("p0") + F.col("p1")) / 2).alias("mp"),
        ((F.col("r0") + F.col("r1")) / 2).alias("mr"),
        ((F.col("f0") + F.col("f1_")) / 2).alias("mf"),
        (F.col("p0") * w0 + F.col("p1") * w1).alias("wp"),
        (F.col("r0") * w0 + F.col("r1") * w1).alias("wr"),
        (F.col("f0") * w0 + F.col("f1_") * w1).alias("wf"),
    )
    rows = F.expr(
        "stack(5, "
        "'0', p0, r0, f0, s0, "
        "'1', p1, r1, f1_, s1, "
        "'accuracy', CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), acc, n, "
        "'macro avg', mp, mr, mf, n, "
        "'weighted avg', wp, wr, wf, n"
        ") as (label, precision, recall, f1, support)"
    )
    return base.select(*by, rows).withColumn("support", F.col("support").cast("bigint"))


def evaluate(scored: DataFrame, by: list[str], score: str = "score") -> DataFrame:
    """One row per group: accuracy, precision, recall, f1, roc_auc, pred_0, pred_1.

    All come from one aggregate of the scored table, by group and distinct score.
    """
    counts = _ranked_counts(confusion_counts(scored, [*by, score]), by, score)
    return counts.select(*by, *_threshold_columns(), "roc_auc", "pred_0", "pred_1")
