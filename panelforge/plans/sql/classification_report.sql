WITH
--@include scores_base
, cls AS (
  SELECT run_id, split, n,
         coalesce(tn / NULLIF(tn + fn, 0), 0.0) AS p0, coalesce(tn / NULLIF(tn + fp, 0), 0.0) AS r0, tn + fp AS s0,
         coalesce(tp / NULLIF(tp + fp, 0), 0.0) AS p1, coalesce(tp / NULLIF(tp + fn, 0), 0.0) AS r1, tp + fn AS s1,
         accuracy
  FROM metrics
), f AS (
  SELECT *, coalesce(2 * p0 * r0 / NULLIF(p0 + r0, 0), 0.0) AS f0, coalesce(2 * p1 * r1 / NULLIF(p1 + r1, 0), 0.0) AS f1_ FROM cls
), rows AS (
  SELECT run_id, split, '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
  UNION ALL SELECT run_id, split, '1', p1, r1, f1_, s1 FROM f
  UNION ALL SELECT run_id, split, 'accuracy', NULL, NULL, accuracy, n FROM f
  UNION ALL SELECT run_id, split, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1_) / 2, n FROM f
  UNION ALL SELECT run_id, split, 'weighted avg', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n, (f0 * s0 + f1_ * s1) / n, n FROM f
)
SELECT run_id, split, label, round(precision, 6) + 0.0 AS precision, round(recall, 6) + 0.0 AS recall,
       round(f1, 6) + 0.0 AS f1, CAST(support AS BIGINT) AS support
FROM rows
