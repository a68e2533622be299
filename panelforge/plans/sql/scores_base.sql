--@include panel_base
, latest AS (
  SELECT run_id, ticker, month_end, prob_up FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, ticker, month_end ORDER BY scored_at DESC, score_id DESC) AS rn
    FROM model_scores WHERE prob_up IS NOT NULL
  ) WHERE rn = 1
),
scored AS (
  SELECT l.run_id, l.ticker, l.month_end, s.split, s.target, l.prob_up,
         CAST(CASE WHEN l.prob_up > 0.5 THEN 1 ELSE 0 END AS INTEGER) AS prediction
  FROM latest l JOIN splits s USING (ticker, month_end)
  WHERE s.split IS NOT NULL
),
cnt AS (
  SELECT run_id, split, count(*) AS n,
         count(*) FILTER (WHERE prediction = 1 AND target = 1) AS tp,
         count(*) FILTER (WHERE prediction = 1 AND target = 0) AS fp,
         count(*) FILTER (WHERE prediction = 0 AND target = 1) AS fn,
         count(*) FILTER (WHERE prediction = 0 AND target = 0) AS tn
  FROM scored GROUP BY run_id, split
),
pairs AS (
  SELECT p.run_id, p.split,
         sum(CASE WHEN p.prob_up > q.prob_up THEN 1.0 WHEN p.prob_up = q.prob_up THEN 0.5 ELSE 0.0 END) AS wins,
         count(*) AS n_pairs
  FROM scored p JOIN scored q ON p.run_id = q.run_id AND p.split = q.split AND p.target = 1 AND q.target = 0
  GROUP BY p.run_id, p.split
),
metrics AS (
  SELECT c.run_id, c.split, c.n,
         (c.tp + c.tn) / c.n AS accuracy,
         coalesce(c.tp / NULLIF(c.tp + c.fp, 0), 0.0) AS precision,
         coalesce(c.tp / NULLIF(c.tp + c.fn, 0), 0.0) AS recall,
         coalesce(2 * c.tp / NULLIF(2 * c.tp + c.fp + c.fn, 0), 0.0) AS f1,
         pr.wins / pr.n_pairs AS roc_auc,
         c.tn + c.fn AS pred_0, c.tp + c.fp AS pred_1,
         c.tp, c.fp, c.fn, c.tn
  FROM cnt c LEFT JOIN pairs pr USING (run_id, split)
),
grid(run_id, n_estimators, learning_rate, max_depth, min_samples_leaf, subsample) AS (
  VALUES (1, 25, 0.01, 1, 20, 0.8), (2, 50, 0.01, 1, 20, 0.8), (3, 100, 0.01, 1, 20, 0.8),
         (4, 25, 0.02, 1, 30, 0.8), (5, 50, 0.02, 1, 30, 0.8), (6, 100, 0.02, 1, 30, 0.8),
         (7, 25, 0.01, 2, 30, 0.8), (8, 50, 0.01, 2, 30, 0.8), (9, 100, 0.01, 2, 30, 0.8),
         (10, 50, 0.03, 1, 50, 0.8), (11, 100, 0.03, 1, 50, 0.8)
),
board AS (
  SELECT CAST(row_number() OVER (ORDER BY v.roc_auc DESC NULLS LAST, r.run_id) AS INTEGER) AS rank,
         r.run_id, g.n_estimators, g.learning_rate, g.max_depth, g.min_samples_leaf, g.subsample,
         t.accuracy AS train_accuracy, t.roc_auc AS train_roc_auc,
         v.accuracy AS valid_accuracy, v.roc_auc AS valid_roc_auc, v.precision AS valid_precision,
         v.recall AS valid_recall, v.f1 AS valid_f1, v.pred_0 AS valid_pred_0, v.pred_1 AS valid_pred_1
  FROM (SELECT DISTINCT run_id FROM metrics) r
  LEFT JOIN (SELECT * FROM metrics WHERE split = 'Train') t USING (run_id)
  LEFT JOIN (SELECT * FROM metrics WHERE split = 'Validation') v USING (run_id)
  LEFT JOIN grid g USING (run_id)
)
