WITH
--@include scores_base
SELECT run_id, split AS dataset, round(accuracy, 6) + 0.0 AS accuracy, round(precision, 6) + 0.0 AS precision,
       round(recall, 6) + 0.0 AS recall, round(f1, 6) + 0.0 AS f1, round(roc_auc, 6) + 0.0 AS roc_auc,
       CAST(pred_0 AS BIGINT) AS pred_0, CAST(pred_1 AS BIGINT) AS pred_1
FROM metrics
