WITH
--@include scores_base
SELECT run_id, split, round(roc_auc, 6) + 0.0 AS roc_auc FROM metrics
