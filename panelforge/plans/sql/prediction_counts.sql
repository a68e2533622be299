WITH
--@include scores_base
SELECT run_id, split, CAST(pred_0 AS BIGINT) AS pred_0, CAST(pred_1 AS BIGINT) AS pred_1 FROM metrics
