WITH
--@include scores_base
SELECT run_id, split, CAST(n AS BIGINT) AS n, round(accuracy, 6) + 0.0 AS accuracy FROM metrics
