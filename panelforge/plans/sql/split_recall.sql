WITH
--@include scores_base
SELECT run_id, split, round(recall, 6) + 0.0 AS recall FROM metrics
