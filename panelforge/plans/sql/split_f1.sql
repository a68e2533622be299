WITH
--@include scores_base
SELECT run_id, split, round(f1, 6) + 0.0 AS f1 FROM metrics
