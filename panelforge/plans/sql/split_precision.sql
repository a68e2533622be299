WITH
--@include scores_base
SELECT run_id, split, round(precision, 6) + 0.0 AS precision FROM metrics
