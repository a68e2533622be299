WITH
--@include scores_base
SELECT run_id, split, 0 AS actual, 0 AS predicted, CAST(tn AS BIGINT) AS n FROM metrics
UNION ALL SELECT run_id, split, 0, 1, CAST(fp AS BIGINT) FROM metrics
UNION ALL SELECT run_id, split, 1, 0, CAST(fn AS BIGINT) FROM metrics
UNION ALL SELECT run_id, split, 1, 1, CAST(tp AS BIGINT) FROM metrics
