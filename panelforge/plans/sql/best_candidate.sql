WITH
--@include scores_base
SELECT run_id, n_estimators, CAST(learning_rate AS DOUBLE) AS learning_rate, max_depth, min_samples_leaf,
       CAST(subsample AS DOUBLE) AS subsample
FROM board WHERE rank = 1
