WITH
--@include scores_base
SELECT rank, run_id, n_estimators, CAST(learning_rate AS DOUBLE) AS learning_rate, max_depth, min_samples_leaf,
       CAST(subsample AS DOUBLE) AS subsample,
       round(train_accuracy, 6) + 0.0 AS train_accuracy, round(train_roc_auc, 6) + 0.0 AS train_roc_auc,
       round(valid_accuracy, 6) + 0.0 AS valid_accuracy, round(valid_roc_auc, 6) + 0.0 AS valid_roc_auc,
       round(valid_precision, 6) + 0.0 AS valid_precision, round(valid_recall, 6) + 0.0 AS valid_recall,
       round(valid_f1, 6) + 0.0 AS valid_f1, CAST(valid_pred_0 AS BIGINT) AS valid_pred_0,
       CAST(valid_pred_1 AS BIGINT) AS valid_pred_1
FROM board
