WITH
--@include scores_base
SELECT run_id, ticker, month_end, split, target, round(prob_up, 6) + 0.0 AS prob_up, prediction FROM scored
