WITH
--@include panel_base
SELECT ticker, month_end, round(rate10y_change_1m, 6) + 0.0 AS rate10y_change_1m,
       round(rate2y_change_1m, 6) + 0.0 AS rate2y_change_1m, round(policy_change_1m, 6) + 0.0 AS policy_change_1m,
       round(volidx_change_1m, 6) + 0.0 AS volidx_change_1m,
       round(yield_spread_10y_2y_change_1m, 6) + 0.0 AS yield_spread_10y_2y_change_1m
FROM full_panel
