WITH
--@include panel_base
SELECT month_end,
       round(spy_ret, 6) + 0.0 AS spy_ret,
       round(next_spy_ret, 6) + 0.0 AS next_spy_ret,
       round(spy_mom_1m, 6) + 0.0 AS spy_mom_1m,
       round(spy_mom_3m, 6) + 0.0 AS spy_mom_3m,
       round(spy_mom_6m, 6) + 0.0 AS spy_mom_6m,
       round(spy_mom_12m, 6) + 0.0 AS spy_mom_12m,
       round(spy_vol_3m, 6) + 0.0 AS spy_vol_3m,
       round(spy_vol_6m, 6) + 0.0 AS spy_vol_6m,
       round(spy_vol_12m, 6) + 0.0 AS spy_vol_12m,
       round(spy_drawdown_12m, 6) + 0.0 AS spy_drawdown_12m
FROM bench
