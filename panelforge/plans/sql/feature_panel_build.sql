WITH
--@include panel_base
SELECT ticker, month_end,
       round(etf_ret, 6) + 0.0 AS etf_ret,
       round(spy_ret, 6) + 0.0 AS spy_ret,
       round(next_etf_ret, 6) + 0.0 AS next_etf_ret,
       round(next_spy_ret, 6) + 0.0 AS next_spy_ret,
       round(etf_mom_1m, 6) + 0.0 AS etf_mom_1m,
       round(etf_mom_3m, 6) + 0.0 AS etf_mom_3m,
       round(etf_mom_6m, 6) + 0.0 AS etf_mom_6m,
       round(etf_mom_12m, 6) + 0.0 AS etf_mom_12m,
       round(etf_vol_3m, 6) + 0.0 AS etf_vol_3m,
       round(etf_vol_6m, 6) + 0.0 AS etf_vol_6m,
       round(etf_vol_12m, 6) + 0.0 AS etf_vol_12m,
       round(etf_drawdown_12m, 6) + 0.0 AS etf_drawdown_12m,
       round(spy_mom_1m, 6) + 0.0 AS spy_mom_1m,
       round(spy_mom_3m, 6) + 0.0 AS spy_mom_3m,
       round(spy_mom_6m, 6) + 0.0 AS spy_mom_6m,
       round(spy_mom_12m, 6) + 0.0 AS spy_mom_12m,
       round(spy_vol_3m, 6) + 0.0 AS spy_vol_3m,
       round(spy_vol_6m, 6) + 0.0 AS spy_vol_6m,
       round(spy_vol_12m, 6) + 0.0 AS spy_vol_12m,
       round(spy_drawdown_12m, 6) + 0.0 AS spy_drawdown_12m,
       target,
       round(rate10y, 6) + 0.0 AS rate10y,
       round(rate2y, 6) + 0.0 AS rate2y,
       round(policy, 6) + 0.0 AS policy,
       round(volidx, 6) + 0.0 AS volidx,
       round(yield_spread_10y_2y, 6) + 0.0 AS yield_spread_10y_2y,
       round(rate10y_change_1m, 6) + 0.0 AS rate10y_change_1m,
       round(rate2y_change_1m, 6) + 0.0 AS rate2y_change_1m,
       round(policy_change_1m, 6) + 0.0 AS policy_change_1m,
       round(volidx_change_1m, 6) + 0.0 AS volidx_change_1m,
       round(yield_spread_10y_2y_change_1m, 6) + 0.0 AS yield_spread_10y_2y_change_1m,
       level_index
FROM clean
