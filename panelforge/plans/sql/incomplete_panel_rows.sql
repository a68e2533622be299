WITH
--@include panel_base
, m AS (
  SELECT ticker, month_end,
         CAST(CAST(etf_ret IS NULL AS INTEGER) + CAST(spy_ret IS NULL AS INTEGER) + CAST(next_etf_ret IS NULL AS INTEGER) + CAST(next_spy_ret IS NULL AS INTEGER) + CAST(etf_mom_1m IS NULL AS INTEGER) + CAST(etf_mom_3m IS NULL AS INTEGER) + CAST(etf_mom_6m IS NULL AS INTEGER) + CAST(etf_mom_12m IS NULL AS INTEGER) + CAST(etf_vol_3m IS NULL AS INTEGER) + CAST(etf_vol_6m IS NULL AS INTEGER) + CAST(etf_vol_12m IS NULL AS INTEGER) + CAST(etf_drawdown_12m IS NULL AS INTEGER) + CAST(spy_mom_1m IS NULL AS INTEGER) + CAST(spy_mom_3m IS NULL AS INTEGER) + CAST(spy_mom_6m IS NULL AS INTEGER) + CAST(spy_mom_12m IS NULL AS INTEGER) + CAST(spy_vol_3m IS NULL AS INTEGER) + CAST(spy_vol_6m IS NULL AS INTEGER) + CAST(spy_vol_12m IS NULL AS INTEGER) + CAST(spy_drawdown_12m IS NULL AS INTEGER) + CAST(target IS NULL AS INTEGER) + CAST(rate10y IS NULL AS INTEGER) + CAST(rate2y IS NULL AS INTEGER) + CAST(policy IS NULL AS INTEGER) + CAST(volidx IS NULL AS INTEGER) + CAST(yield_spread_10y_2y IS NULL AS INTEGER) + CAST(rate10y_change_1m IS NULL AS INTEGER) + CAST(rate2y_change_1m IS NULL AS INTEGER) + CAST(policy_change_1m IS NULL AS INTEGER) + CAST(volidx_change_1m IS NULL AS INTEGER) + CAST(yield_spread_10y_2y_change_1m IS NULL AS INTEGER) AS INTEGER) AS n_missing,
         coalesce(CASE WHEN etf_ret IS NULL THEN 'etf_ret' END, CASE WHEN spy_ret IS NULL THEN 'spy_ret' END, CASE WHEN next_etf_ret IS NULL THEN 'next_etf_ret' END, CASE WHEN next_spy_ret IS NULL THEN 'next_spy_ret' END, CASE WHEN etf_mom_1m IS NULL THEN 'etf_mom_1m' END, CASE WHEN etf_mom_3m IS NULL THEN 'etf_mom_3m' END, CASE WHEN etf_mom_6m IS NULL THEN 'etf_mom_6m' END, CASE WHEN etf_mom_12m IS NULL THEN 'etf_mom_12m' END, CASE WHEN etf_vol_3m IS NULL THEN 'etf_vol_3m' END, CASE WHEN etf_vol_6m IS NULL THEN 'etf_vol_6m' END, CASE WHEN etf_vol_12m IS NULL THEN 'etf_vol_12m' END, CASE WHEN etf_drawdown_12m IS NULL THEN 'etf_drawdown_12m' END, CASE WHEN spy_mom_1m IS NULL THEN 'spy_mom_1m' END, CASE WHEN spy_mom_3m IS NULL THEN 'spy_mom_3m' END, CASE WHEN spy_mom_6m IS NULL THEN 'spy_mom_6m' END, CASE WHEN spy_mom_12m IS NULL THEN 'spy_mom_12m' END, CASE WHEN spy_vol_3m IS NULL THEN 'spy_vol_3m' END, CASE WHEN spy_vol_6m IS NULL THEN 'spy_vol_6m' END, CASE WHEN spy_vol_12m IS NULL THEN 'spy_vol_12m' END, CASE WHEN spy_drawdown_12m IS NULL THEN 'spy_drawdown_12m' END, CASE WHEN target IS NULL THEN 'target' END, CASE WHEN rate10y IS NULL THEN 'rate10y' END, CASE WHEN rate2y IS NULL THEN 'rate2y' END, CASE WHEN policy IS NULL THEN 'policy' END, CASE WHEN volidx IS NULL THEN 'volidx' END, CASE WHEN yield_spread_10y_2y IS NULL THEN 'yield_spread_10y_2y' END, CASE WHEN rate10y_change_1m IS NULL THEN 'rate10y_change_1m' END, CASE WHEN rate2y_change_1m IS NULL THEN 'rate2y_change_1m' END, CASE WHEN policy_change_1m IS NULL THEN 'policy_change_1m' END, CASE WHEN volidx_change_1m IS NULL THEN 'volidx_change_1m' END, CASE WHEN yield_spread_10y_2y_change_1m IS NULL THEN 'yield_spread_10y_2y_change_1m' END) AS first_missing
  FROM full_panel
)
SELECT ticker, month_end, n_missing, first_missing FROM m WHERE n_missing > 0
