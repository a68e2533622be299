WITH
--@include panel_base
, dense_features(feature_index, feature) AS (
  VALUES (1, 'etf_ret'), (2, 'spy_ret'), (3, 'etf_mom_1m'), (4, 'etf_mom_3m'), (5, 'etf_mom_6m'), (6, 'etf_mom_12m'),
         (7, 'etf_vol_3m'), (8, 'etf_vol_6m'), (9, 'etf_vol_12m'), (10, 'etf_drawdown_12m'),
         (11, 'spy_mom_1m'), (12, 'spy_mom_3m'), (13, 'spy_mom_6m'), (14, 'spy_mom_12m'),
         (15, 'spy_vol_3m'), (16, 'spy_vol_6m'), (17, 'spy_vol_12m'), (18, 'spy_drawdown_12m'),
         (19, 'rate10y'), (20, 'rate2y'), (21, 'policy'), (22, 'volidx'), (23, 'yield_spread_10y_2y'),
         (24, 'rate10y_change_1m'), (25, 'rate2y_change_1m'), (26, 'policy_change_1m'), (27, 'volidx_change_1m'),
         (28, 'yield_spread_10y_2y_change_1m')
)
SELECT CAST(feature_index AS INTEGER) AS feature_index, feature FROM dense_features
UNION ALL
SELECT CAST(28 + level_index AS INTEGER), 'ETF_' || ticker FROM levels WHERE level_index > 0
