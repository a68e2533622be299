WITH
--@include panel_base
, train AS (
  SELECT c.* FROM clean c JOIN splits s USING (ticker, month_end) WHERE s.split = 'Train'
), dense_stats AS (
  SELECT 1 AS feature_index, 'etf_ret' AS feature, avg(etf_ret) AS mean, stddev_pop(etf_ret) AS sd, min(etf_ret) = max(etf_ret) AS const FROM train
  UNION ALL SELECT 2 AS feature_index, 'spy_ret' AS feature, avg(spy_ret) AS mean, stddev_pop(spy_ret) AS sd, min(spy_ret) = max(spy_ret) AS const FROM train
  UNION ALL SELECT 3 AS feature_index, 'etf_mom_1m' AS feature, avg(etf_mom_1m) AS mean, stddev_pop(etf_mom_1m) AS sd, min(etf_mom_1m) = max(etf_mom_1m) AS const FROM train
  UNION ALL SELECT 4 AS feature_index, 'etf_mom_3m' AS feature, avg(etf_mom_3m) AS mean, stddev_pop(etf_mom_3m) AS sd, min(etf_mom_3m) = max(etf_mom_3m) AS const FROM train
  UNION ALL SELECT 5 AS feature_index, 'etf_mom_6m' AS feature, avg(etf_mom_6m) AS mean, stddev_pop(etf_mom_6m) AS sd, min(etf_mom_6m) = max(etf_mom_6m) AS const FROM train
  UNION ALL SELECT 6 AS feature_index, 'etf_mom_12m' AS feature, avg(etf_mom_12m) AS mean, stddev_pop(etf_mom_12m) AS sd, min(etf_mom_12m) = max(etf_mom_12m) AS const FROM train
  UNION ALL SELECT 7 AS feature_index, 'etf_vol_3m' AS feature, avg(etf_vol_3m) AS mean, stddev_pop(etf_vol_3m) AS sd, min(etf_vol_3m) = max(etf_vol_3m) AS const FROM train
  UNION ALL SELECT 8 AS feature_index, 'etf_vol_6m' AS feature, avg(etf_vol_6m) AS mean, stddev_pop(etf_vol_6m) AS sd, min(etf_vol_6m) = max(etf_vol_6m) AS const FROM train
  UNION ALL SELECT 9 AS feature_index, 'etf_vol_12m' AS feature, avg(etf_vol_12m) AS mean, stddev_pop(etf_vol_12m) AS sd, min(etf_vol_12m) = max(etf_vol_12m) AS const FROM train
  UNION ALL SELECT 10 AS feature_index, 'etf_drawdown_12m' AS feature, avg(etf_drawdown_12m) AS mean, stddev_pop(etf_drawdown_12m) AS sd, min(etf_drawdown_12m) = max(etf_drawdown_12m) AS const FROM train
  UNION ALL SELECT 11 AS feature_index, 'spy_mom_1m' AS feature, avg(spy_mom_1m) AS mean, stddev_pop(spy_mom_1m) AS sd, min(spy_mom_1m) = max(spy_mom_1m) AS const FROM train
  UNION ALL SELECT 12 AS feature_index, 'spy_mom_3m' AS feature, avg(spy_mom_3m) AS mean, stddev_pop(spy_mom_3m) AS sd, min(spy_mom_3m) = max(spy_mom_3m) AS const FROM train
  UNION ALL SELECT 13 AS feature_index, 'spy_mom_6m' AS feature, avg(spy_mom_6m) AS mean, stddev_pop(spy_mom_6m) AS sd, min(spy_mom_6m) = max(spy_mom_6m) AS const FROM train
  UNION ALL SELECT 14 AS feature_index, 'spy_mom_12m' AS feature, avg(spy_mom_12m) AS mean, stddev_pop(spy_mom_12m) AS sd, min(spy_mom_12m) = max(spy_mom_12m) AS const FROM train
  UNION ALL SELECT 15 AS feature_index, 'spy_vol_3m' AS feature, avg(spy_vol_3m) AS mean, stddev_pop(spy_vol_3m) AS sd, min(spy_vol_3m) = max(spy_vol_3m) AS const FROM train
  UNION ALL SELECT 16 AS feature_index, 'spy_vol_6m' AS feature, avg(spy_vol_6m) AS mean, stddev_pop(spy_vol_6m) AS sd, min(spy_vol_6m) = max(spy_vol_6m) AS const FROM train
  UNION ALL SELECT 17 AS feature_index, 'spy_vol_12m' AS feature, avg(spy_vol_12m) AS mean, stddev_pop(spy_vol_12m) AS sd, min(spy_vol_12m) = max(spy_vol_12m) AS const FROM train
  UNION ALL SELECT 18 AS feature_index, 'spy_drawdown_12m' AS feature, avg(spy_drawdown_12m) AS mean, stddev_pop(spy_drawdown_12m) AS sd, min(spy_drawdown_12m) = max(spy_drawdown_12m) AS const FROM train
  UNION ALL SELECT 19 AS feature_index, 'rate10y' AS feature, avg(rate10y) AS mean, stddev_pop(rate10y) AS sd, min(rate10y) = max(rate10y) AS const FROM train
  UNION ALL SELECT 20 AS feature_index, 'rate2y' AS feature, avg(rate2y) AS mean, stddev_pop(rate2y) AS sd, min(rate2y) = max(rate2y) AS const FROM train
  UNION ALL SELECT 21 AS feature_index, 'policy' AS feature, avg(policy) AS mean, stddev_pop(policy) AS sd, min(policy) = max(policy) AS const FROM train
  UNION ALL SELECT 22 AS feature_index, 'volidx' AS feature, avg(volidx) AS mean, stddev_pop(volidx) AS sd, min(volidx) = max(volidx) AS const FROM train
  UNION ALL SELECT 23 AS feature_index, 'yield_spread_10y_2y' AS feature, avg(yield_spread_10y_2y) AS mean, stddev_pop(yield_spread_10y_2y) AS sd, min(yield_spread_10y_2y) = max(yield_spread_10y_2y) AS const FROM train
  UNION ALL SELECT 24 AS feature_index, 'rate10y_change_1m' AS feature, avg(rate10y_change_1m) AS mean, stddev_pop(rate10y_change_1m) AS sd, min(rate10y_change_1m) = max(rate10y_change_1m) AS const FROM train
  UNION ALL SELECT 25 AS feature_index, 'rate2y_change_1m' AS feature, avg(rate2y_change_1m) AS mean, stddev_pop(rate2y_change_1m) AS sd, min(rate2y_change_1m) = max(rate2y_change_1m) AS const FROM train
  UNION ALL SELECT 26 AS feature_index, 'policy_change_1m' AS feature, avg(policy_change_1m) AS mean, stddev_pop(policy_change_1m) AS sd, min(policy_change_1m) = max(policy_change_1m) AS const FROM train
  UNION ALL SELECT 27 AS feature_index, 'volidx_change_1m' AS feature, avg(volidx_change_1m) AS mean, stddev_pop(volidx_change_1m) AS sd, min(volidx_change_1m) = max(volidx_change_1m) AS const FROM train
  UNION ALL SELECT 28 AS feature_index, 'yield_spread_10y_2y_change_1m' AS feature, avg(yield_spread_10y_2y_change_1m) AS mean, stddev_pop(yield_spread_10y_2y_change_1m) AS sd, min(yield_spread_10y_2y_change_1m) = max(yield_spread_10y_2y_change_1m) AS const FROM train
), level_stats AS (
  SELECT CAST(28 + lv.level_index AS INTEGER) AS feature_index, 'ETF_' || lv.ticker AS feature,
         avg(CASE WHEN t.level_index = lv.level_index THEN 1.0 ELSE 0.0 END) AS mean,
         stddev_pop(CASE WHEN t.level_index = lv.level_index THEN 1.0 ELSE 0.0 END) AS sd,
         min(CASE WHEN t.level_index = lv.level_index THEN 1 ELSE 0 END) = max(CASE WHEN t.level_index = lv.level_index THEN 1 ELSE 0 END) AS const
  FROM levels lv CROSS JOIN train t
  WHERE lv.level_index > 0
  GROUP BY lv.level_index, lv.ticker
)
SELECT CAST(feature_index AS INTEGER) AS feature_index, feature, round(mean, 6) + 0.0 AS mean,
       round(CASE WHEN const THEN 1.0 ELSE sd END, 6) + 0.0 AS scale
FROM (SELECT * FROM dense_stats UNION ALL SELECT * FROM level_stats)
