WITH
--@include panel_base
, st AS (
  SELECT avg(etf_ret) AS m0, CASE WHEN min(etf_ret) = max(etf_ret) THEN 1.0 ELSE stddev_pop(etf_ret) END AS s0,
         avg(spy_ret) AS m1, CASE WHEN min(spy_ret) = max(spy_ret) THEN 1.0 ELSE stddev_pop(spy_ret) END AS s1,
         avg(etf_mom_1m) AS m2, CASE WHEN min(etf_mom_1m) = max(etf_mom_1m) THEN 1.0 ELSE stddev_pop(etf_mom_1m) END AS s2,
         avg(etf_mom_3m) AS m3, CASE WHEN min(etf_mom_3m) = max(etf_mom_3m) THEN 1.0 ELSE stddev_pop(etf_mom_3m) END AS s3,
         avg(etf_mom_6m) AS m4, CASE WHEN min(etf_mom_6m) = max(etf_mom_6m) THEN 1.0 ELSE stddev_pop(etf_mom_6m) END AS s4,
         avg(etf_mom_12m) AS m5, CASE WHEN min(etf_mom_12m) = max(etf_mom_12m) THEN 1.0 ELSE stddev_pop(etf_mom_12m) END AS s5,
         avg(etf_vol_3m) AS m6, CASE WHEN min(etf_vol_3m) = max(etf_vol_3m) THEN 1.0 ELSE stddev_pop(etf_vol_3m) END AS s6,
         avg(etf_vol_6m) AS m7, CASE WHEN min(etf_vol_6m) = max(etf_vol_6m) THEN 1.0 ELSE stddev_pop(etf_vol_6m) END AS s7,
         avg(etf_vol_12m) AS m8, CASE WHEN min(etf_vol_12m) = max(etf_vol_12m) THEN 1.0 ELSE stddev_pop(etf_vol_12m) END AS s8,
         avg(etf_drawdown_12m) AS m9, CASE WHEN min(etf_drawdown_12m) = max(etf_drawdown_12m) THEN 1.0 ELSE stddev_pop(etf_drawdown_12m) END AS s9,
         avg(spy_mom_1m) AS m10, CASE WHEN min(spy_mom_1m) = max(spy_mom_1m) THEN 1.0 ELSE stddev_pop(spy_mom_1m) END AS s10,
         avg(spy_mom_3m) AS m11, CASE WHEN min(spy_mom_3m) = max(spy_mom_3m) THEN 1.0 ELSE stddev_pop(spy_mom_3m) END AS s11,
         avg(spy_mom_6m) AS m12, CASE WHEN min(spy_mom_6m) = max(spy_mom_6m) THEN 1.0 ELSE stddev_pop(spy_mom_6m) END AS s12,
         avg(spy_mom_12m) AS m13, CASE WHEN min(spy_mom_12m) = max(spy_mom_12m) THEN 1.0 ELSE stddev_pop(spy_mom_12m) END AS s13,
         avg(spy_vol_3m) AS m14, CASE WHEN min(spy_vol_3m) = max(spy_vol_3m) THEN 1.0 ELSE stddev_pop(spy_vol_3m) END AS s14,
         avg(spy_vol_6m) AS m15, CASE WHEN min(spy_vol_6m) = max(spy_vol_6m) THEN 1.0 ELSE stddev_pop(spy_vol_6m) END AS s15,
         avg(spy_vol_12m) AS m16, CASE WHEN min(spy_vol_12m) = max(spy_vol_12m) THEN 1.0 ELSE stddev_pop(spy_vol_12m) END AS s16,
         avg(spy_drawdown_12m) AS m17, CASE WHEN min(spy_drawdown_12m) = max(spy_drawdown_12m) THEN 1.0 ELSE stddev_pop(spy_drawdown_12m) END AS s17,
         avg(rate10y) AS m18, CASE WHEN min(rate10y) = max(rate10y) THEN 1.0 ELSE stddev_pop(rate10y) END AS s18,
         avg(rate2y) AS m19, CASE WHEN min(rate2y) = max(rate2y) THEN 1.0 ELSE stddev_pop(rate2y) END AS s19,
         avg(policy) AS m20, CASE WHEN min(policy) = max(policy) THEN 1.0 ELSE stddev_pop(policy) END AS s20,
         avg(volidx) AS m21, CASE WHEN min(volidx) = max(volidx) THEN 1.0 ELSE stddev_pop(volidx) END AS s21,
         avg(yield_spread_10y_2y) AS m22, CASE WHEN min(yield_spread_10y_2y) = max(yield_spread_10y_2y) THEN 1.0 ELSE stddev_pop(yield_spread_10y_2y) END AS s22,
         avg(rate10y_change_1m) AS m23, CASE WHEN min(rate10y_change_1m) = max(rate10y_change_1m) THEN 1.0 ELSE stddev_pop(rate10y_change_1m) END AS s23,
         avg(rate2y_change_1m) AS m24, CASE WHEN min(rate2y_change_1m) = max(rate2y_change_1m) THEN 1.0 ELSE stddev_pop(rate2y_change_1m) END AS s24,
         avg(policy_change_1m) AS m25, CASE WHEN min(policy_change_1m) = max(policy_change_1m) THEN 1.0 ELSE stddev_pop(policy_change_1m) END AS s25,
         avg(volidx_change_1m) AS m26, CASE WHEN min(volidx_change_1m) = max(volidx_change_1m) THEN 1.0 ELSE stddev_pop(volidx_change_1m) END AS s26,
         avg(yield_spread_10y_2y_change_1m) AS m27, CASE WHEN min(yield_spread_10y_2y_change_1m) = max(yield_spread_10y_2y_change_1m) THEN 1.0 ELSE stddev_pop(yield_spread_10y_2y_change_1m) END AS s27
  FROM clean c JOIN splits s USING (ticker, month_end) WHERE s.split = 'Train'
)
SELECT c.ticker, c.month_end, s.split, c.target, c.level_index, [round((c.etf_ret - st.m0) / st.s0, 6) + 0.0, round((c.spy_ret - st.m1) / st.s1, 6) + 0.0, round((c.etf_mom_1m - st.m2) / st.s2, 6) + 0.0, round((c.etf_mom_3m - st.m3) / st.s3, 6) + 0.0, round((c.etf_mom_6m - st.m4) / st.s4, 6) + 0.0, round((c.etf_mom_12m - st.m5) / st.s5, 6) + 0.0, round((c.etf_vol_3m - st.m6) / st.s6, 6) + 0.0, round((c.etf_vol_6m - st.m7) / st.s7, 6) + 0.0, round((c.etf_vol_12m - st.m8) / st.s8, 6) + 0.0, round((c.etf_drawdown_12m - st.m9) / st.s9, 6) + 0.0, round((c.spy_mom_1m - st.m10) / st.s10, 6) + 0.0, round((c.spy_mom_3m - st.m11) / st.s11, 6) + 0.0, round((c.spy_mom_6m - st.m12) / st.s12, 6) + 0.0, round((c.spy_mom_12m - st.m13) / st.s13, 6) + 0.0, round((c.spy_vol_3m - st.m14) / st.s14, 6) + 0.0, round((c.spy_vol_6m - st.m15) / st.s15, 6) + 0.0, round((c.spy_vol_12m - st.m16) / st.s16, 6) + 0.0, round((c.spy_drawdown_12m - st.m17) / st.s17, 6) + 0.0, round((c.rate10y - st.m18) / st.s18, 6) + 0.0, round((c.rate2y - st.m19) / st.s19, 6) + 0.0, round((c.policy - st.m20) / st.s20, 6) + 0.0, round((c.volidx - st.m21) / st.s21, 6) + 0.0, round((c.yield_spread_10y_2y - st.m22) / st.s22, 6) + 0.0, round((c.rate10y_change_1m - st.m23) / st.s23, 6) + 0.0, round((c.rate2y_change_1m - st.m24) / st.s24, 6) + 0.0, round((c.policy_change_1m - st.m25) / st.s25, 6) + 0.0, round((c.volidx_change_1m - st.m26) / st.s26, 6) + 0.0, round((c.yield_spread_10y_2y_change_1m - st.m27) / st.s27, 6) + 0.0] AS features
FROM clean c JOIN splits s USING (ticker, month_end) CROSS JOIN st
WHERE s.split IS NOT NULL
