WITH
--@include panel_base
SELECT c.ticker, c.month_end, c.target, c.level_index, [round(c.etf_ret, 6) + 0.0, round(c.spy_ret, 6) + 0.0, round(c.etf_mom_1m, 6) + 0.0, round(c.etf_mom_3m, 6) + 0.0, round(c.etf_mom_6m, 6) + 0.0, round(c.etf_mom_12m, 6) + 0.0, round(c.etf_vol_3m, 6) + 0.0, round(c.etf_vol_6m, 6) + 0.0, round(c.etf_vol_12m, 6) + 0.0, round(c.etf_drawdown_12m, 6) + 0.0, round(c.spy_mom_1m, 6) + 0.0, round(c.spy_mom_3m, 6) + 0.0, round(c.spy_mom_6m, 6) + 0.0, round(c.spy_mom_12m, 6) + 0.0, round(c.spy_vol_3m, 6) + 0.0, round(c.spy_vol_6m, 6) + 0.0, round(c.spy_vol_12m, 6) + 0.0, round(c.spy_drawdown_12m, 6) + 0.0, round(c.rate10y, 6) + 0.0, round(c.rate2y, 6) + 0.0, round(c.policy, 6) + 0.0, round(c.volidx, 6) + 0.0, round(c.yield_spread_10y_2y, 6) + 0.0, round(c.rate10y_change_1m, 6) + 0.0, round(c.rate2y_change_1m, 6) + 0.0, round(c.policy_change_1m, 6) + 0.0, round(c.volidx_change_1m, 6) + 0.0, round(c.yield_spread_10y_2y_change_1m, 6) + 0.0] AS features
FROM clean c JOIN splits s USING (ticker, month_end)
WHERE s.split = 'Test'
