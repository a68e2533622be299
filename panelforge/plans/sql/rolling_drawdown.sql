WITH
--@include panel_base
SELECT ticker, month_end, round(drawdown_12m, 6) + 0.0 AS drawdown_12m FROM feats
