WITH
--@include panel_base
SELECT ticker, month_end, round(next_ret, 6) + 0.0 AS next_ret FROM feats
