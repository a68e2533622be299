WITH
--@include panel_base
SELECT ticker, month_end, round(ret, 6) + 0.0 AS ret FROM feats
