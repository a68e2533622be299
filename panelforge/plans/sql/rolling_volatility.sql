WITH
--@include panel_base
SELECT ticker, month_end, round(vol_3m, 6) + 0.0 AS vol_3m, round(vol_6m, 6) + 0.0 AS vol_6m,
       round(vol_12m, 6) + 0.0 AS vol_12m
FROM feats
