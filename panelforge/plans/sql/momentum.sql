WITH
--@include panel_base
SELECT ticker, month_end, round(mom_1m, 6) + 0.0 AS mom_1m, round(mom_3m, 6) + 0.0 AS mom_3m,
       round(mom_6m, 6) + 0.0 AS mom_6m, round(mom_12m, 6) + 0.0 AS mom_12m
FROM feats
