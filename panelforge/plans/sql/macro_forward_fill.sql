WITH
--@include panel_base
SELECT obs_date, round(rate10y, 6) + 0.0 AS rate10y, round(rate2y, 6) + 0.0 AS rate2y,
       round(policy, 6) + 0.0 AS policy, round(volidx, 6) + 0.0 AS volidx
FROM filled
