WITH
--@include panel_base
SELECT series_code, obs_date, round(value, 6) + 0.0 AS value, published_at FROM series
