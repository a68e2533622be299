WITH
--@include panel_base
SELECT ticker, level_index, CASE WHEN level_index > 0 THEN 'ETF_' || ticker END AS feature FROM levels
