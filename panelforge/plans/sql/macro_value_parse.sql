WITH
--@include panel_base
SELECT DISTINCT obs_id, round(value_num, 6) + 0.0 AS value_num FROM m_parsed
