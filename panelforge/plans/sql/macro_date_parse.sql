WITH
--@include panel_base
SELECT DISTINCT obs_id, obs_date_parsed, obs_date_parsed IS NOT NULL AS is_valid FROM m_parsed
