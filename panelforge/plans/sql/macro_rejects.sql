WITH
--@include panel_base
SELECT obs_id, series_code, obs_date, value, reason FROM m_rejects
