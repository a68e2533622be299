WITH
--@include panel_base
, st AS (
  SELECT series_code, min(obs_date) AS first_date, max(obs_date) AS last_date,
         count(*) AS n_obs, count(*) FILTER (WHERE value IS NULL) AS n_null
  FROM series GROUP BY series_code
), rj AS (
  SELECT series_code, count(DISTINCT obs_id) AS n_rejected FROM m_rejects GROUP BY series_code
)
SELECT c.series_code, c.frequency, st.first_date, st.last_date,
       CAST(coalesce(st.n_obs, 0) AS BIGINT) AS n_obs, CAST(coalesce(st.n_null, 0) AS BIGINT) AS n_null,
       CAST(coalesce(rj.n_rejected, 0) AS BIGINT) AS n_rejected
FROM macro_series c LEFT JOIN st USING (series_code) LEFT JOIN rj USING (series_code)
