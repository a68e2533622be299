WITH
--@include panel_base
, st AS (
  SELECT ticker, min(month_end) AS first_month, max(month_end) AS last_month, count(*) AS n FROM monthly GROUP BY ticker
)
SELECT i.ticker, st.first_month, st.last_month, CAST(coalesce(st.n, 0) AS BIGINT) AS months_with_close,
       CAST(coalesce((year(st.last_month) - year(st.first_month)) * 12 + month(st.last_month) - month(st.first_month) + 1 - st.n, 0) AS BIGINT) AS gap_months
FROM instruments i LEFT JOIN st USING (ticker)
