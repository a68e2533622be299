WITH
--@include panel_base
SELECT month_end, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE target = 1) AS BIGINT) AS n_positive,
       CAST(count(DISTINCT ticker) AS BIGINT) AS n_tickers
FROM clean GROUP BY month_end
