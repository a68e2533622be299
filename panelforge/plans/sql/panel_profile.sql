WITH
--@include panel_base
SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(34 AS INTEGER) AS n_columns, CAST(count(DISTINCT ticker) AS BIGINT) AS n_tickers,
       min(month_end) AS first_month, max(month_end) AS last_month
FROM clean
