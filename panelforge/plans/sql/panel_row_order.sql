WITH
--@include panel_base
SELECT ticker, month_end, CAST(row_number() OVER (PARTITION BY ticker ORDER BY month_end) AS INTEGER) AS row_in_ticker
FROM clean
