WITH
--@include panel_base
SELECT ticker, trade_date, round(adj_close, 6) + 0.0 AS adj_close, CAST(n_quotes AS BIGINT) AS n_quotes FROM daily
