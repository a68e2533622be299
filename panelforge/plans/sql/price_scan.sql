WITH
--@include panel_base
SELECT d.ticker, d.trade_date, round(d.adj_close, 6) + 0.0 AS adj_close, CAST(d.n_quotes AS BIGINT) AS n_quotes
FROM daily d
WHERE d.trade_date >= DATE '2018-01-01' AND d.trade_date < DATE '2021-01-01'
  AND d.ticker IN (SELECT ticker FROM instruments WHERE is_benchmark OR sector = 'Energy')
