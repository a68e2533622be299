WITH
--@include panel_base
, around AS (
  SELECT ticker, trade_date, adj_close,
         median(adj_close) OVER w AS median_price, list(adj_close) OVER w AS prices
  FROM daily
  WINDOW w AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 10 PRECEDING AND 10 FOLLOWING)
), deviations AS (
  SELECT *, list_median(list_transform(prices, lambda p: abs(p - median_price))) AS median_deviation FROM around
)
SELECT ticker, trade_date, round(adj_close, 6) + 0.0 AS adj_close, round(median_price, 6) + 0.0 AS median_price,
       round(median_deviation, 6) + 0.0 AS median_deviation
FROM deviations WHERE abs(adj_close - median_price) > 3 * 1.4826 * median_deviation
