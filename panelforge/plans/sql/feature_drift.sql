WITH
--@include panel_base
, dense_rows AS (
  SELECT s.split, c.* EXCLUDE (ticker, month_end, next_etf_ret, next_spy_ret, target, level_index)
  FROM clean c JOIN splits s USING (ticker, month_end)
), long_rows AS (
  SELECT split, feature, round(value, 9) AS value
  FROM dense_rows UNPIVOT (value FOR feature IN (* EXCLUDE (split)))
), shares AS (
  SELECT feature, dataset,
         count(*) FILTER (WHERE split = 'Train') OVER upto / nullif(count(*) FILTER (WHERE split = 'Train') OVER whole, 0) AS train_share,
         count(*) FILTER (WHERE split = dataset) OVER upto / nullif(count(*) FILTER (WHERE split = dataset) OVER whole, 0) AS own_share
  FROM long_rows CROSS JOIN (VALUES ('Validation'), ('Test')) AS d(dataset)
  WINDOW upto AS (PARTITION BY feature, dataset ORDER BY value), whole AS (PARTITION BY feature, dataset)
)
SELECT feature, dataset, round(max(abs(train_share - own_share)), 6) + 0.0 AS ks_distance
FROM shares GROUP BY feature, dataset
