WITH
--@include panel_base
, latest AS (
  SELECT run_id, ticker, month_end, prob_up FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, ticker, month_end ORDER BY scored_at DESC, score_id DESC) AS rn
    FROM model_scores WHERE prob_up IS NOT NULL
  ) WHERE rn = 1
),
scored AS (
  SELECT l.run_id, l.ticker, l.month_end, l.prob_up, s.split, c.target, c.next_etf_ret - c.next_spy_ret AS excess_next_ret
  FROM latest l JOIN splits s USING (ticker, month_end) JOIN clean c USING (ticker, month_end)
  WHERE s.split IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, month_end ORDER BY prob_up DESC, ticker) AS rank
  FROM scored
),
per_month AS (
  SELECT run_id, split, month_end,
         count(*) AS n_all, sum(target) AS hits_all, avg(excess_next_ret) AS excess_all,
         count(*) FILTER (WHERE rank <= 3) AS n_picks,
         sum(target) FILTER (WHERE rank <= 3) AS hits_picks,
         avg(excess_next_ret) FILTER (WHERE rank <= 3) AS excess_picks
  FROM ranked GROUP BY run_id, split, month_end
)
SELECT run_id, split, CAST(count(*) AS BIGINT) AS months, CAST(sum(n_picks) AS BIGINT) AS picks,
       round(sum(hits_picks) / sum(n_picks), 6) + 0.0 AS hit_rate,
       round(sum(hits_all) / sum(n_all), 6) + 0.0 AS base_rate,
       round(avg(excess_picks), 6) + 0.0 AS mean_excess_picks,
       round(avg(excess_all), 6) + 0.0 AS mean_excess_universe,
       round(avg(excess_picks) - avg(excess_all), 6) + 0.0 AS excess_spread
FROM per_month GROUP BY run_id, split
