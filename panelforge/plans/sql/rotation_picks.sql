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
  SELECT *, CAST(row_number() OVER (PARTITION BY run_id, month_end ORDER BY prob_up DESC, ticker) AS INTEGER) AS rank
  FROM scored
)
SELECT run_id, month_end, rank, ticker, round(prob_up, 6) + 0.0 AS prob_up, split, target,
       round(excess_next_ret, 6) + 0.0 AS excess_next_ret
FROM ranked WHERE rank <= 3
