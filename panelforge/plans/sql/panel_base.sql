-- Shared steps of the panel build, written as plain SQL over the raw tables
-- (price_quotes, instruments, macro_observations, macro_series, model_scores).
-- Query files include these CTEs and add their own final SELECT.
inst AS (
  SELECT DISTINCT ticker FROM instruments
),
q AS (
  SELECT *, upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) AS nt FROM price_quotes
),
q_class AS (
  SELECT q.*,
         CASE WHEN inst.ticker IS NULL THEN 'unknown_ticker'
              WHEN q.adj_close IS NULL OR isnan(q.adj_close) THEN 'missing_price'
              WHEN q.adj_close <= 0 THEN 'nonpositive_price' END AS reason
  FROM q LEFT JOIN inst ON q.nt = inst.ticker
),
q_valid AS (
  SELECT * FROM q_class WHERE reason IS NULL
),
daily AS (
  SELECT ticker, trade_date, adj_close, n_quotes FROM (
    SELECT nt AS ticker, trade_date, adj_close,
           row_number() OVER (PARTITION BY nt, trade_date ORDER BY quote_ts DESC, loaded_at DESC, quote_id DESC) AS rn,
           count(DISTINCT quote_id) OVER (PARTITION BY nt, trade_date) AS n_quotes
    FROM q_valid
  ) WHERE rn = 1
),
monthly AS (
  SELECT ticker, month_end, adj_close AS close, trade_date AS last_trade_date FROM (
    SELECT ticker, last_day(trade_date) AS month_end, trade_date, adj_close,
           row_number() OVER (PARTITION BY ticker, last_day(trade_date) ORDER BY trade_date DESC) AS rn
    FROM daily
  ) WHERE rn = 1
),
span AS (
  SELECT min(month_end) AS lo, max(month_end) AS hi FROM monthly
),
months AS (
  SELECT last_day(CAST(m AS DATE)) AS month_end
  FROM span, generate_series(CAST(date_trunc('month', lo) AS TIMESTAMP), CAST(date_trunc('month', hi) AS TIMESTAMP), INTERVAL 1 MONTH) AS g(m)
),
dense AS (
  SELECT i.ticker, m.month_end, mo.close
  FROM instruments i CROSS JOIN months m
  LEFT JOIN monthly mo ON mo.ticker = i.ticker AND mo.month_end = m.month_end
),
carried AS (
  SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY month_end ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p
  FROM dense
),
rets AS (
  SELECT *,
         p / NULLIF(lag(p, 1) OVER w, 0) - 1 AS ret,
         p / NULLIF(lag(p, 3) OVER w, 0) - 1 AS mom_3m,
         p / NULLIF(lag(p, 6) OVER w, 0) - 1 AS mom_6m,
         p / NULLIF(lag(p, 12) OVER w, 0) - 1 AS mom_12m,
         CASE WHEN count(close) OVER w12 = 12 THEN close / NULLIF(max(close) OVER w12, 0) - 1 END AS drawdown_12m
  FROM carried
  WINDOW w AS (PARTITION BY ticker ORDER BY month_end),
         w12 AS (PARTITION BY ticker ORDER BY month_end ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
),
feats AS (
  SELECT ticker, month_end, close, ret, ret AS mom_1m, mom_3m, mom_6m, mom_12m,
         CASE WHEN count(ret) OVER w3 = 3 THEN stddev_samp(ret) OVER w3 END AS vol_3m,
         CASE WHEN count(ret) OVER w6 = 6 THEN stddev_samp(ret) OVER w6 END AS vol_6m,
         CASE WHEN count(ret) OVER w12 = 12 THEN stddev_samp(ret) OVER w12 END AS vol_12m,
         drawdown_12m,
         lead(ret, 1) OVER (PARTITION BY ticker ORDER BY month_end) AS next_ret
  FROM rets
  WINDOW w3 AS (PARTITION BY ticker ORDER BY month_end ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
         w6 AS (PARTITION BY ticker ORDER BY month_end ROWS BETWEEN 5 PRECEDING AND CURRENT ROW),
         w12 AS (PARTITION BY ticker ORDER BY month_end ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
),
bmk AS (
  SELECT ticker FROM instruments WHERE is_benchmark
),
bench AS (
  SELECT month_end, ret AS spy_ret, next_ret AS next_spy_ret, mom_1m AS spy_mom_1m, mom_3m AS spy_mom_3m,
         mom_6m AS spy_mom_6m, mom_12m AS spy_mom_12m, vol_3m AS spy_vol_3m, vol_6m AS spy_vol_6m,
         vol_12m AS spy_vol_12m, drawdown_12m AS spy_drawdown_12m
  FROM feats WHERE ticker IN (SELECT ticker FROM bmk)
),
attach AS (
  SELECT f.ticker, f.month_end, f.ret AS etf_ret, f.next_ret AS next_etf_ret,
         f.mom_1m AS etf_mom_1m, f.mom_3m AS etf_mom_3m, f.mom_6m AS etf_mom_6m, f.mom_12m AS etf_mom_12m,
         f.vol_3m AS etf_vol_3m, f.vol_6m AS etf_vol_6m, f.vol_12m AS etf_vol_12m, f.drawdown_12m AS etf_drawdown_12m,
         b.*
  FROM feats f LEFT JOIN bench b USING (month_end)
  WHERE f.ticker NOT IN (SELECT ticker FROM bmk)
),
m_parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(obs_date, '%Y-%m-%d') AS DATE) END AS obs_date_parsed,
         CASE WHEN regexp_full_match(value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   AND NOT isinf(TRY_CAST(value AS DOUBLE))
              THEN TRY_CAST(value AS DOUBLE) END AS value_num
  FROM macro_observations
),
m_rejects AS (
  SELECT DISTINCT obs_id, series_code, obs_date, value, 'bad_date' AS reason
  FROM m_parsed WHERE obs_date_parsed IS NULL
),
series AS (
  SELECT series_code, obs_date, value, published_at FROM (
    SELECT series_code, obs_date_parsed AS obs_date, value_num AS value, published_at,
           row_number() OVER (PARTITION BY series_code, obs_date_parsed ORDER BY published_at DESC, obs_id DESC) AS rn
    FROM m_parsed WHERE obs_date_parsed IS NOT NULL
  ) WHERE rn = 1
),
aligned AS (
  SELECT obs_date,
         max(CASE WHEN series_code = 'RATE10Y' THEN value END) AS rate10y,
         max(CASE WHEN series_code = 'RATE2Y' THEN value END) AS rate2y,
         max(CASE WHEN series_code = 'POLICY' THEN value END) AS policy,
         max(CASE WHEN series_code = 'VOLIDX' THEN value END) AS volidx
  FROM series WHERE series_code IN ('RATE10Y', 'RATE2Y', 'POLICY', 'VOLIDX')
  GROUP BY obs_date
),
filled AS (
  SELECT obs_date,
         last_value(rate10y IGNORE NULLS) OVER w AS rate10y,
         last_value(rate2y IGNORE NULLS) OVER w AS rate2y,
         last_value(policy IGNORE NULLS) OVER w AS policy,
         last_value(volidx IGNORE NULLS) OVER w AS volidx
  FROM aligned
  WINDOW w AS (ORDER BY obs_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
m_last AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, last_day(obs_date) AS month_end,
           row_number() OVER (PARTITION BY last_day(obs_date) ORDER BY obs_date DESC) AS rn
    FROM filled
  ) WHERE rn = 1
),
m_months AS (
  SELECT last_day(CAST(m AS DATE)) AS month_end
  FROM (SELECT min(obs_date) AS lo, max(obs_date) AS hi FROM filled),
       generate_series(CAST(date_trunc('month', lo) AS TIMESTAMP), CAST(date_trunc('month', hi) AS TIMESTAMP), INTERVAL 1 MONTH) AS g(m)
),
snapshot AS (
  SELECT mm.month_end, l.rate10y, l.rate2y, l.policy, l.volidx, l.rate10y - l.rate2y AS yield_spread_10y_2y
  FROM m_months mm LEFT JOIN m_last l USING (month_end)
),
levels AS (
  SELECT ticker, CAST(row_number() OVER (ORDER BY ticker) - 1 AS INTEGER) AS level_index
  FROM instruments WHERE NOT is_benchmark
),
full_panel AS (
  SELECT a.ticker, a.month_end, a.etf_ret, a.spy_ret, a.next_etf_ret, a.next_spy_ret,
         a.etf_mom_1m, a.etf_mom_3m, a.etf_mom_6m, a.etf_mom_12m, a.etf_vol_3m, a.etf_vol_6m, a.etf_vol_12m, a.etf_drawdown_12m,
         a.spy_mom_1m, a.spy_mom_3m, a.spy_mom_6m, a.spy_mom_12m, a.spy_vol_3m, a.spy_vol_6m, a.spy_vol_12m, a.spy_drawdown_12m,
         CAST(CASE WHEN a.next_etf_ret > a.next_spy_ret THEN 1 ELSE 0 END AS INTEGER) AS target,
         s.rate10y, s.rate2y, s.policy, s.volidx, s.yield_spread_10y_2y,
         s.rate10y - lag(s.rate10y) OVER w AS rate10y_change_1m,
         s.rate2y - lag(s.rate2y) OVER w AS rate2y_change_1m,
         s.policy - lag(s.policy) OVER w AS policy_change_1m,
         s.volidx - lag(s.volidx) OVER w AS volidx_change_1m,
         s.yield_spread_10y_2y - lag(s.yield_spread_10y_2y) OVER w AS yield_spread_10y_2y_change_1m,
         lv.level_index
  FROM attach a LEFT JOIN snapshot s USING (month_end) LEFT JOIN levels lv USING (ticker)
  WINDOW w AS (PARTITION BY a.ticker ORDER BY a.month_end)
),
clean AS (
  SELECT * FROM full_panel
  WHERE COLUMNS(*) IS NOT NULL
),
splits AS (
  SELECT ticker, month_end, target,
         CASE WHEN month_end BETWEEN DATE '2015-01-01' AND DATE '2020-12-31' THEN 'Train'
              WHEN month_end BETWEEN DATE '2021-01-01' AND DATE '2022-12-31' THEN 'Validation'
              WHEN month_end BETWEEN DATE '2023-01-01' AND DATE '2025-12-31' THEN 'Test' END AS split
  FROM clean
)
