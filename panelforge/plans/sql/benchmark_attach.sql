WITH
--@include panel_base
SELECT ticker, month_end, round(etf_ret, 6) + 0.0 AS etf_ret, round(next_etf_ret, 6) + 0.0 AS next_etf_ret,
       round(spy_ret, 6) + 0.0 AS spy_ret, round(next_spy_ret, 6) + 0.0 AS next_spy_ret
FROM attach
