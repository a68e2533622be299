WITH
--@include panel_base
SELECT DISTINCT quote_id, ticker, trade_date, reason FROM q_class WHERE reason IS NOT NULL
