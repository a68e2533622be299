WITH
--@include panel_base
SELECT ticker, month_end, round(close, 6) + 0.0 AS close FROM dense
