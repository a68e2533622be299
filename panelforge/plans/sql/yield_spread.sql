WITH
--@include panel_base
SELECT month_end, round(yield_spread_10y_2y, 6) + 0.0 AS yield_spread_10y_2y FROM snapshot
