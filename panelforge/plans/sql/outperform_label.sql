WITH
--@include panel_base
SELECT ticker, month_end, target FROM full_panel
