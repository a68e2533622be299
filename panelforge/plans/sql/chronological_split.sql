WITH
--@include panel_base
SELECT ticker, month_end, split, target FROM splits WHERE split IS NOT NULL
