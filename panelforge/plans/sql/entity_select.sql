SELECT ticker, CASE WHEN is_benchmark THEN 'benchmark' ELSE 'entity' END AS role FROM instruments
