WITH
--@include panel_base
SELECT split, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE target = 1) AS BIGINT) AS n_positive,
       round(count(*) FILTER (WHERE target = 1) / count(*), 6) + 0.0 AS positive_share
FROM splits WHERE split IS NOT NULL GROUP BY split
