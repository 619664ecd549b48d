-- Monthly truck sales from 2022-01-01 (DuckDB).
SELECT strftime(ds, '%Y-%m') AS month, sum(y) AS y
FROM ({daily_series}) s
WHERE ds >= DATE '2022-01-01'
GROUP BY 1
