-- Daily truck sales from the mart (DuckDB).
SELECT complete_date AS ds, coalesce(sum(gsv_excluded_vat), 0) AS y
FROM ({pnl_mart}) m
WHERE service_type = 'truck' AND complete_date IS NOT NULL
GROUP BY complete_date
