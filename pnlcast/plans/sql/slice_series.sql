-- Daily sales per (province, service type) slice (DuckDB).
SELECT province, service_type, complete_date AS ds, coalesce(sum(gsv_excluded_vat), 0) AS y
FROM ({pnl_mart}) m
WHERE complete_date IS NOT NULL
GROUP BY province, service_type, complete_date
