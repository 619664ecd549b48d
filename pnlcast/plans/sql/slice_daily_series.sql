-- Three measures per day and slice (DuckDB).
SELECT province, service_type, customer_type, project, complete_date AS ds,
  coalesce(sum(gsv_excluded_vat), 0) AS gsv, coalesce(sum(stoppoint), 0) AS stops,
  coalesce(sum(aha_revenue), 0) AS revenue
FROM ({pnl_mart}) m
WHERE complete_date IS NOT NULL
GROUP BY ALL
