-- Stored groups loaded more than once (DuckDB).
SELECT complete_date, province, service_type, customer_type, partner, project,
  sum(gsv_excluded_vat) AS gsv_excluded_vat, sum(stoppoint) AS stoppoint, sum(aha_revenue) AS aha_revenue,
  count(*) AS loads, count(DISTINCT created_at) AS batches, min(created_at) AS first_load, max(created_at) AS last_load
FROM ({stored_mart_read}) s GROUP BY ALL HAVING count(*) >= 2
