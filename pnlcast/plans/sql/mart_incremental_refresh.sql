-- Rows appended by an incremental refresh with load time 2026-01-01 02:00 UTC (DuckDB).
WITH nxt AS ({next_load_date})
SELECT complete_date, lower(province) AS province, service_type, customer_type, partner, project,
  sum(gsv_excluded_vat) AS gsv_excluded_vat, sum(stoppoint) AS stoppoint, sum(aha_revenue) AS aha_revenue,
  TIMESTAMPTZ '2026-01-01 02:00:00+00' AS created_at
FROM ({fact_enriched}) e
WHERE complete_date >= (SELECT next_date FROM nxt)
GROUP BY ALL
