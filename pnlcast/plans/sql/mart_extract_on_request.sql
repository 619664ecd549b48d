-- The mart of three requests (DuckDB); the unknown grain 'Month' means day.
WITH r(request, start_day, end_day, grain) AS (VALUES
  ('weekly', DATE '2024-05-07', DATE '2026-01-01', 'week'),
  ('quarterly', DATE '2025-02-15', DATE '2025-12-01', 'quarter'),
  ('fallback', DATE '2025-12-01', DATE '2026-01-01', 'day'))
SELECT request, CAST(date_trunc(grain, complete_date) AS DATE) AS complete_date, lower(province) AS province,
  service_type, customer_type, partner, project,
  sum(gsv_excluded_vat) AS gsv_excluded_vat, sum(stoppoint) AS stoppoint, sum(aha_revenue) AS aha_revenue
FROM ({fact_enriched}) e JOIN r ON complete_date >= start_day AND complete_date < end_day
GROUP BY ALL
