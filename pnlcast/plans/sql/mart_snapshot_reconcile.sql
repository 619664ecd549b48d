-- Stored versus rebuilt daily totals, 2023-01-01..2025-09-30 (DuckDB).
WITH s AS (
  SELECT complete_date AS day, sum(gsv_excluded_vat) AS g, sum(stoppoint) AS st, sum(aha_revenue) AS r
  FROM ({stored_mart_read}) x WHERE complete_date BETWEEN DATE '2023-01-01' AND DATE '2025-09-30' GROUP BY 1
), b AS (
  SELECT complete_date AS day, sum(gsv_excluded_vat) AS g, sum(stoppoint) AS st, sum(aha_revenue) AS r
  FROM ({pnl_mart}) y WHERE complete_date BETWEEN DATE '2023-01-01' AND DATE '2025-09-30' GROUP BY 1
)
SELECT coalesce(s.day, b.day) AS day,
  coalesce(s.g, 0) AS stored_gsv, coalesce(b.g, 0) AS rebuilt_gsv,
  coalesce(s.st, 0) AS stored_stops, coalesce(b.st, 0) AS rebuilt_stops,
  coalesce(s.r, 0) AS stored_revenue, coalesce(b.r, 0) AS rebuilt_revenue,
  coalesce(b.g, 0) - coalesce(s.g, 0) AS gsv_diff
FROM s FULL OUTER JOIN b ON s.day = b.day
