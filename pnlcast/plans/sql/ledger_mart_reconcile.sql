-- Daily ledger sums beside fact sums (DuckDB).
WITH l AS (
  SELECT complete_date AS day, sum(gsv_excluded_vat) AS g, sum(aha_revenue) AS r, sum(stoppoint) AS s
  FROM oc_revenue WHERE complete_date BETWEEN DATE '2023-01-01' AND DATE '2025-12-31' GROUP BY 1
), f AS (
  SELECT complete_date AS day, sum(gsv_excluded_vat) AS g, sum(aha_revenue) AS r, sum(stoppoint) AS s
  FROM pnl_fact WHERE complete_date BETWEEN DATE '2023-01-01' AND DATE '2025-12-31' GROUP BY 1
)
SELECT coalesce(l.day, f.day) AS day,
  coalesce(l.g, 0) AS ledger_gsv, coalesce(f.g, 0) AS fact_gsv,
  coalesce(l.r, 0) AS ledger_revenue, coalesce(f.r, 0) AS fact_revenue,
  CAST(coalesce(l.s, 0) AS DOUBLE) AS ledger_stops, coalesce(f.s, 0) AS fact_stops,
  coalesce(l.r, 0) - coalesce(f.r, 0) AS revenue_diff
FROM l FULL OUTER JOIN f ON l.day = f.day
