-- Orders counted more than once by the mart joins (DuckDB).
WITH f AS (
  SELECT order_id, count(*) AS fact_rows, sum(gsv_excluded_vat) AS g
  FROM pnl_fact WHERE complete_date BETWEEN DATE '2023-01-01' AND DATE '2025-12-31'
  GROUP BY order_id
), e AS (
  SELECT order_id, count(*) AS enriched_rows, sum(gsv_excluded_vat) AS g
  FROM ({fact_enriched}) x GROUP BY order_id
)
SELECT f.order_id, f.fact_rows, e.enriched_rows, coalesce(e.g, 0) - coalesce(f.g, 0) AS extra_gsv
FROM f JOIN e USING (order_id)
WHERE e.enriched_rows > f.fact_rows
