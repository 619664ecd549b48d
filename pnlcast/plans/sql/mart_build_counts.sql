-- Row counts and totals at each stage of the mart build (DuckDB).
SELECT
  (SELECT count(*) FROM pnl_fact) AS fact_rows,
  (SELECT count(*) FROM pnl_fact WHERE complete_date BETWEEN DATE '2023-01-01' AND DATE '2025-12-31') AS window_rows,
  (SELECT count(*) FROM ({fact_enriched}) e) AS enriched_rows,
  (SELECT count(*) FROM ({pnl_mart}) m) AS mart_rows,
  (SELECT sum(gsv_excluded_vat) FROM pnl_fact WHERE complete_date BETWEEN DATE '2023-01-01' AND DATE '2025-12-31') AS window_gsv,
  (SELECT sum(gsv_excluded_vat) FROM ({fact_enriched}) e2) AS enriched_gsv
