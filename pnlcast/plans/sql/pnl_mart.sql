-- Daily P&L mart over 2023-01-01..2025-12-31 (DuckDB), built on the enriched facts.
SELECT complete_date, lower(province) AS province, service_type, customer_type, partner, project,
       sum(gsv_excluded_vat) AS gsv_excluded_vat, sum(stoppoint) AS stoppoint, sum(aha_revenue) AS aha_revenue
FROM ({fact_enriched}) e
GROUP BY ALL
