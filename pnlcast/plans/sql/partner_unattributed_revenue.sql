-- Monthly sales with no partner label, by customer type (DuckDB).
SELECT strftime(complete_date, '%Y-%m') AS month, customer_type, count(*) AS rows,
  sum(gsv_excluded_vat) AS gsv, sum(aha_revenue) AS revenue
FROM ({fact_enriched}) e
WHERE partner IS NULL OR partner = ''
GROUP BY ALL
