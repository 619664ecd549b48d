-- Monthly sales and revenue credited to contract teams (DuckDB).
SELECT strftime(complete_date, '%Y-%m') AS month, team, count(*) AS rows,
  sum(gsv_excluded_vat) AS gsv, sum(aha_revenue) AS revenue
FROM ({fact_enriched}) e WHERE team IS NOT NULL GROUP BY ALL
