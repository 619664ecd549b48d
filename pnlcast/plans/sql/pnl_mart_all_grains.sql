-- The mart at five grains (DuckDB).
SELECT g.grain,
  CASE g.grain WHEN 'day' THEN m.complete_date
       WHEN 'week' THEN CAST(date_trunc('week', m.complete_date) AS DATE)
       ELSE CAST(date_trunc(g.grain, m.complete_date) AS DATE) END AS complete_date,
  province, service_type, customer_type, partner, project,
  sum(gsv_excluded_vat) AS gsv_excluded_vat, sum(stoppoint) AS stoppoint, sum(aha_revenue) AS aha_revenue
FROM ({pnl_mart}) m
CROSS JOIN (VALUES ('year'), ('quarter'), ('month'), ('week'), ('day')) g(grain)
GROUP BY ALL
