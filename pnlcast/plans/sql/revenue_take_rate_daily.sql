-- Daily revenue over sales per service type (DuckDB).
SELECT complete_date, service_type, sum(gsv_excluded_vat) AS gsv, sum(aha_revenue) AS revenue,
  CASE WHEN sum(gsv_excluded_vat) <> 0 THEN sum(aha_revenue) / sum(gsv_excluded_vat) END AS take_rate
FROM ({pnl_mart}) m GROUP BY ALL
