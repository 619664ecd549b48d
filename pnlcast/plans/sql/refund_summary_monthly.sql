-- Monthly refunds and give-backs per raw province (DuckDB).
SELECT * FROM (
  SELECT strftime(complete_date, '%Y-%m') AS month, province,
    count(*) FILTER (WHERE gsv_excluded_vat < 0) AS refund_rows,
    coalesce(sum(gsv_excluded_vat) FILTER (WHERE gsv_excluded_vat < 0), 0) AS refund_gsv,
    count(*) FILTER (WHERE gsv_excluded_vat >= 0 AND aha_revenue < 0) AS giveback_rows,
    coalesce(sum(aha_revenue) FILTER (WHERE gsv_excluded_vat >= 0 AND aha_revenue < 0), 0) AS giveback_revenue
  FROM pnl_fact WHERE complete_date BETWEEN DATE '2023-01-01' AND DATE '2025-12-31'
  GROUP BY ALL
) r WHERE refund_rows > 0 OR giveback_rows > 0
