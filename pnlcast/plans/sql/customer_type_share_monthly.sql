-- Monthly sales by customer type and share (DuckDB).
WITH m AS (
  SELECT strftime(complete_date, '%Y-%m') AS month, customer_type, coalesce(sum(gsv_excluded_vat), 0) AS gsv
  FROM ({pnl_mart}) x GROUP BY ALL
)
SELECT month, customer_type, gsv,
  CASE WHEN sum(gsv) OVER (PARTITION BY month) <> 0 THEN gsv / sum(gsv) OVER (PARTITION BY month) END AS share
FROM m
