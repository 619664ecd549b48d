-- Monthly sales per province against a year earlier (DuckDB).
WITH m AS (
  SELECT province, CAST(date_trunc('month', complete_date) AS DATE) AS mo, sum(gsv_excluded_vat) AS gsv
  FROM ({pnl_mart}) x GROUP BY ALL HAVING sum(gsv_excluded_vat) IS NOT NULL
)
SELECT c.province, strftime(c.mo, '%Y-%m') AS month, c.gsv, p.gsv AS prev_gsv,
  CASE WHEN p.gsv <> 0 THEN (c.gsv - p.gsv) / p.gsv END AS growth
FROM m c LEFT JOIN m p ON c.province IS NOT DISTINCT FROM p.province AND p.mo = c.mo - INTERVAL 12 MONTH
WHERE year(c.mo) IN (2024, 2025)
