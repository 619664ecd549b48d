-- Volume, price and mix effects per province against a year earlier (DuckDB).
WITH s AS (
  SELECT province, CAST(date_trunc('month', complete_date) AS DATE) AS m, service_type,
    coalesce(sum(gsv_excluded_vat), 0) AS v, coalesce(sum(stoppoint), 0) AS q
  FROM ({pnl_mart}) x GROUP BY ALL
),
t AS (SELECT province, m, sum(v) AS v, sum(q) AS q FROM s GROUP BY ALL),
p AS (
  SELECT c.province, c.m, sum(c.v - c.q * b.v / b.q) AS price
  FROM s c JOIN s b ON b.province IS NOT DISTINCT FROM c.province AND b.service_type = c.service_type AND b.m = c.m - INTERVAL 12 MONTH
  WHERE b.q > 0 AND c.q > 0 GROUP BY ALL
),
e AS (
  SELECT c.province, c.m, b.v AS v0, c.v AS v1, b.q AS q0, (c.q - b.q) * b.v / nullif(b.q, 0) AS volume, coalesce(p.price, 0) AS price
  FROM t c JOIN t b ON b.province IS NOT DISTINCT FROM c.province AND b.m = c.m - INTERVAL 12 MONTH
  LEFT JOIN p ON p.province IS NOT DISTINCT FROM c.province AND p.m = c.m
)
SELECT province, strftime(m, '%Y-%m') AS month, v0 AS prev_gsv, v1 AS gsv,
  CASE WHEN q0 <> 0 THEN CASE WHEN abs(volume) < 1 THEN 0 ELSE volume END END AS volume_effect,
  CASE WHEN q0 <> 0 THEN CASE WHEN abs(price) < 1 THEN 0 ELSE price END END AS price_effect,
  CASE WHEN q0 <> 0 THEN CASE WHEN abs(v1 - v0 - volume - price) < 1 THEN 0 ELSE v1 - v0 - volume - price END END AS mix_effect
FROM e WHERE year(m) IN (2024, 2025)
