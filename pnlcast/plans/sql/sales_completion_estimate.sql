-- Final monthly totals expected from how earlier months filled up with late orders (DuckDB).
WITH f AS (
  SELECT date_trunc('month', complete_date)::DATE AS month, gsv_excluded_vat, stoppoint, aha_revenue,
    greatest(0, date_diff('month', complete_date, (loaded_at AT TIME ZONE 'Asia/Ho_Chi_Minh')::DATE)) AS age
  FROM (SELECT * REPLACE (loaded_at::TIMESTAMPTZ AS loaded_at) FROM pnl_fact) x
  WHERE complete_date BETWEEN DATE '2023-01-01' AND DATE '2025-12-31'
),
l AS (UNPIVOT f ON gsv_excluded_vat, stoppoint, aha_revenue INTO NAME measure VALUE v),
grid AS (
  SELECT measure, month, date_diff('month', month, DATE '2025-12-01') AS so_far
  FROM (SELECT unnest(generate_series(DATE '2023-01-01', DATE '2025-12-01', INTERVAL 1 MONTH))::DATE AS month) m
  CROSS JOIN (SELECT unnest(['gsv_excluded_vat', 'stoppoint', 'aha_revenue']) AS measure) x
),
s AS (
  SELECT g.measure, g.month, g.so_far, a.age, coalesce(sum(l.v), 0) AS total
  FROM grid g JOIN range(36) a(age) ON a.age <= g.so_far
  LEFT JOIN l ON l.measure = g.measure AND l.month = g.month AND l.age <= a.age GROUP BY ALL
),
steps AS (
  SELECT a.measure, a.age, CASE WHEN sum(a.total) > 0 THEN sum(b.total) / sum(a.total) ELSE 1 END AS step
  FROM s a JOIN s b ON a.measure = b.measure AND a.month = b.month AND b.age = a.age + 1 GROUP BY ALL
)
SELECT s.measure, strftime(s.month, '%Y-%m') AS month, s.total AS arrived, coalesce(product(p.step), 1) AS growth,
  s.total * coalesce(product(p.step), 1) AS expected
FROM s LEFT JOIN steps p ON p.measure = s.measure AND p.age >= s.so_far
WHERE s.age = s.so_far GROUP BY s.measure, s.month, s.total
