-- Each month's change in sales by what its customers did (DuckDB).
WITH a AS (
  SELECT user_id, CAST(date_trunc('month', complete_date) AS DATE) AS m, coalesce(sum(gsv_excluded_vat), 0) AS g
  FROM pnl_fact WHERE complete_date BETWEEN DATE '2023-01-01' AND DATE '2025-12-31' AND user_id IS NOT NULL GROUP BY ALL
),
f AS (SELECT user_id, min(m) AS first_m FROM a GROUP BY ALL),
months AS (SELECT CAST(unnest(generate_series(DATE '2023-02-01', DATE '2025-12-01', INTERVAL 1 MONTH)) AS DATE) AS m),
pairs AS (
  SELECT months.m, c.g AS now, p.g AS before, first_m
  FROM months CROSS JOIN f
  LEFT JOIN a c ON c.user_id = f.user_id AND c.m = months.m
  LEFT JOIN a p ON p.user_id = f.user_id AND p.m = months.m - INTERVAL 1 MONTH
)
SELECT strftime(months.m, '%Y-%m') AS month, coalesce(sum(before), 0) AS prev_gsv,
  coalesce(sum(now) FILTER (first_m = pairs.m), 0) AS new_gsv,
  coalesce(sum(now) FILTER (first_m < pairs.m AND before IS NULL), 0) AS returned_gsv,
  coalesce(sum(now - before) FILTER (now > before), 0) AS grown_gsv,
  coalesce(sum(now - before) FILTER (now < before), 0) AS shrunk_gsv,
  coalesce(-sum(before) FILTER (now IS NULL), 0) AS lost_gsv, coalesce(sum(now), 0) AS gsv,
  count(*) FILTER (first_m = pairs.m) AS new_customers, count(before) FILTER (now IS NULL) AS lost_customers
FROM months LEFT JOIN pairs ON pairs.m = months.m GROUP BY months.m
