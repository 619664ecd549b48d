-- Every money line of the ledger by month for the company, its teams and sub-teams (DuckDB).
WITH lines AS (
  UNPIVOT (
    SELECT team, sub_team, date_trunc('month', complete_date)::DATE AS month, coalesce(COLUMNS(* EXCLUDE (complete_date, team, sub_team, partner,
      province, postpaid, invoice_type, project, service, service_id, service_type, stoppoint, created_at)), 0)
    FROM oc_revenue WHERE complete_date BETWEEN DATE '2023-01-01' AND DATE '2025-12-31'
  ) ON COLUMNS(* EXCLUDE (team, sub_team, month)) INTO NAME line VALUE v
),
g AS (
  SELECT 'company' AS level, NULL AS team, NULL AS sub_team, line, month, sum(v) AS v FROM lines GROUP BY ALL
  UNION ALL SELECT 'team', team, NULL, line, month, sum(v) FROM lines GROUP BY ALL
  UNION ALL SELECT 'sub_team', team, sub_team, line, month, sum(v) FROM lines GROUP BY ALL
),
months AS (SELECT unnest(generate_series(DATE '2023-01-01', DATE '2025-12-01', INTERVAL 1 MONTH))::DATE AS month),
f AS (
  SELECT k.level, k.team, k.sub_team, k.line, m.month, coalesce(g.v, 0) AS amount
  FROM (SELECT DISTINCT level, team, sub_team, line FROM g) k CROSS JOIN months m
  LEFT JOIN g ON g.level = k.level AND g.team IS NOT DISTINCT FROM k.team AND g.sub_team IS NOT DISTINCT FROM k.sub_team
    AND g.line = k.line AND g.month = m.month
)
SELECT level, team, sub_team, line, strftime(month, '%Y-%m') AS month, amount,
  sum(amount) OVER (PARTITION BY level, team, sub_team, line, year(month) ORDER BY month) AS year_to_date,
  lag(amount, 12) OVER (PARTITION BY level, team, sub_team, line ORDER BY month) AS previous_year
FROM f
