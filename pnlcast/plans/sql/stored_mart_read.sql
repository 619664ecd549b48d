-- The legacy stored mart with parsed days; unreadable day text left out (DuckDB).
WITH s AS (SELECT *, trim(complete_date) AS t FROM mart_snapshot),
p AS (
  SELECT *, CASE
    WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(t, '%Y-%m-%d') AS DATE)
    WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      THEN CAST(try_strptime(t, '%Y-%m-%d %H:%M:%S') AS DATE)
    WHEN regexp_full_match(t, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN CAST(try_strptime(t, '%Y/%m/%d') AS DATE)
  END AS d FROM s
)
SELECT d AS complete_date, province, service_type, customer_type, partner, project,
  gsv_excluded_vat, stoppoint, aha_revenue, created_at
FROM p WHERE complete_date IS NULL OR d IS NOT NULL
