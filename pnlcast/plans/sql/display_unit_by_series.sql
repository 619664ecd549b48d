-- Per slice display unit and scaled monthly sales (DuckDB).
WITH monthly AS (
  SELECT province, service_type, strftime(ds, '%Y-%m') AS month, sum(y) AS y
  FROM ({slice_series}) s GROUP BY ALL
), unit AS (
  SELECT *, CASE WHEN max(y) OVER (PARTITION BY province, service_type) >= 1e9 THEN 'B' ELSE 'K' END AS unit
  FROM monthly
)
SELECT province, service_type, month, y, unit,
  CASE WHEN unit = 'B' THEN y / 1e9 ELSE y / 1e3 END AS scaled
FROM unit
