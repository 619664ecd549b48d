-- Changepoint candidate days per slice (DuckDB).
WITH s AS (
  SELECT province, service_type, ds,
    row_number() OVER (PARTITION BY province, service_type ORDER BY ds) - 1 AS position
  FROM ({slice_series}) x
), n AS (
  SELECT province, service_type, count(*) AS n, CAST(floor(0.8 * count(*)) AS INTEGER) AS h FROM s GROUP BY ALL
), g AS (
  SELECT province, service_type, h, greatest(0, least(25, h - 1)) AS sc FROM n
), j AS (
  SELECT province, service_type, CAST(j.j AS INTEGER) AS j,
    CAST(round_even(j.j * (h - 1) / sc, 0) AS INTEGER) AS position
  FROM g, range(1, sc + 1) j(j) WHERE sc > 0
)
SELECT j.province, j.service_type, j.j, j.position, s.ds
FROM j JOIN s ON j.province IS NOT DISTINCT FROM s.province
  AND j.service_type IS NOT DISTINCT FROM s.service_type AND j.position = s.position
