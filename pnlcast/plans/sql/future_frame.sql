-- Observed days plus 365 days after the last, per slice (DuckDB).
SELECT province, service_type, ds, false AS is_future FROM ({slice_series}) s
UNION ALL
SELECT province, service_type, CAST(d.d AS DATE) AS ds, true AS is_future
FROM (SELECT province, service_type, max(ds) AS last_ds FROM ({slice_series}) s2 GROUP BY ALL) l,
  range(l.last_ds + 1, l.last_ds + 366, INTERVAL 1 DAY) d(d)
