-- Per slice fitting statistics (DuckDB).
SELECT province, service_type, count(*) AS n_obs, min(ds) AS first_ds, max(ds) AS last_ds,
  CASE WHEN max(abs(y)) = 0 THEN 1.0 ELSE max(abs(y)) END AS y_scale
FROM ({slice_series}) s GROUP BY ALL
