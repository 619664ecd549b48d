-- The ledger batch as appended with load time 2026-01-01 02:00 UTC (DuckDB).
SELECT * EXCLUDE (created_at), TIMESTAMPTZ '2026-01-01 02:00:00+00' AS created_at FROM oc_revenue
