-- The stored mart after a full refresh with load time 2026-01-01 02:00 UTC (DuckDB).
SELECT *, TIMESTAMPTZ '2026-01-01 02:00:00+00' AS created_at FROM ({pnl_mart}) m
