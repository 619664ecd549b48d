-- Replacement rows of stored days that received late facts (DuckDB).
WITH s AS ({stored_mart_read}),
l AS (SELECT complete_date, max(created_at) AS last_load FROM s WHERE complete_date IS NOT NULL GROUP BY 1),
d AS (
  SELECT DISTINCT l.complete_date FROM l JOIN pnl_fact f
    ON f.complete_date = l.complete_date AND f.loaded_at > l.last_load
)
SELECT m.*, TIMESTAMPTZ '2026-01-01 02:00:00+00' AS created_at
FROM ({pnl_mart}) m WHERE m.complete_date IN (SELECT complete_date FROM d)
