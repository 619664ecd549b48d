-- Stored mart without the rows loaded on 2024-06-01 UTC (DuckDB).
SELECT * FROM ({stored_mart_read}) s
WHERE created_at IS NULL
   OR DATE '1970-01-01' + CAST(floor(epoch(created_at) / 86400) AS INTEGER) <> DATE '2024-06-01'
