-- Day after the latest stored day (DuckDB).
SELECT coalesce(max(complete_date) + 1, DATE '2023-01-01') AS next_date FROM ({stored_mart_read}) s
