-- Row count of each stored table (DuckDB).
SELECT 'mart_snapshot' AS table_name, count(*) AS rows FROM mart_snapshot
UNION ALL SELECT 'oc_revenue', count(*) FROM oc_revenue
UNION ALL SELECT 'database_operation', count(*) FROM database_operation
