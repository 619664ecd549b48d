-- Customers holding at least 1% of the fact rows with a customer id, exact counts (DuckDB).
SELECT user_id, count(*) AS rows
FROM pnl_fact
WHERE user_id IS NOT NULL
GROUP BY user_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM pnl_fact WHERE user_id IS NOT NULL)
