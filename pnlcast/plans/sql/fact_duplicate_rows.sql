-- Identical fact rows occurring at least twice (DuckDB).
SELECT order_id, complete_date, province, service_id, partner, stop_partner, user_id,
  gsv_excluded_vat, stoppoint, aha_revenue, loaded_at, count(*) AS copies
FROM pnl_fact GROUP BY ALL HAVING count(*) >= 2
