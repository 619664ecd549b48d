-- Enriched in-window facts with their contract team and four labels (DuckDB).
WITH env AS (
  SELECT team, partner, min(start_time) AS start_date, max(end_time) AS end_date
  FROM key_account
  WHERE partner NOT IN ('ghn', 'ghnlastmile', 'haravan')
  GROUP BY team, partner
),
f AS (
  SELECT * FROM pnl_fact
  WHERE complete_date BETWEEN DATE '2023-01-01' AND DATE '2025-12-31'
),
j AS (
  SELECT f.*, e.team AS ka_team, c.id AS c_id, c.main_id AS c_main_id, b.name AS bd_name
  FROM f
  LEFT JOIN env e
    ON (CASE WHEN f.stop_partner = 'NULL' THEN f.partner ELSE f.stop_partner END) = e.partner
   AND f.complete_date BETWEEN e.start_date AND e.end_date
  LEFT JOIN contact c ON f.user_id = c.id
  LEFT JOIN bd_account b ON coalesce(c.main_id, c.id) = b.main_id
)
SELECT order_id, complete_date, province, user_id, ka_team AS team,
  CASE WHEN partner = 'ka_warehouse' THEN 'warehouse'
       WHEN regexp_matches(service_id, 'BULKY') THEN 'bulky'
       WHEN regexp_matches(service_id, 'VAN|TRUCK|TRICYCLE') THEN 'truck'
       ELSE 'bike' END AS service_type,
  CASE WHEN partner IN ('ghn', 'ghn_lastmile') THEN 'ghn'
       WHEN (ka_team IS NOT NULL AND stop_partner <> 'NULL') OR bd_name IS NOT NULL THEN 'ka_bd_ops'
       ELSE 'sme' END AS customer_type,
  CASE WHEN partner IN ('ghn', 'ghnlastmile') THEN 'GHN'
       WHEN bd_name IS NOT NULL THEN bd_name
       WHEN stop_partner = 'NULL' THEN
         CASE WHEN partner IN ('ka_warehouse', 'house') THEN coalesce(c_main_id, c_id) ELSE partner END
       ELSE stop_partner END AS partner,
  CASE WHEN regexp_matches(service_id, 'TRUCK|VAN|TRICYCLE') THEN 'truck'
       WHEN province NOT IN ('HAN', 'SGN') THEN 'expansion'
       ELSE 'core' END AS project,
  gsv_excluded_vat, stoppoint, aha_revenue
FROM j
