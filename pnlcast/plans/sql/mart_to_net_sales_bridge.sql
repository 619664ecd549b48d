-- From the mart's monthly sales to true sales (DuckDB).
WITH v AS (
  SELECT *, count(*) AS copies FROM pnl_fact
  WHERE complete_date BETWEEN DATE '2023-01-01' AND DATE '2025-12-31' GROUP BY ALL
),
w AS (
  SELECT strftime(complete_date, '%Y-%m') AS month, coalesce(gsv_excluded_vat, 0) AS g, copies,
    row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, complete_date DESC, gsv_excluded_vat DESC NULLS LAST) AS place
  FROM v
),
m AS (SELECT strftime(complete_date, '%Y-%m') AS month, coalesce(sum(gsv_excluded_vat), 0) AS mart_gsv FROM ({pnl_mart}) x GROUP BY ALL)
SELECT month, mart_gsv, mart_gsv - sum(g * copies) AS fanout_gsv, sum(g * (copies - 1)) AS repeats_gsv,
  coalesce(sum(g) FILTER (place > 1), 0) AS restated_gsv, coalesce(sum(g) FILTER (place = 1), 0) AS net_gsv
FROM w JOIN m USING (month) GROUP BY month, mart_gsv
