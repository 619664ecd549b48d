-- Arrival lag per business day (DuckDB); loaded_at's day in UTC+7.
WITH f AS (
  SELECT complete_date, gsv_excluded_vat,
    (DATE '1970-01-01' + CAST(floor((epoch(loaded_at) + 25200) / 86400) AS INTEGER)) - complete_date AS lag
  FROM pnl_fact WHERE complete_date BETWEEN DATE '2023-01-01' AND DATE '2025-12-31'
)
SELECT complete_date, count(*) AS rows,
  count(*) FILTER (WHERE lag <= 1) AS on_time,
  count(*) FILTER (WHERE lag BETWEEN 2 AND 7) AS late_2_7,
  count(*) FILTER (WHERE lag BETWEEN 8 AND 30) AS late_8_30,
  count(*) FILTER (WHERE lag > 30) AS late_31_plus,
  sum(gsv_excluded_vat) FILTER (WHERE lag >= 2) AS late_gsv
FROM f GROUP BY complete_date
