-- Fact rows per business day of arrival in UTC+7 (DuckDB).
WITH f AS (
  SELECT *, DATE '1970-01-01' + CAST(floor((epoch(loaded_at) + 25200) / 86400) AS INTEGER) AS business_day
  FROM pnl_fact
)
SELECT business_day, count(*) AS rows,
  count(*) FILTER (WHERE complete_date < business_day - 1) AS late_rows,
  sum(gsv_excluded_vat) AS gsv
FROM f GROUP BY business_day
