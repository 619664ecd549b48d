-- Twenty customers with the largest sales (DuckDB).
WITH f AS (
  SELECT * FROM pnl_fact
  WHERE complete_date BETWEEN DATE '2023-01-01' AND DATE '2025-12-31' AND user_id IS NOT NULL
), u AS (
  SELECT user_id, count(*) AS rows, coalesce(sum(gsv_excluded_vat), 0) AS gsv FROM f GROUP BY user_id
), t AS (SELECT coalesce(sum(gsv_excluded_vat), 0) AS total FROM f)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY gsv DESC, user_id ASC) AS INTEGER) AS rank, user_id, rows, gsv,
    CASE WHEN t.total <> 0 THEN gsv / t.total END AS share
  FROM u, t
) r WHERE rank <= 20
