-- Top ten partners by monthly sales, ties sharing a rank (DuckDB).
WITH m AS (
  SELECT strftime(complete_date, '%Y-%m') AS month, partner, sum(gsv_excluded_vat) AS gsv
  FROM ({pnl_mart}) x WHERE partner IS NOT NULL GROUP BY ALL HAVING sum(gsv_excluded_vat) IS NOT NULL
)
SELECT * FROM (
  SELECT month, partner, gsv, CAST(rank() OVER (PARTITION BY month ORDER BY gsv DESC) AS INTEGER) AS rank FROM m
) r WHERE rank <= 10
