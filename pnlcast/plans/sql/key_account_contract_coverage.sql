-- Facts inside versus outside each contract partner's envelopes (DuckDB).
WITH env AS ({key_account_envelope}),
p AS (SELECT DISTINCT partner FROM env),
f AS (
  SELECT CASE WHEN stop_partner = 'NULL' THEN partner ELSE stop_partner END AS ep, complete_date, gsv_excluded_vat
  FROM pnl_fact WHERE complete_date BETWEEN DATE '2023-01-01' AND DATE '2025-12-31'
),
flag AS (
  SELECT f.*, EXISTS (SELECT 1 FROM env e WHERE e.partner = f.ep
                      AND f.complete_date BETWEEN e.start_date AND e.end_date) AS inside
  FROM f WHERE f.ep IN (SELECT partner FROM p)
)
SELECT p.partner,
  count(flag.ep) FILTER (WHERE inside) AS rows_in,
  count(flag.ep) FILTER (WHERE NOT inside) AS rows_out,
  coalesce(sum(gsv_excluded_vat) FILTER (WHERE inside), 0) AS gsv_in,
  coalesce(sum(gsv_excluded_vat) FILTER (WHERE NOT inside), 0) AS gsv_out
FROM p LEFT JOIN flag ON flag.ep = p.partner
GROUP BY p.partner
