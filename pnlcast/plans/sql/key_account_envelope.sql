-- Contract envelope per (team, partner) (DuckDB).
SELECT team, partner, min(start_time) AS start_date, max(end_time) AS end_date
FROM key_account
WHERE partner NOT IN ('ghn', 'ghnlastmile', 'haravan')
GROUP BY team, partner
