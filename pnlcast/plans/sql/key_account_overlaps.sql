-- Intersecting envelopes of two teams of one partner (DuckDB).
WITH e AS (
  SELECT * FROM ({key_account_envelope}) x
  WHERE team IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date
)
SELECT a.partner, a.team AS team_a, b.team AS team_b,
  greatest(a.start_date, b.start_date) AS overlap_start,
  least(a.end_date, b.end_date) AS overlap_end,
  CAST(least(a.end_date, b.end_date) - greatest(a.start_date, b.start_date) + 1 AS INTEGER) AS overlap_days
FROM e a JOIN e b ON a.partner = b.partner AND a.team < b.team
  AND a.start_date <= b.end_date AND b.start_date <= a.end_date
