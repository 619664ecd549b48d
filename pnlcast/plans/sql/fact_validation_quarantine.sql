-- Fact rows failing a check, with their sorted reason codes (DuckDB).
WITH known AS (SELECT DISTINCT id FROM contact),
f AS (
  SELECT p.*, k.id AS known_id FROM pnl_fact p LEFT JOIN known k ON p.user_id = k.id
),
r AS (
  SELECT order_id, complete_date, user_id, loaded_at,
    list_sort(list_filter([
      CASE WHEN complete_date IS NULL THEN 'NO_DATE' END,
      CASE WHEN complete_date < DATE '2023-01-01' OR complete_date > DATE '2025-12-31' THEN 'OUT_OF_RANGE' END,
      CASE WHEN user_id IS NULL THEN 'NO_USER' END,
      CASE WHEN user_id IS NOT NULL AND known_id IS NULL THEN 'UNKNOWN_USER' END,
      CASE WHEN gsv_excluded_vat IS NULL OR stoppoint IS NULL OR aha_revenue IS NULL THEN 'NULL_MEASURE' END
    ], lambda x: x IS NOT NULL)) AS reasons
  FROM f
)
SELECT * FROM r WHERE len(reasons) > 0
