-- Latest completed run per action (DuckDB).
WITH d AS (
  SELECT lower(trim(action)) AS action, id, date_perform FROM database_operation
  WHERE date_perform IS NOT NULL AND action_status IN ('success', 'unsuccess')
)
SELECT action, count(*) AS runs, max(date_perform) AS last_date,
  max(id) FILTER (WHERE date_perform = (SELECT max(date_perform) FROM d d2 WHERE d2.action = d.action)) AS last_id
FROM d GROUP BY action
