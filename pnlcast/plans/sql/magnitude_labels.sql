-- Monthly truck sales with short labels (DuckDB).
SELECT month, y,
  CASE WHEN y >= 1e9 THEN printf('%.1fB', y / 1e9)
       WHEN y >= 1e3 THEN printf('%.1fK', y / 1e3)
       ELSE printf('%.1f', y) END AS label
FROM ({monthly_actuals}) a
