-- Holiday names per date (DuckDB).
SELECT ds, list_sort(list(DISTINCT holiday)) AS holidays, CAST(count(DISTINCT holiday) AS INTEGER) AS n_holidays
FROM holiday_calendar WHERE country = 'VN' GROUP BY ds
