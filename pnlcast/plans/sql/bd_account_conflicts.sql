-- Business accounts listed more than once (DuckDB).
SELECT main_id, count(*) AS rows, count(DISTINCT name) AS raw_names,
  count(DISTINCT lower(regexp_replace(trim(nfc_normalize(name)), '\s+', ' ', 'g'))) AS clean_names
FROM bd_account GROUP BY main_id HAVING count(*) >= 2
