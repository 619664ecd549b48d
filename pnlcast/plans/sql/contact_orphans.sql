-- Contacts whose parent id is no contact (DuckDB).
SELECT DISTINCT id, main_id FROM contact c
WHERE main_id IS NOT NULL AND main_id <> '' AND main_id <> id
  AND NOT EXISTS (SELECT 1 FROM contact k WHERE k.id = c.main_id)
