-- Sales per customer type and partner before and after contacts count towards their top-level account (DuckDB).
WITH RECURSIVE parents AS (
  SELECT id, min(main_id) AS parent FROM contact WHERE main_id <> '' AND main_id <> id AND main_id IN (SELECT id FROM contact) GROUP BY id
),
walk AS (
  SELECT DISTINCT id, id AS place, [id] AS path FROM contact
  UNION ALL
  SELECT w.id, p.parent, list_append(w.path, p.parent) FROM walk w JOIN parents p ON p.id = w.place WHERE NOT list_contains(w.path, p.parent)
),
ends AS (SELECT id, arg_max(place, len(path)) AS place, arg_max(path, len(path)) AS path FROM walk GROUP BY id),
roots AS (
  SELECT e.id, CASE WHEN p.parent IS NULL THEN e.place ELSE list_min(e.path[list_position(e.path, p.parent):]) END AS root
  FROM ends e LEFT JOIN parents p ON p.id = e.place
),
before AS (SELECT customer_type, partner, gsv_excluded_vat FROM ({fact_enriched}) x),
after AS (
  SELECT customer_type, partner, gsv_excluded_vat FROM (
    WITH contact AS (SELECT c.id, r.root AS main_id FROM main.contact c JOIN roots r ON r.id = c.id)
    SELECT * FROM ({fact_enriched}) y
  ) z
),
both_sides AS (SELECT *, 1 AS b, 0 AS a FROM before UNION ALL SELECT *, 0, 1 FROM after)
SELECT customer_type, partner, sum(b)::BIGINT AS rows_before, sum(a)::BIGINT AS rows_after,
  coalesce(sum(gsv_excluded_vat) FILTER (b = 1), 0) AS gsv_before, coalesce(sum(gsv_excluded_vat) FILTER (a = 1), 0) AS gsv_after
FROM both_sides GROUP BY customer_type, partner
