"""Reference SQL (DuckDB) for the catalogue queries."""

from thematic.sources.vendor_sql import CATALOG_CTES

CATALOG_CSV_SCAN = "SELECT name, id FROM concept_catalog"

CONCEPT_LOOKUP = "WITH " + CATALOG_CTES + """,
winners AS (SELECT name, arg_max(id, pos) AS id FROM catalog WHERE name IS NOT NULL GROUP BY name)
SELECT q.name, w.id, w.id IS NOT NULL AS found
FROM (SELECT DISTINCT name FROM concept_catalog WHERE name IS NOT NULL) q LEFT JOIN winners w ON w.name = q.name"""

CATALOG_RECONCILE = "WITH " + CATALOG_CTES + """,
api AS (SELECT id, list_sort(list(DISTINCT name)) AS names FROM catalog WHERE id IS NOT NULL GROUP BY id),
both_sides AS (
  SELECT coalesce(f.id, a.id) AS id, f.name AS name_flat, a.names, f.id IS NOT NULL AS in_flat
  FROM concept_catalog f FULL JOIN api a ON a.id = f.id
)
SELECT id, name_flat, array_to_string(names, ',') AS names_api,
  CASE WHEN names IS NULL THEN 'missing_in_api'
       WHEN NOT in_flat THEN 'missing_in_flat'
       WHEN names <> [name_flat] THEN 'name_differs' END AS issue
FROM both_sides
WHERE names IS NULL OR NOT in_flat OR names <> [name_flat]"""
