"""Expected-result SQL (DuckDB dialect) for the duplicate contact jobs."""

_CLUSTERS = """
people AS (
  SELECT id, replace(lower(regexp_replace(sort_name, '^\\s+|\\s+$', '', 'g')), 'ß', 'ss') AS name FROM contact
  WHERE contact_type = 'Individual' AND NOT is_deleted
),
keys AS (
  SELECT DISTINCT p.id AS contact_id, p.name, lower(regexp_replace(e.email, '^\\s+|\\s+$', '', 'g')) AS mail
  FROM people p JOIN email e ON e.contact_id = p.id
  WHERE e.email IS NOT NULL AND p.name IS NOT NULL
),
links AS (
  SELECT DISTINCT a.contact_id AS x, b.contact_id AS y FROM keys a
  JOIN keys b ON a.name = b.name AND a.mail = b.mail
),
walk(x, y) AS (
  SELECT x, y FROM links
  UNION
  SELECT w.x, l.y FROM walk w JOIN links l ON l.x = w.y
),
clusters AS (SELECT x AS contact_id, min(y) AS main_id, count(DISTINCT y) AS n FROM walk GROUP BY x)
"""

DUPLICATE_CONTACTS_SQL = "WITH RECURSIVE " + _CLUSTERS + "SELECT contact_id, main_id FROM clusters WHERE n > 1"

MERGE_CONTACT_GROUPS_SQL = (
    "WITH RECURSIVE "
    + _CLUSTERS
    + """,
cl AS (SELECT contact_id, main_id FROM clusters WHERE n > 1),
mains AS (SELECT DISTINCT main_id FROM cl),
own AS (SELECT gc.contact_id, gc.group_id, gc.status FROM group_contact gc JOIN mains m ON m.main_id = gc.contact_id),
theirs AS (
  SELECT c.main_id AS contact_id, gc.group_id, arg_min(gc.status, gc.contact_id) AS first_status,
    bool_or(gc.status = 'Added') AS any_added
  FROM group_contact gc JOIN cl c ON c.contact_id = gc.contact_id AND c.contact_id <> c.main_id
  GROUP BY c.main_id, gc.group_id
)
SELECT coalesce(o.contact_id, t.contact_id) AS contact_id, coalesce(o.group_id, t.group_id) AS group_id,
  CASE WHEN o.status IS NULL THEN t.first_status
       WHEN t.first_status IS NULL THEN o.status
       WHEN t.any_added OR o.status = 'Added' THEN 'Added'
       ELSE o.status END AS status
FROM own o FULL OUTER JOIN theirs t ON t.contact_id = o.contact_id AND t.group_id = o.group_id"""
)
