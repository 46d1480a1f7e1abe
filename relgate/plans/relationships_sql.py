"""Expected-result SQL (DuckDB dialect) for the relationship listing jobs, at 2026-01-15."""

from relgate.plans.access_sql import ACCESS_DECISION_SQL

RELATIONSHIP_STATUS_SQL = """
SELECT id,
  coalesce(is_active = true, false) AND NOT coalesce(end_date < DATE '2026-01-15', false) AS is_current,
  coalesce(is_active = true, false) AND coalesce(end_date < DATE '2026-01-15', false) AS is_past,
  coalesce(is_active = false, false) AS is_disabled,
  coalesce(end_date < DATE '2026-01-15', false) OR coalesce(is_active = false, false) AS is_inactive
FROM relationship
"""

_LIST = """
sides AS (
  SELECT r.contact_id_a AS contact_id, r.id AS relationship_id, r.contact_id_b AS counterpart_id,
    r.relationship_type_id,
    CASE WHEN r.contact_id_a = r.contact_id_b THEN t.label_b_a ELSE t.label_a_b END AS label,
    'a_b' AS direction
  FROM relationship r JOIN relationship_type t ON t.id = r.relationship_type_id
  UNION ALL
  SELECT r.contact_id_b, r.id, r.contact_id_a, r.relationship_type_id, t.label_b_a, 'b_a'
  FROM relationship r JOIN relationship_type t ON t.id = r.relationship_type_id
  WHERE r.contact_id_a <> r.contact_id_b
),
listing AS (
  SELECT s.* FROM sides s JOIN contact c ON c.id = s.counterpart_id AND NOT c.is_deleted
)
"""

RELATIONSHIP_LIST_SQL = "WITH " + _LIST + "SELECT * FROM listing"

RELATIONSHIP_DETAILS_SQL = (
    "WITH "
    + _LIST
    + """,
pe AS (
  SELECT contact_id, arg_min(email, id) AS email FROM email WHERE coalesce(is_primary, false)
  GROUP BY contact_id
)
SELECT l.contact_id, l.relationship_id, l.counterpart_id, l.label, c.sort_name, c.display_name,
  c.job_title, pe.email
FROM listing l JOIN contact c ON c.id = l.counterpart_id LEFT JOIN pe ON pe.contact_id = l.counterpart_id"""
)

RELATIONSHIP_COUNT_SQL = """
WITH s AS (
  SELECT r.contact_id_a AS contact_id, r.id FROM relationship r
  JOIN contact c ON c.id = r.contact_id_b AND NOT c.is_deleted
  UNION ALL
  SELECT r.contact_id_b, r.id FROM relationship r
  JOIN contact c ON c.id = r.contact_id_a AND NOT c.is_deleted
)
SELECT contact_id, count(*) AS relationship_count FROM s GROUP BY contact_id
"""

RELATIONSHIP_PAGE_SQL = (
    "WITH "
    + _LIST
    + """,
ranked AS (
  SELECT l.contact_id, l.relationship_id,
    row_number() OVER (PARTITION BY l.contact_id
      ORDER BY l.relationship_type_id, lower(c.sort_name) NULLS FIRST, l.relationship_id) AS position
  FROM listing l LEFT JOIN contact c ON c.id = l.counterpart_id
)
SELECT contact_id, relationship_id, position FROM ranked WHERE position <= 25"""
)

_ELIGIBLE = """
dt AS (
  SELECT id AS relationship_type_id, 'a_b' AS direction, label_a_b AS label,
    contact_type_a AS need_type, contact_sub_type_a AS need_sub FROM relationship_type WHERE is_active
  UNION ALL
  SELECT id, 'b_a', label_b_a, contact_type_b, contact_sub_type_b FROM relationship_type WHERE is_active
),
eligible AS (
  SELECT c.id AS contact_id, dt.relationship_type_id, dt.direction, dt.label
  FROM contact c JOIN dt ON (dt.need_type IS NULL OR dt.need_type = c.contact_type)
    AND (dt.need_sub IS NULL OR coalesce(list_contains(c.contact_sub_type, dt.need_sub), false))
)
"""

ELIGIBLE_TYPES_SQL = "WITH " + _ELIGIBLE + "SELECT * FROM eligible"

DEDUPE_TYPE_LABELS_SQL = (
    "WITH "
    + _ELIGIBLE
    + """,
n AS (SELECT *, count(*) OVER (PARTITION BY contact_id, label) AS n FROM eligible)
SELECT contact_id, relationship_type_id, direction, label FROM n WHERE n < 2 OR direction = 'a_b'"""
)

TYPES_FOR_TARGET_SQL = """
SELECT contact_type_b AS target_type, id AS relationship_type_id, label_a_b FROM relationship_type
WHERE contact_type_b IN ('Individual', 'Organization', 'Household')
"""

CURRENT_EMPLOYER_SQL = """
SELECT id AS contact_id, employer_id, organization_name FROM contact WHERE employer_id IS NOT NULL
"""

ORPHAN_REFERENCES_SQL = """
SELECT id AS relationship_id, 'contact_id_a' AS "column", contact_id_a AS missing_id FROM relationship
WHERE contact_id_a NOT IN (SELECT id FROM contact)
UNION ALL
SELECT id, 'contact_id_b', contact_id_b FROM relationship WHERE contact_id_b NOT IN (SELECT id FROM contact)
UNION ALL
SELECT id, 'relationship_type_id', relationship_type_id FROM relationship
WHERE relationship_type_id NOT IN (SELECT id FROM relationship_type)
"""

RELATIONSHIP_TAB_SQL = (
    "WITH decisions AS ("
    + ACCESS_DECISION_SQL
    + """),
own AS (
  SELECT r.contact_id_a AS user_id, r.id AS relationship_id, r.contact_id_b AS counterpart_id,
    CASE WHEN r.contact_id_a = r.contact_id_b THEN t.label_b_a ELSE t.label_a_b END AS label
  FROM relationship r JOIN relationship_type t ON t.id = r.relationship_type_id
  WHERE coalesce(r.is_active, false) AND (r.end_date IS NULL OR r.end_date >= DATE '2026-01-15')
  UNION ALL
  SELECT r.contact_id_b, r.id, r.contact_id_a, t.label_b_a
  FROM relationship r JOIN relationship_type t ON t.id = r.relationship_type_id
  WHERE coalesce(r.is_active, false) AND (r.end_date IS NULL OR r.end_date >= DATE '2026-01-15')
    AND r.contact_id_a <> r.contact_id_b
),
kept AS (
  SELECT o.*, e.allowed AS may_edit FROM own o
  JOIN principal p ON p.user_id = o.user_id
  JOIN contact c ON c.id = o.counterpart_id AND NOT c.is_deleted
  JOIN decisions v ON v.user_id = o.user_id AND v.contact_id = o.counterpart_id AND v.operation = 'View' AND v.allowed
  JOIN decisions e ON e.user_id = o.user_id AND e.contact_id = o.counterpart_id AND e.operation = 'Edit'
)
SELECT user_id, relationship_id, counterpart_id, label, may_edit,
  count(*) OVER (PARTITION BY user_id) AS total
FROM kept"""
)

RELATIONSHIP_INGEST_SQL = """
SELECT id, contact_id_a, contact_id_b, relationship_type_id, start_date, end_date, is_active, description,
  is_permission_a_b, is_permission_b_a, is_permission_a_b_v, is_permission_b_a_v, case_id
FROM relationship
WHERE contact_id_a IN (SELECT id FROM contact) AND contact_id_b IN (SELECT id FROM contact)
  AND relationship_type_id IN (SELECT id FROM relationship_type)
"""

RELATIONSHIP_PAGE_SORTED_SQL = (
    "WITH "
    + _LIST
    + """,
details AS (
  SELECT l.contact_id, l.relationship_id, l.counterpart_id, l.label AS relation, c.sort_name, r.start_date, r.end_date,
    (SELECT arg_min([city], id)[1] FROM address x WHERE x.contact_id = c.id AND x.is_primary) AS city,
    (SELECT arg_min([state_province], id)[1] FROM address x WHERE x.contact_id = c.id AND x.is_primary) AS state,
    (SELECT arg_min([email], id)[1] FROM email x WHERE x.contact_id = c.id AND x.is_primary) AS email,
    (SELECT arg_min([phone], id)[1] FROM phone x WHERE x.contact_id = c.id AND x.is_primary) AS phone
  FROM listing l JOIN relationship r ON r.id = l.relationship_id JOIN contact c ON c.id = l.counterpart_id
)
SELECT *, (position + 24) // 25 AS page FROM (
  SELECT *, count(*) OVER (PARTITION BY contact_id) AS total,
    row_number() OVER (PARTITION BY contact_id ORDER BY end_date DESC NULLS LAST, relationship_id) AS position
  FROM details
)"""
)

RELATIONSHIP_TYPE_SUGGESTIONS_SQL = """
WITH ends AS (
  SELECT r.id, r.relationship_type_id, a.contact_type AS ta, a.contact_sub_type AS sa, b.contact_type AS tb, b.contact_sub_type AS sb
  FROM relationship r JOIN contact a ON a.id = r.contact_id_a JOIN contact b ON b.id = r.contact_id_b
),
checked AS (
  SELECT e.id, t.id AS type_id, t.is_active, t.label_a_b, t.label_b_a, t.id = e.relationship_type_id AS is_own,
    coalesce(t.contact_type_a = ta, true) AND (t.contact_sub_type_a IS NULL OR coalesce(list_contains(sa, t.contact_sub_type_a), false))
      AND coalesce(t.contact_type_b = tb, true) AND (t.contact_sub_type_b IS NULL OR coalesce(list_contains(sb, t.contact_sub_type_b), false)) AS a_b,
    coalesce(t.contact_type_a = tb, true) AND (t.contact_sub_type_a IS NULL OR coalesce(list_contains(sb, t.contact_sub_type_a), false))
      AND coalesce(t.contact_type_b = ta, true) AND (t.contact_sub_type_b IS NULL OR coalesce(list_contains(sa, t.contact_sub_type_b), false)) AS b_a
  FROM ends e CROSS JOIN relationship_type t
),
broken AS (SELECT * FROM checked WHERE is_active AND id NOT IN (SELECT id FROM checked WHERE is_own AND a_b))
SELECT id AS relationship_id, type_id AS relationship_type_id, 'a_b' AS direction, label_a_b AS label FROM broken WHERE a_b
UNION ALL
SELECT id, type_id, 'b_a', label_b_a FROM broken WHERE b_a
"""
