"""Expected-result SQL (DuckDB dialect) for the search jobs with their default parameters."""

from relgate.plans.access_sql import _ARCS
from relgate.plans.groups_sql import _NEST

_MATCHES = (
    _NEST
    + """,
matches AS (
  SELECT c.id AS contact_id, c.sort_name FROM contact c
  WHERE c.contact_type = 'Individual' AND NOT c.is_deleted
    AND c.id IN (SELECT contact_id FROM members WHERE group_id = 5)
)
"""
)

CONTACT_SEARCH_SQL = "WITH RECURSIVE " + _MATCHES + "SELECT contact_id, sort_name FROM matches"

COMPONENT_SEARCH_SQL = (
    "WITH RECURSIVE "
    + _MATCHES
    + """
SELECT m.id AS membership_id, m.contact_id, m.membership_type_id, m.status_id FROM membership m
JOIN membership_status s ON s.id = m.status_id AND coalesce(s.is_current_member, false)
WHERE m.contact_id IN (SELECT contact_id FROM matches)"""
)

RELATED_CONTACT_SEARCH_SQL = (
    "WITH RECURSIVE "
    + _MATCHES
    + """,
sides AS (
  SELECT r.contact_id_a AS contact_id, r.contact_id_b AS counterpart_id
  FROM relationship r JOIN relationship_type t ON t.id = r.relationship_type_id
  UNION ALL
  SELECT r.contact_id_b, r.contact_id_a
  FROM relationship r JOIN relationship_type t ON t.id = r.relationship_type_id
  WHERE r.contact_id_a <> r.contact_id_b
)
SELECT s.counterpart_id AS contact_id, count(DISTINCT s.contact_id) AS related_matches
FROM sides s JOIN contact c ON c.id = s.counterpart_id AND NOT c.is_deleted
WHERE s.contact_id IN (SELECT contact_id FROM matches)
GROUP BY s.counterpart_id"""
)

ALPHABET_INDEX_SQL = """
WITH x AS (
  SELECT left(upper(left(regexp_replace(sort_name, '^\\s+', ''), 1)), 1) AS initial FROM contact WHERE NOT is_deleted
)
SELECT initial, count(*) AS contacts FROM x WHERE initial IS NOT NULL AND initial <> '' GROUP BY initial
"""

SEARCH_PAGE_SQL = (
    "WITH RECURSIVE "
    + _MATCHES
    + """,
r AS (
  SELECT contact_id, row_number() OVER (
    ORDER BY lower(regexp_replace(sort_name, '^\\s+|\\s+$', '', 'g')) NULLS FIRST, contact_id) AS position
  FROM matches
)
SELECT contact_id, position, (SELECT count(*) FROM matches) AS total FROM r WHERE position <= 50"""
)

SELECTION_TO_GROUP_SQL = (
    "WITH RECURSIVE "
    + _MATCHES
    + """,
a AS (
  SELECT count(*) AS n FROM matches
  WHERE contact_id NOT IN (SELECT contact_id FROM group_contact WHERE group_id = 9 AND status = 'Added')
)
SELECT (SELECT count(*) FROM matches) AS total, (SELECT n FROM a) AS added,
  (SELECT count(*) FROM matches) - (SELECT n FROM a) AS not_added"""
)

ACL_SEARCH_SQL = (
    "WITH "
    + _ARCS
    + """,
m AS (
  SELECT id AS contact_id FROM contact
  WHERE contact_type = 'Individual' AND NOT is_deleted
    AND id IN (SELECT contact_id FROM group_contact WHERE group_id = 2 AND status = 'Added')
),
per_user AS (
  SELECT i.user_id, count(*) AS n FROM inherited i JOIN m ON m.contact_id = i.contact_id GROUP BY i.user_id
)
SELECT p.user_id,
  CASE
    WHEN coalesce(list_contains(p.capabilities, 'view all contacts'), false)
      OR coalesce(list_contains(p.capabilities, 'edit all contacts'), false) THEN (SELECT count(*) FROM m)
    WHEN coalesce(list_contains(p.capabilities, 'view assigned contacts'), false)
      OR coalesce(list_contains(p.capabilities, 'edit assigned contacts'), false) THEN coalesce(u.n, 0)
    ELSE 0
  END AS matches
FROM principal p LEFT JOIN per_user u ON u.user_id = p.user_id"""
)
