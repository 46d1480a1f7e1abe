"""Expected-result SQL (DuckDB dialect) for the exact reach statistics."""

from relgate.plans.access_sql import _ARCS

USER_REACH_COUNTS_SQL = (
    "WITH RECURSIVE "
    + _ARCS
    + """,
reach(user_id, contact_id) AS (
  SELECT user_id, contact_id FROM direct
  UNION
  SELECT r.user_id, a.dst FROM reach r
  JOIN contact c ON c.id = r.contact_id AND NOT c.is_deleted
  JOIN arcs a ON a.src = r.contact_id
)
SELECT p.user_id,
  (SELECT count(*) FROM direct d WHERE d.user_id = p.user_id) AS direct,
  (SELECT count(*) FROM inherited i WHERE i.user_id = p.user_id) AS inherited,
  (SELECT count(*) FROM reach r WHERE r.user_id = p.user_id) AS transitive
FROM principal p"""
)

MOST_EXPOSED_CONTACTS_SQL = (
    "WITH "
    + _ARCS
    + """,
u AS (SELECT contact_id, count(DISTINCT user_id) AS users FROM inherited GROUP BY contact_id)
SELECT contact_id, users, row_number() OVER (ORDER BY users DESC, contact_id) AS rank
FROM u ORDER BY users DESC, contact_id LIMIT 100"""
)
