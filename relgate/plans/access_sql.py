"""Expected-result SQL (DuckDB dialect) for the access jobs, over tables registered under their names.

Each constant states what one job returns at the default as-of date 2026-01-15; the tests
compare the Spark jobs with them.
"""

# Arcs of live relationships between existing contacts, before deduplication.
_ARCS = """
live AS (
  SELECT * FROM relationship
  WHERE coalesce(is_active, false)
    AND (start_date IS NULL OR start_date <= DATE '2026-01-15')
    AND (end_date IS NULL OR end_date >= DATE '2026-01-15')
    AND contact_id_a IN (SELECT id FROM contact) AND contact_id_b IN (SELECT id FROM contact)
),
raw_arcs AS (
  SELECT contact_id_a AS src, contact_id_b AS dst, coalesce(is_permission_a_b, false) AS can_edit
  FROM live WHERE coalesce(is_permission_a_b, false) OR coalesce(is_permission_a_b_v, false)
  UNION ALL
  SELECT contact_id_b, contact_id_a, coalesce(is_permission_b_a, false)
  FROM live WHERE coalesce(is_permission_b_a, false) OR coalesce(is_permission_b_a_v, false)
),
arcs AS (SELECT src, dst, bool_or(can_edit) AS can_edit FROM raw_arcs GROUP BY src, dst),
direct AS (
  SELECT src AS user_id, dst AS contact_id FROM arcs WHERE src IN (SELECT user_id FROM principal)
),
inherited AS (
  SELECT user_id, contact_id FROM direct
  UNION
  SELECT d.user_id, a.dst FROM direct d
  JOIN contact c ON c.id = d.contact_id AND NOT c.is_deleted
  JOIN arcs a ON a.src = d.contact_id
)
"""

PERMISSION_ARCS_SQL = "WITH " + _ARCS + "SELECT src, dst, can_edit FROM arcs"

DIRECT_ACCESS_SQL = "WITH " + _ARCS + "SELECT user_id, contact_id FROM direct"

INHERITED_ACCESS_SQL = "WITH " + _ARCS + "SELECT user_id, contact_id FROM inherited"

TRANSITIVE_ACCESS_SQL = (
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
SELECT user_id, contact_id FROM reach"""
)

_ALLOW = """
edit_rel AS (
  SELECT * FROM relationship
  WHERE coalesce(is_active, false)
    AND contact_id_a IN (SELECT id FROM contact) AND contact_id_b IN (SELECT id FROM contact)
),
edit_arcs AS (
  SELECT contact_id_a AS src, contact_id_b AS dst FROM edit_rel WHERE coalesce(is_permission_a_b, false)
  UNION
  SELECT contact_id_b, contact_id_a FROM edit_rel WHERE coalesce(is_permission_b_a, false)
),
users AS (
  SELECT user_id, coalesce(list_contains(capabilities, 'access deleted contacts'), false) AS may_deleted
  FROM principal
),
hop1 AS (
  SELECT u.user_id, u.may_deleted, a.dst AS contact_id FROM users u
  JOIN edit_arcs a ON a.src = u.user_id
  JOIN contact c ON c.id = a.dst AND (NOT c.is_deleted OR u.may_deleted)
),
hop2 AS (
  SELECT h.user_id, a.dst AS contact_id FROM hop1 h
  JOIN edit_arcs a ON a.src = h.contact_id
  JOIN contact c ON c.id = a.dst AND (NOT c.is_deleted OR h.may_deleted)
)
"""

RELATIONSHIP_ALLOW_LIST_SQL = (
    "WITH " + _ALLOW + "SELECT DISTINCT user_id, contact_id FROM hop1"
)

_CAND = """
cand0 AS (
  SELECT contact_id_a AS user_id, contact_id_b AS contact_id FROM relationship
  UNION SELECT contact_id_b, contact_id_a FROM relationship
  UNION SELECT user_id, user_id FROM principal
),
cand AS (
  SELECT x.user_id, x.contact_id, c.is_deleted, o.operation, p.capabilities
  FROM cand0 x
  JOIN principal p ON p.user_id = x.user_id
  JOIN contact c ON c.id = x.contact_id
  CROSS JOIN (VALUES ('View'), ('Edit')) o(operation)
)
"""

# The ordered rules over the candidates (cand).
_DECIDED = """,
s_set AS (SELECT user_id, contact_id AS s FROM inherited UNION SELECT user_id, user_id FROM principal),
act AS (SELECT * FROM relationship WHERE coalesce(is_active, false)),
dec_arcs AS (
  SELECT contact_id_a AS s, contact_id_b AS c, 'Edit' AS op FROM act WHERE coalesce(is_permission_a_b, false)
  UNION SELECT contact_id_a, contact_id_b, 'View' FROM act
    WHERE coalesce(is_permission_a_b, false) OR coalesce(is_permission_a_b_v, false)
  UNION SELECT contact_id_b, contact_id_a, 'View' FROM act
    WHERE coalesce(is_permission_b_a, false) OR coalesce(is_permission_b_a_v, false)
),
r6 AS (
  SELECT DISTINCT s.user_id, d.c AS contact_id, d.op AS operation
  FROM s_set s JOIN dec_arcs d ON d.s = s.s
),
al AS (SELECT DISTINCT user_id, contact_id FROM hop1),
decided AS (
SELECT k.user_id, k.contact_id, k.operation,
  CASE
    WHEN k.contact_id = k.user_id AND (
      (k.operation = 'View' AND coalesce(list_contains(k.capabilities, 'view my contact'), false))
      OR (k.operation = 'Edit' AND coalesce(list_contains(k.capabilities, 'edit my contact'), false))) THEN true
    WHEN k.is_deleted AND coalesce(list_contains(k.capabilities, 'access deleted contacts'), false) THEN true
    WHEN coalesce(list_contains(k.capabilities, 'edit all contacts'), false)
      OR (k.operation = 'View' AND coalesce(list_contains(k.capabilities, 'view all contacts'), false)) THEN true
    WHEN k.operation = 'Edit' AND NOT coalesce(list_contains(k.capabilities, 'edit assigned contacts'), false) THEN false
    WHEN al.user_id IS NOT NULL THEN true
    WHEN NOT k.is_deleted AND r6.user_id IS NOT NULL THEN true
    ELSE false
  END AS allowed
FROM cand k
LEFT JOIN al ON al.user_id = k.user_id AND al.contact_id = k.contact_id
LEFT JOIN r6 ON r6.user_id = k.user_id AND r6.contact_id = k.contact_id AND r6.operation = k.operation
)
"""

ACCESS_DECISION_SQL = "WITH " + _ARCS + "," + _ALLOW + "," + _CAND + _DECIDED + "SELECT * FROM decided"

ALLOW_LIST_SQL = (
    "WITH "
    + _ALLOW
    + ","
    + _CAND
    + """,
g AS (
  SELECT *, coalesce(list_contains(capabilities, 'edit all contacts'), false)
    OR (operation = 'View' AND coalesce(list_contains(capabilities, 'view all contacts'), false)) AS is_global
  FROM cand
),
ops AS (
  SELECT p.user_id, p.capabilities, o.operation,
    coalesce(list_contains(p.capabilities, 'edit all contacts'), false)
    OR (o.operation = 'View' AND coalesce(list_contains(p.capabilities, 'view all contacts'), false)) AS is_global
  FROM principal p CROSS JOIN (VALUES ('View'), ('Edit')) o(operation)
)
SELECT user_id, operation, contact_id FROM g
WHERE is_global AND (NOT is_deleted OR coalesce(list_contains(capabilities, 'access deleted contacts'), false))
UNION
SELECT user_id, operation, user_id FROM ops WHERE NOT is_global
UNION
SELECT o.user_id, o.operation, h.contact_id FROM ops o JOIN hop1 h ON h.user_id = o.user_id
WHERE NOT o.is_global AND coalesce(list_contains(o.capabilities, 'edit assigned contacts'), false)"""
)

_CACHE = """
cache_ops AS (
  SELECT p.user_id, p.capabilities, o.operation FROM principal p
  CROSS JOIN (VALUES ('View'), ('Edit')) o(operation)
  WHERE NOT (coalesce(list_contains(p.capabilities, 'edit all contacts'), false)
    OR (o.operation = 'View' AND coalesce(list_contains(p.capabilities, 'view all contacts'), false)))
),
cache AS (
  SELECT i.user_id, i.contact_id, o.operation FROM cache_ops o JOIN inherited i ON i.user_id = o.user_id
  WHERE coalesce(list_contains(o.capabilities, 'edit assigned contacts'), false)
    OR (o.operation = 'View' AND coalesce(list_contains(o.capabilities, 'view assigned contacts'), false))
  UNION
  SELECT user_id, user_id, operation FROM cache_ops
  WHERE coalesce(list_contains(capabilities, 'edit my contact'), false)
    OR (operation = 'View' AND coalesce(list_contains(capabilities, 'view my contact'), false))
),
view_cache AS (SELECT user_id, contact_id FROM cache WHERE operation = 'View'),
is_global AS (
  SELECT user_id, coalesce(list_contains(capabilities, 'view all contacts'), false)
    OR coalesce(list_contains(capabilities, 'edit all contacts'), false) AS g
  FROM principal
)
"""

ACL_CACHE_REFRESH_SQL = "WITH " + _ARCS + "," + _CACHE + "SELECT user_id, contact_id, operation FROM cache"

ACL_CACHE_FILTER_SQL = (
    "WITH "
    + _ARCS
    + ","
    + _CACHE
    + """,
live_c AS (SELECT id FROM contact WHERE NOT is_deleted),
lc AS (SELECT * FROM view_cache WHERE contact_id IN (SELECT id FROM live_c)),
per_user AS (
  SELECT ca.user_id, count(DISTINCT r.id) AS n FROM relationship r
  JOIN lc ca ON ca.contact_id = r.contact_id_a
  JOIN lc cb ON cb.contact_id = r.contact_id_b AND cb.user_id = ca.user_id
  GROUP BY ca.user_id
),
total AS (
  SELECT count(*) AS n FROM relationship
  WHERE contact_id_a IN (SELECT id FROM live_c) AND contact_id_b IN (SELECT id FROM live_c)
)
SELECT g.user_id, CASE WHEN g.g THEN (SELECT n FROM total) ELSE coalesce(p.n, 0) END AS visible_relationships
FROM is_global g LEFT JOIN per_user p ON p.user_id = g.user_id"""
)

ACL_CACHE_SUBQUERY_FILTER_SQL = (
    "WITH "
    + _ARCS
    + ","
    + _CACHE
    + """,
per_user AS (
  SELECT v.user_id, count(*) AS n FROM view_cache v JOIN email e ON e.contact_id = v.contact_id
  GROUP BY v.user_id
)
SELECT g.user_id, CASE WHEN g.g THEN (SELECT count(*) FROM email) ELSE coalesce(p.n, 0) END AS visible_emails
FROM is_global g LEFT JOIN per_user p ON p.user_id = g.user_id"""
)

VISIBLE_MEMBERSHIP_COUNTS_SQL = (
    "WITH "
    + _ARCS
    + """,
ops AS (
  SELECT p.user_id, p.capabilities, o.operation FROM principal p
  CROSS JOIN (VALUES ('View'), ('Edit')) o(operation)
),
per_user AS (
  SELECT i.user_id, count(*) AS n FROM inherited i JOIN membership m ON m.contact_id = i.contact_id
  GROUP BY i.user_id
)
SELECT o.user_id, o.operation,
  CASE
    WHEN coalesce(list_contains(o.capabilities, 'edit all contacts'), false) THEN (SELECT count(*) FROM membership)
    WHEN o.operation = 'View' AND coalesce(list_contains(o.capabilities, 'view all contacts'), false)
      THEN (SELECT count(*) FROM membership)
    WHEN coalesce(list_contains(o.capabilities, 'edit assigned contacts'), false)
      OR (o.operation = 'View' AND coalesce(list_contains(o.capabilities, 'view assigned contacts'), false))
      THEN coalesce(p.n, 0)
    ELSE 0
  END AS visible_rows
FROM ops o LEFT JOIN per_user p ON p.user_id = o.user_id"""
)

PERMISSIONED_CONTACTS_SQL = """
SELECT DISTINCT r.contact_id_a AS contact_id, r.contact_id_b AS permissioned_id, c.sort_name
FROM relationship r JOIN contact c ON c.id = r.contact_id_b AND NOT c.is_deleted
WHERE coalesce(r.is_active, false) AND coalesce(r.is_permission_a_b, false)
  AND (r.end_date IS NULL OR r.end_date >= DATE '2026-01-15')
"""

# The strict variant: dates on every hop, Edit only along edit arcs, nothing beyond the access set.
STRICT_ACCESS_DECISION_SQL = (
    "WITH "
    + _ARCS
    + """,
edit_direct AS (
  SELECT src AS user_id, dst AS contact_id FROM arcs WHERE can_edit AND src IN (SELECT user_id FROM principal)
),
edit_inherited AS (
  SELECT user_id, contact_id FROM edit_direct
  UNION
  SELECT d.user_id, a.dst FROM edit_direct d
  JOIN contact c ON c.id = d.contact_id AND NOT c.is_deleted
  JOIN arcs a ON a.src = d.contact_id AND a.can_edit
),
edit_rel AS (
  SELECT * FROM live
),
edit_arcs AS (
  SELECT contact_id_a AS src, contact_id_b AS dst FROM edit_rel WHERE coalesce(is_permission_a_b, false)
  UNION
  SELECT contact_id_b, contact_id_a FROM edit_rel WHERE coalesce(is_permission_b_a, false)
),
users AS (
  SELECT user_id, coalesce(list_contains(capabilities, 'access deleted contacts'), false) AS may_deleted
  FROM principal
),
hop1 AS (
  SELECT u.user_id, a.dst AS contact_id FROM users u
  JOIN edit_arcs a ON a.src = u.user_id
  JOIN contact c ON c.id = a.dst AND (NOT c.is_deleted OR u.may_deleted)
),
"""
    + _CAND.strip().rstrip(",")
    + """,
al AS (SELECT DISTINCT user_id, contact_id FROM hop1)
SELECT k.user_id, k.contact_id, k.operation,
  CASE
    WHEN k.contact_id = k.user_id AND (
      (k.operation = 'View' AND coalesce(list_contains(k.capabilities, 'view my contact'), false))
      OR (k.operation = 'Edit' AND coalesce(list_contains(k.capabilities, 'edit my contact'), false))) THEN true
    WHEN k.is_deleted AND coalesce(list_contains(k.capabilities, 'access deleted contacts'), false) THEN true
    WHEN coalesce(list_contains(k.capabilities, 'edit all contacts'), false)
      OR (k.operation = 'View' AND coalesce(list_contains(k.capabilities, 'view all contacts'), false)) THEN true
    WHEN k.operation = 'Edit' AND NOT coalesce(list_contains(k.capabilities, 'edit assigned contacts'), false) THEN false
    WHEN al.user_id IS NOT NULL THEN true
    WHEN NOT k.is_deleted AND k.operation = 'View'
      AND EXISTS (SELECT 1 FROM inherited i WHERE i.user_id = k.user_id AND i.contact_id = k.contact_id) THEN true
    WHEN NOT k.is_deleted AND k.operation = 'Edit'
      AND EXISTS (SELECT 1 FROM edit_inherited i WHERE i.user_id = k.user_id AND i.contact_id = k.contact_id) THEN true
    ELSE false
  END AS allowed
FROM cand k
LEFT JOIN al ON al.user_id = k.user_id AND al.contact_id = k.contact_id"""
)

ACCESS_PATHS_SQL = (
    "WITH RECURSIVE "
    + _ARCS
    + """,
steps AS (
  SELECT src, dst, min(id) AS relationship_id FROM (
    SELECT contact_id_a AS src, contact_id_b AS dst, id FROM live
    WHERE coalesce(is_permission_a_b, false) OR coalesce(is_permission_a_b_v, false)
    UNION ALL
    SELECT contact_id_b, contact_id_a, id FROM live
    WHERE coalesce(is_permission_b_a, false) OR coalesce(is_permission_b_a_v, false)
  ) GROUP BY ALL
),
-- Pairs reached in an earlier round keep their distance.
dist(user_id, contact_id, hops) USING KEY (user_id, contact_id) AS (
  SELECT user_id, contact_id, 1 FROM direct
  UNION
  SELECT d.user_id, a.dst, min(d.hops) + 1 FROM dist d
  JOIN contact c ON c.id = d.contact_id AND NOT c.is_deleted
  JOIN arcs a ON a.src = d.contact_id
  LEFT JOIN recurring.dist r ON r.user_id = d.user_id AND r.contact_id = a.dst
  WHERE r.user_id IS NULL
  GROUP BY ALL
)
SELECT d.user_id, d.contact_id, d.hops, min(s.src) AS via_contact_id, arg_min(s.relationship_id, s.src) AS relationship_id
FROM dist d JOIN steps s ON s.dst = d.contact_id
LEFT JOIN dist p ON p.user_id = d.user_id AND p.contact_id = s.src AND p.hops = d.hops - 1
LEFT JOIN contact c ON c.id = s.src AND NOT c.is_deleted
WHERE CASE WHEN d.hops = 1 THEN s.src = d.user_id ELSE p.user_id IS NOT NULL AND c.id IS NOT NULL END
GROUP BY ALL"""
)

ACCESS_CALENDAR_SQL = """
WITH valid AS (
  SELECT *, greatest(coalesce(start_date - DATE '2026-01-15', 0), 0) AS lo, least(coalesce(end_date - DATE '2026-01-15', 90), 90) AS hi
  FROM relationship
  WHERE is_active AND contact_id_a IN (SELECT id FROM contact) AND contact_id_b IN (SELECT id FROM contact)
),
arcs AS (
  SELECT DISTINCT contact_id_a AS src, contact_id_b AS dst, lo, hi FROM valid
  WHERE lo <= hi AND (coalesce(is_permission_a_b, false) OR coalesce(is_permission_a_b_v, false))
  UNION
  SELECT DISTINCT contact_id_b, contact_id_a, lo, hi FROM valid
  WHERE lo <= hi AND (coalesce(is_permission_b_a, false) OR coalesce(is_permission_b_a_v, false))
),
direct AS (SELECT src AS user_id, dst AS contact_id, lo, hi FROM arcs WHERE src IN (SELECT user_id FROM principal)),
ways AS (
  SELECT * FROM direct
  UNION
  SELECT d.user_id, a.dst, greatest(d.lo, a.lo), least(d.hi, a.hi) FROM direct d
  JOIN contact c ON c.id = d.contact_id AND NOT c.is_deleted
  JOIN arcs a ON a.src = d.contact_id AND greatest(d.lo, a.lo) <= least(d.hi, a.hi)
),
-- Day by day for every pair without a way that holds throughout.
days AS (
  SELECT DISTINCT user_id, contact_id, unnest(range(lo, hi + 1)) AS day FROM ways
  WHERE (user_id, contact_id) NOT IN (SELECT (user_id, contact_id) FROM ways WHERE lo = 0 AND hi = 90)
)
SELECT user_id, contact_id, DATE '2026-01-15' + day::INT AS change_date, 'gained' AS change FROM days d
WHERE day > 0 AND NOT EXISTS (SELECT 1 FROM days p WHERE p.user_id = d.user_id AND p.contact_id = d.contact_id AND p.day = d.day - 1)
UNION ALL
SELECT user_id, contact_id, DATE '2026-01-15' + day::INT + 1, 'lost' FROM days d
WHERE day < 90 AND NOT EXISTS (SELECT 1 FROM days p WHERE p.user_id = d.user_id AND p.contact_id = d.contact_id AND p.day = d.day + 1)
"""

USER_CONTACT_EXPORT_SQL = (
    "WITH "
    + _ARCS
    + ","
    + _CACHE
    + """
SELECT v.user_id, v.contact_id, e.contact_id IS NOT NULL AS may_edit, c.display_name,
  (SELECT arg_min([email], id)[1] FROM email x WHERE x.contact_id = c.id AND x.is_primary) AS email,
  (SELECT arg_min([phone], id)[1] FROM phone x WHERE x.contact_id = c.id AND x.is_primary) AS phone,
  (SELECT arg_min([city], id)[1] FROM address x WHERE x.contact_id = c.id AND x.is_primary) AS city
FROM view_cache v JOIN contact c ON c.id = v.contact_id AND NOT c.is_deleted
JOIN is_global g ON g.user_id = v.user_id AND NOT g.g
LEFT JOIN cache e ON e.user_id = v.user_id AND e.contact_id = v.contact_id AND e.operation = 'Edit'"""
)

RELATIONSHIP_IMPACT_SQL = """
WITH gives AS (
  SELECT id, contact_id_a AS src, contact_id_b AS dst FROM relationship
  WHERE is_active AND (coalesce(is_permission_a_b, false) OR coalesce(is_permission_a_b_v, false))
    AND coalesce(start_date, DATE '2026-01-15') <= DATE '2026-01-15' AND coalesce(end_date, DATE '2026-01-15') >= DATE '2026-01-15'
    AND contact_id_a IN (SELECT id FROM contact) AND contact_id_b IN (SELECT id FROM contact)
  UNION
  SELECT id, contact_id_b, contact_id_a FROM relationship
  WHERE is_active AND (coalesce(is_permission_b_a, false) OR coalesce(is_permission_b_a_v, false))
    AND coalesce(start_date, DATE '2026-01-15') <= DATE '2026-01-15' AND coalesce(end_date, DATE '2026-01-15') >= DATE '2026-01-15'
    AND contact_id_a IN (SELECT id FROM contact) AND contact_id_b IN (SELECT id FROM contact)
),
-- Every way as the one or two relationships it uses.
ways AS (
  SELECT src AS user_id, dst AS contact_id, id AS one, id AS other FROM gives WHERE src IN (SELECT user_id FROM principal)
  UNION ALL
  SELECT g.src, h.dst, g.id, h.id FROM gives g JOIN contact c ON c.id = g.dst AND NOT c.is_deleted JOIN gives h ON h.src = g.dst
  WHERE g.src IN (SELECT user_id FROM principal)
),
uses AS (
  SELECT user_id, contact_id, r, count(*) AS n FROM (
    SELECT user_id, contact_id, one AS r FROM ways UNION ALL SELECT user_id, contact_id, other FROM ways WHERE other <> one
  ) GROUP BY ALL
),
lost AS (
  SELECT u.* FROM uses u JOIN (SELECT user_id, contact_id, count(*) AS n FROM ways GROUP BY ALL) w
    ON w.user_id = u.user_id AND w.contact_id = u.contact_id AND w.n = u.n
)
SELECT g.id AS relationship_id, count(l.r) AS lost_grants, count(DISTINCT l.user_id) AS lost_users
FROM (SELECT DISTINCT id FROM gives) g LEFT JOIN lost l ON l.r = g.id GROUP BY ALL
"""

# Every user meets every live contact, and both rules are asked.
ACCESS_RULE_CONFLICTS_SQL = (
    "WITH "
    + _ARCS
    + ","
    + _ALLOW
    + ","
    + _CACHE
    + """,
cand AS (
  SELECT o.user_id, c.id AS contact_id, c.is_deleted, o.operation, o.capabilities
  FROM cache_ops o CROSS JOIN contact c WHERE NOT c.is_deleted
)
"""
    + _DECIDED
    + """
SELECT d.user_id, d.contact_id, d.operation, CASE WHEN d.allowed THEN 'record' ELSE 'search' END AS granted_by
FROM decided d LEFT JOIN cache USING (user_id, contact_id, operation)
WHERE d.allowed <> (cache.user_id IS NOT NULL)"""
)
