"""Expected-result SQL (DuckDB dialect) for the group jobs."""

_NEST = """
child AS (
  SELECT DISTINCT g.id AS child, p.parent FROM contact_group g, unnest(g.parents) AS p(parent)
  WHERE p.parent IN (SELECT id FROM contact_group)
),
nest(group_id, member_group_id) AS (
  SELECT id, id FROM contact_group
  UNION
  SELECT n.group_id, c.child FROM nest n JOIN child c ON c.parent = n.member_group_id
),
members AS (
  SELECT DISTINCT n.group_id, gc.contact_id FROM nest n
  JOIN contact_group g ON g.id = n.group_id AND coalesce(g.is_active, false)
  JOIN group_contact gc ON gc.group_id = n.member_group_id AND gc.status = 'Added'
  JOIN contact c ON c.id = gc.contact_id AND NOT c.is_deleted
  WHERE NOT EXISTS (
    SELECT 1 FROM group_contact r
    WHERE r.group_id = n.group_id AND r.contact_id = gc.contact_id AND r.status = 'Removed')
)
"""

GROUP_MEMBERS_SQL = "WITH RECURSIVE " + _NEST + "SELECT group_id, contact_id FROM members"

IS_IN_GROUP_SQL = (
    "WITH RECURSIVE "
    + _NEST
    + """
SELECT p.contact_id, p.group_id,
  (m.contact_id IS NOT NULL AND p.contact_id > 0 AND p.group_id > 0) AS in_group
FROM (SELECT DISTINCT contact_id, group_id FROM subscription_history) p
LEFT JOIN members m ON m.contact_id = p.contact_id AND m.group_id = p.group_id"""
)

GROUP_MEMBER_COUNTS_SQL = """
SELECT gc.group_id,
  count(*) FILTER (WHERE status = 'Added') AS added,
  count(*) FILTER (WHERE status = 'Removed') AS removed,
  count(*) FILTER (WHERE status = 'Pending') AS pending
FROM group_contact gc JOIN contact c ON c.id = gc.contact_id AND NOT c.is_deleted
GROUP BY gc.group_id
"""

GROUP_LIST_SQL = """
SELECT DISTINCT gc.contact_id, gc.group_id, g.title
FROM group_contact gc JOIN contact_group g ON g.id = gc.group_id AND coalesce(g.is_active, false)
"""

CONTACT_GROUPS_SQL = """
WITH h AS (
  SELECT contact_id, group_id, arg_max(date, (date, id)) AS date, arg_max(method, (date, id)) AS method
  FROM subscription_history GROUP BY contact_id, group_id
)
SELECT gc.contact_id, gc.group_id, g.title, gc.status,
  CASE gc.status WHEN 'Added' THEN 'in' WHEN 'Removed' THEN 'out' ELSE 'pending' END AS prefix,
  h.date, h.method
FROM group_contact gc
JOIN contact_group g ON g.id = gc.group_id AND coalesce(g.is_active, false)
  AND NOT coalesce(g.is_hidden, false) AND g.saved_search_id IS NULL
LEFT JOIN h ON h.contact_id = gc.contact_id AND h.group_id = gc.group_id
"""

CONTACT_GROUP_SUMMARY_SQL = """
WITH x AS (
  SELECT DISTINCT gc.contact_id, gc.group_id, trim(g.title) AS title
  FROM group_contact gc JOIN contact_group g ON g.id = gc.group_id
  WHERE gc.status = 'Added' AND coalesce(g.is_active, false) AND NOT coalesce(g.is_hidden, false)
)
SELECT contact_id, count(*) AS added_groups,
  list_slice(list(title ORDER BY lower(title), group_id), 1, 3) AS first_titles
FROM x GROUP BY contact_id
"""

LAST_ADDED_DATE_SQL = """
WITH a AS (
  SELECT contact_id, group_id, arg_max(date, id) AS date_added FROM subscription_history
  WHERE status = 'Added' GROUP BY contact_id, group_id
)
SELECT gc.contact_id, gc.group_id, a.date_added FROM group_contact gc
LEFT JOIN a ON a.contact_id = gc.contact_id AND a.group_id = gc.group_id
WHERE gc.status = 'Removed'
"""

MEMBERSHIP_DETAIL_SQL = """
WITH h AS (
  SELECT contact_id, group_id, max(id) AS history_id FROM subscription_history
  WHERE method = 'Email' GROUP BY contact_id, group_id
),
hh AS (SELECT DISTINCT id, status, date FROM subscription_history)
SELECT gc.contact_id, gc.group_id, gc.status, h.history_id, hh.status AS history_status, hh.date
FROM group_contact gc
JOIN h ON h.contact_id = gc.contact_id AND h.group_id = gc.group_id
JOIN hh ON hh.id = h.history_id
"""

GROUP_HIERARCHY_SQL = """
WITH RECURSIVE child AS (
  SELECT DISTINCT g.id AS child, p.parent FROM contact_group g, unnest(g.parents) AS p(parent)
  WHERE p.parent IN (SELECT id FROM contact_group)
),
paths(path, group_id) AS (
  SELECT [id], id FROM contact_group WHERE id NOT IN (SELECT child FROM child)
  UNION ALL
  SELECT list_append(p.path, c.child), c.child FROM paths p JOIN child c ON c.parent = p.group_id
  WHERE NOT list_contains(p.path, c.child)
)
SELECT p.path, p.group_id, len(p.path) - 1 AS depth, trim(g.title) AS title
FROM paths p JOIN contact_group g ON g.id = p.group_id
"""

GROUP_ADD_SQL = """
WITH m AS (SELECT id FROM contact WHERE employer_id = 1 AND NOT is_deleted),
a AS (
  SELECT count(*) AS n FROM m
  WHERE id NOT IN (SELECT contact_id FROM group_contact WHERE group_id = 7 AND status = 'Added')
)
SELECT (SELECT count(*) FROM m) AS total, (SELECT n FROM a) AS added,
  (SELECT count(*) FROM m) - (SELECT n FROM a) AS not_added
"""

GROUP_REMOVE_SQL = """
WITH m AS (SELECT id FROM contact WHERE coalesce(is_deceased, false)),
had AS (SELECT count(*) AS n FROM m WHERE id IN (SELECT contact_id FROM group_contact WHERE group_id = 2)),
smart AS (SELECT count(*) > 0 AS s FROM contact_group WHERE id = 2 AND saved_search_id IS NOT NULL)
SELECT (SELECT count(*) FROM m) AS total,
  CASE WHEN (SELECT s FROM smart) THEN (SELECT count(*) FROM m) ELSE (SELECT n FROM had) END AS removed,
  (SELECT count(*) FROM m)
    - CASE WHEN (SELECT s FROM smart) THEN (SELECT count(*) FROM m) ELSE (SELECT n FROM had) END AS not_removed
"""

_SMART = """
child AS (
  SELECT DISTINCT g.id AS child, p.parent FROM contact_group g, unnest(g.parents) AS p(parent)
  WHERE p.parent IN (SELECT id FROM contact_group)
),
nest(group_id, own_id) AS (
  SELECT id, id FROM contact_group
  UNION
  SELECT n.group_id, c.child FROM nest n JOIN child c ON c.parent = n.own_id
),
above AS (SELECT n.* FROM nest n JOIN contact_group g ON g.id = n.group_id AND g.is_active),
removed AS (SELECT DISTINCT group_id, contact_id FROM group_contact WHERE status = 'Removed'),
tests AS (
  SELECT s.id AS search_id, c.id AS contact_id, coalesce(s.operator, 'AND') = 'OR' AS either,
    coalesce(len(s.contact_types), 0) > 0 AS typed, coalesce(len(s.tag_ids), 0) > 0 AS tagged,
    coalesce(len(s.group_ids), 0) > 0 AS grouped,
    coalesce(list_contains(s.contact_types, c.contact_type), false) AS fits_type,
    coalesce(list_has_any(s.tag_ids, t.tags), false) AS fits_tag
  FROM saved_search s CROSS JOIN contact c
  LEFT JOIN (SELECT contact_id, list(tag_id) AS tags FROM contact_tag GROUP BY 1) t ON t.contact_id = c.id
  WHERE NOT c.is_deleted
),
-- found: 2 whatever the contact's groups, 1 as a member of one of the search's groups
hits AS (
  SELECT search_id, contact_id, CASE
    WHEN either AND (fits_type OR fits_tag OR NOT (typed OR tagged OR grouped)) THEN 2
    WHEN either AND grouped THEN 1
    WHEN NOT either AND (fits_type OR NOT typed) AND (fits_tag OR NOT tagged) THEN CASE WHEN grouped THEN 1 ELSE 2 END
    ELSE 0 END AS found
  FROM tests
),
own AS (
  SELECT gc.group_id AS own_id, gc.contact_id FROM group_contact gc
  JOIN contact c ON c.id = gc.contact_id AND NOT c.is_deleted WHERE gc.status = 'Added'
  UNION
  SELECT g.id, h.contact_id FROM contact_group g JOIN hits h ON h.search_id = g.saved_search_id AND h.found = 2
),
-- Who becomes an own contact of which group by being a member of which other one.
asks AS (
  SELECT DISTINCT g.id AS own_id, u.named, s.id AS search_id
  FROM contact_group g JOIN saved_search s ON s.id = g.saved_search_id, unnest(s.group_ids) AS u(named)
),
members(group_id, contact_id) AS (
  SELECT a.group_id, o.contact_id FROM own o JOIN above a ON a.own_id = o.own_id
  WHERE (o.own_id, o.contact_id) NOT IN (SELECT (group_id, contact_id) FROM removed)
    AND (a.group_id, o.contact_id) NOT IN (SELECT (group_id, contact_id) FROM removed)
  UNION
  SELECT a.group_id, m.contact_id FROM members m JOIN asks k ON k.named = m.group_id
  JOIN hits h ON h.search_id = k.search_id AND h.contact_id = m.contact_id AND h.found = 1
  JOIN above a ON a.own_id = k.own_id
  WHERE (k.own_id, m.contact_id) NOT IN (SELECT (group_id, contact_id) FROM removed)
    AND (a.group_id, m.contact_id) NOT IN (SELECT (group_id, contact_id) FROM removed)
)
"""

GROUP_MEMBERS_SMART_SQL = "WITH RECURSIVE " + _SMART + "SELECT group_id, contact_id FROM members"

MAILING_RECIPIENTS_SQL = (
    "WITH RECURSIVE "
    + _SMART
    + r"""
SELECT m.group_id, lower(regexp_replace(e.email, '^\s+|\s+$', '', 'g')) AS email, min(m.contact_id) AS contact_id
FROM members m
JOIN contact_group g ON g.id = m.group_id AND list_contains(g.group_type, 'Mailing List')
JOIN contact c ON c.id = m.contact_id AND NOT coalesce(c.is_deceased, false)
JOIN (
  SELECT * FROM email WHERE is_primary QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY id) = 1
) e ON e.contact_id = m.contact_id AND NOT coalesce(e.on_hold, false) AND contains(e.email, '@')
GROUP BY ALL"""
)

GROUP_SIZE_HISTORY_SQL = """
WITH log AS (SELECT DISTINCT * FROM subscription_history),
months AS (
  SELECT g.group_id, unnest(generate_series(g.first, (SELECT date_trunc('month', max(date)) FROM log), INTERVAL 1 MONTH))::DATE AS month
  FROM (SELECT group_id, date_trunc('month', min(date)) AS first FROM log GROUP BY 1) g
),
state AS (
  SELECT contact_id, group_id, date_trunc('month', date)::DATE AS month, arg_max(status, (date, id)) = 'Added' AS is_in
  FROM log GROUP BY ALL
),
-- A state holds until the pair's next one.
spans AS (
  SELECT *, lead(month) OVER (PARTITION BY contact_id, group_id ORDER BY month) AS until FROM state
),
present AS (
  SELECT m.group_id, m.month, s.contact_id FROM months m
  JOIN spans s ON s.group_id = m.group_id AND s.is_in AND s.month <= m.month AND (s.until IS NULL OR m.month < s.until)
)
SELECT m.group_id, m.month, count(p.contact_id) AS members,
  count(p.contact_id) FILTER (WHERE b.contact_id IS NULL) AS joined,
  (SELECT count(*) FROM present x WHERE x.group_id = m.group_id AND x.month = m.month - INTERVAL 1 MONTH
    AND NOT EXISTS (SELECT 1 FROM present y WHERE y.group_id = x.group_id AND y.contact_id = x.contact_id AND y.month = m.month)) AS departed
FROM months m
LEFT JOIN present p ON p.group_id = m.group_id AND p.month = m.month
LEFT JOIN present b ON b.group_id = p.group_id AND b.contact_id = p.contact_id AND b.month = p.month - INTERVAL 1 MONTH
GROUP BY ALL
"""

PUBLIC_GROUP_CHOICES_SQL = """
WITH h AS (
  SELECT contact_id, group_id, arg_max(date, (date, id)) AS changed_at, arg_max(method, (date, id)) AS method
  FROM subscription_history GROUP BY ALL
)
SELECT p.user_id, g.id AS group_id, g.title, gc.status,
  CASE WHEN gc.id IS NOT NULL THEN h.changed_at END AS changed_at, CASE WHEN gc.id IS NOT NULL THEN h.method END AS method
FROM principal p CROSS JOIN contact_group g
LEFT JOIN group_contact gc ON gc.contact_id = p.user_id AND gc.group_id = g.id
LEFT JOIN h ON h.contact_id = p.user_id AND h.group_id = g.id
WHERE g.is_active AND g.visibility <> 'User and User Admin Only' AND NOT g.is_hidden AND g.saved_search_id IS NULL
"""

# Every live employee wants the groups its employer is in.
GROUP_SYNC_SQL = """
WITH wanted AS (
  SELECT DISTINCT c.id AS contact_id, gc.group_id FROM contact c
  JOIN group_contact gc ON gc.contact_id = c.employer_id AND gc.status = 'Added'
  WHERE c.employer_id IS NOT NULL AND NOT c.is_deleted
),
g AS (SELECT * FROM contact_group WHERE coalesce(is_active, false)),
want AS (SELECT w.* FROM wanted w WHERE w.group_id IN (SELECT id FROM g)),
have AS (
  SELECT gc.contact_id, gc.group_id, g.is_hidden, g.saved_search_id FROM group_contact gc JOIN g ON g.id = gc.group_id
  WHERE gc.status = 'Added' AND gc.contact_id IN (SELECT contact_id FROM wanted)
)
SELECT contact_id, group_id, 'add' AS action FROM want
WHERE (contact_id, group_id) NOT IN (SELECT contact_id, group_id FROM have)
UNION ALL
SELECT contact_id, group_id, 'remove' FROM have
WHERE NOT coalesce(is_hidden, false) AND saved_search_id IS NULL
  AND (contact_id, group_id) NOT IN (SELECT contact_id, group_id FROM want)
"""

SUBSCRIPTION_COHORTS_SQL = """
WITH log AS (SELECT DISTINCT * FROM subscription_history),
cohorts AS (
  SELECT contact_id, group_id, date_trunc('month', min(date))::DATE AS cohort FROM log WHERE status = 'Added' GROUP BY ALL
),
months AS (
  SELECT *, unnest(generate_series(cohort, (SELECT date_trunc('month', max(date)) FROM log), INTERVAL 1 MONTH))::DATE AS month FROM cohorts
),
state AS (
  SELECT m.group_id, m.cohort, m.month, m.contact_id, arg_max(l.status, (l.date, l.id)) AS status
  FROM months m JOIN log l ON l.contact_id = m.contact_id AND l.group_id = m.group_id AND l.date < m.month + INTERVAL 1 MONTH
  GROUP BY ALL
)
SELECT group_id, cohort, month, count(*) AS joined, count(*) FILTER (WHERE status = 'Added') AS members FROM state GROUP BY ALL
"""

SAVED_SEARCH_EXPORT_SQL = (
    "WITH RECURSIVE "
    + _SMART
    + """
SELECT h.search_id AS saved_search_id, c.id AS contact_id, c.sort_name,
  a.street_address, a.city, a.postal_code, a.state_province, a.country, p.phone, e.email
FROM hits h JOIN contact c ON c.id = h.contact_id JOIN saved_search s ON s.id = h.search_id
LEFT JOIN (SELECT * FROM address WHERE is_primary QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY id) = 1) a ON a.contact_id = c.id
LEFT JOIN (SELECT * FROM phone WHERE is_primary QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY id) = 1) p ON p.contact_id = c.id
LEFT JOIN (SELECT * FROM email WHERE is_primary QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY id) = 1) e ON e.contact_id = c.id
WHERE h.found = 2 OR h.found = 1 AND EXISTS (SELECT 1 FROM members m WHERE m.contact_id = c.id AND list_contains(s.group_ids, m.group_id))"""
)
