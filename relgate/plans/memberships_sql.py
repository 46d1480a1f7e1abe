"""Expected-result SQL (DuckDB dialect) for the membership inheritance jobs, at 2026-01-15."""

_CARRY = """
via AS (
  SELECT mt.id AS membership_type_id, v.relationship_type_id, v.direction
  FROM membership_type mt, unnest(mt.inherit_via) AS u(v)
),
dirs AS (
  SELECT DISTINCT via.membership_type_id, via.relationship_type_id, d.direction
  FROM via LEFT JOIN relationship_type t ON t.id = via.relationship_type_id,
  unnest(CASE WHEN coalesce(t.name_a_b = t.name_b_a, false) THEN ['a_b', 'b_a'] ELSE [via.direction] END) AS d(direction)
),
arcs AS (
  SELECT d.membership_type_id, r.id AS relationship_id,
    CASE WHEN d.direction = 'a_b' THEN r.contact_id_a ELSE r.contact_id_b END AS giver,
    CASE WHEN d.direction = 'a_b' THEN r.contact_id_b ELSE r.contact_id_a END AS recipient,
    r.is_active, r.start_date, r.end_date
  FROM dirs d JOIN relationship r ON r.relationship_type_id = d.relationship_type_id
),
owners AS (
  SELECT m.* FROM membership m JOIN membership_status s ON s.id = m.status_id
  WHERE m.owner_membership_id IS NULL AND (coalesce(s.is_current_member, false) OR s.name = 'Pending')
),
desired AS (
  SELECT o.id AS owner_membership_id, a.recipient AS contact_id,
    CASE WHEN bool_or(coalesce(c.is_deceased, false))
      THEN (SELECT min(id) FROM membership_status WHERE name = 'Deceased') ELSE any_value(o.status_id) END AS status_id,
    any_value(o.max_related) AS max_related, min(a.relationship_id) AS carrier_id
  FROM owners o
  JOIN arcs a ON a.membership_type_id = o.membership_type_id AND a.giver = o.contact_id
  JOIN contact c ON c.id = a.recipient
  WHERE a.recipient <> o.contact_id AND coalesce(a.is_active, false)
    AND (a.start_date IS NULL OR a.start_date <= DATE '2026-01-15')
    AND (a.end_date IS NULL OR a.end_date >= DATE '2026-01-15')
  GROUP BY o.id, a.recipient
),
ranked AS (
  SELECT d.*, coalesce(s.is_current_member, false) AS cur,
    row_number() OVER (PARTITION BY d.owner_membership_id, coalesce(s.is_current_member, false)
      ORDER BY d.carrier_id, d.contact_id) AS rk
  FROM desired d LEFT JOIN membership_status s ON s.id = d.status_id
),
synced AS (
  SELECT owner_membership_id, contact_id, status_id FROM ranked
  WHERE NOT cur OR max_related IS NULL OR rk <= max_related
),
stored_copies AS (SELECT * FROM membership WHERE owner_membership_id IS NOT NULL)
"""

MEMBERSHIP_INHERITANCE_SYNC_SQL = "WITH " + _CARRY + "SELECT * FROM synced"

INHERIT_MEMBERSHIPS_SQL = (
    "WITH "
    + _CARRY
    + """
SELECT d.owner_membership_id, d.contact_id, d.status_id FROM desired d
WHERE NOT EXISTS (SELECT 1 FROM stored_copies s
  WHERE s.owner_membership_id = d.owner_membership_id AND s.contact_id = d.contact_id)"""
)

CAP_INHERITED_SQL = (
    "WITH "
    + _CARRY
    + """,
owed AS (
  SELECT d.* FROM desired d
  WHERE NOT EXISTS (SELECT 1 FROM stored_copies s
    WHERE s.owner_membership_id = d.owner_membership_id AND s.contact_id = d.contact_id)
),
existing AS (
  SELECT s.owner_membership_id, count(*) AS n FROM stored_copies s
  JOIN membership_status st ON st.id = s.status_id AND coalesce(st.is_current_member, false)
  GROUP BY s.owner_membership_id
),
r AS (
  SELECT o.*, coalesce(st.is_current_member, false) AS cur, coalesce(e.n, 0) AS n,
    row_number() OVER (PARTITION BY o.owner_membership_id, coalesce(st.is_current_member, false)
      ORDER BY o.carrier_id, o.contact_id) AS rk
  FROM owed o LEFT JOIN membership_status st ON st.id = o.status_id
  LEFT JOIN existing e ON e.owner_membership_id = o.owner_membership_id
)
SELECT owner_membership_id, contact_id,
  (NOT cur OR max_related IS NULL OR rk <= max_related - n) AS granted
FROM r"""
)

REVOKE_INHERITED_SQL = (
    "WITH "
    + _CARRY
    + """
SELECT s.id AS membership_id, s.owner_membership_id, s.contact_id FROM stored_copies s
LEFT JOIN membership o ON o.id = s.owner_membership_id
WHERE o.id IS NULL OR NOT EXISTS (
  SELECT 1 FROM arcs a WHERE a.membership_type_id = o.membership_type_id AND a.giver = o.contact_id
    AND a.recipient = s.contact_id AND coalesce(a.is_active, false)
    AND (a.end_date IS NULL OR a.end_date >= DATE '2026-01-15'))"""
)

INHERITED_MEMBERSHIP_DIFF_SQL = (
    "WITH "
    + _CARRY
    + """,
firsts AS (
  SELECT owner_membership_id, contact_id, min(id) AS first_id FROM stored_copies GROUP BY ALL
)
SELECT s.owner_membership_id, s.contact_id, s.id AS membership_id,
  CASE WHEN y.contact_id IS NOT NULL AND s.id = f.first_id THEN 'keep' ELSE 'remove' END AS action
FROM stored_copies s
JOIN firsts f ON f.owner_membership_id = s.owner_membership_id AND f.contact_id = s.contact_id
LEFT JOIN synced y ON y.owner_membership_id = s.owner_membership_id AND y.contact_id = s.contact_id
UNION ALL
SELECT y.owner_membership_id, y.contact_id, NULL, 'add' FROM synced y
WHERE NOT EXISTS (SELECT 1 FROM stored_copies s
  WHERE s.owner_membership_id = y.owner_membership_id AND s.contact_id = y.contact_id)"""
)

EXPIRE_INHERITED_SQL = """
WITH expired AS (SELECT min(id) AS id FROM membership_status WHERE name = 'Expired'),
via AS (
  SELECT DISTINCT mt.id AS membership_type_id, v.relationship_type_id
  FROM membership_type mt, unnest(mt.inherit_via) AS u(v)
),
links AS (
  SELECT DISTINCT v.membership_type_id, least(r.contact_id_a, r.contact_id_b) AS lo,
    greatest(r.contact_id_a, r.contact_id_b) AS hi
  FROM via v JOIN relationship r ON r.relationship_type_id = v.relationship_type_id
)
SELECT s.id AS membership_id, s.status_id AS old_status_id, (SELECT id FROM expired) AS new_status_id
FROM membership s JOIN membership o ON o.id = s.owner_membership_id
WHERE s.status_id IS DISTINCT FROM (SELECT id FROM expired)
  AND NOT EXISTS (SELECT 1 FROM links l WHERE l.membership_type_id = o.membership_type_id
    AND l.lo = least(o.contact_id, s.contact_id) AND l.hi = greatest(o.contact_id, s.contact_id))
"""

MEMBERSHIP_CAP_AUDIT_SQL = """
WITH c AS (
  SELECT s.owner_membership_id, count(*) AS n FROM membership s
  JOIN membership_status st ON st.id = s.status_id AND coalesce(st.is_current_member, false)
  WHERE s.owner_membership_id IS NOT NULL GROUP BY s.owner_membership_id
)
SELECT o.id AS owner_membership_id, o.max_related, c.n AS current_copies, c.n - o.max_related AS excess
FROM membership o JOIN c ON c.owner_membership_id = o.id
WHERE o.owner_membership_id IS NULL AND o.max_related IS NOT NULL AND c.n > o.max_related
"""

INHERITING_RELATIONSHIPS_SQL = """
WITH mt AS (SELECT * FROM membership_type WHERE id = 3),
via AS (SELECT DISTINCT v.relationship_type_id, v.direction FROM mt, unnest(mt.inherit_via) AS u(v))
SELECT r.id AS relationship_id, via.direction FROM relationship r JOIN via ON via.relationship_type_id = r.relationship_type_id
UNION ALL
SELECT r.id, NULL FROM relationship r WHERE coalesce((SELECT len(inherit_via) FROM mt), 0) = 0
"""

# All copies of every day, ranked day by day.
INHERITED_MEMBERSHIP_CALENDAR_SQL = (
    "WITH "
    + _CARRY
    + """,
days AS (SELECT DATE '2026-01-15' + n::INT AS day FROM range(91) AS r(n)),
copies AS (
  SELECT t.day, o.id AS owner_membership_id, a.recipient AS contact_id, min(a.relationship_id) AS carrier_id,
    any_value(o.max_related) AS max_related,
    CASE WHEN bool_or(coalesce(c.is_deceased, false))
      THEN (SELECT min(id) FROM membership_status WHERE name = 'Deceased') ELSE any_value(o.status_id) END AS status_id
  FROM days t
  JOIN arcs a ON coalesce(a.is_active, false) AND coalesce(a.start_date <= t.day, true) AND coalesce(a.end_date >= t.day, true)
  JOIN owners o ON a.membership_type_id = o.membership_type_id AND a.giver = o.contact_id
  JOIN contact c ON c.id = a.recipient
  WHERE a.recipient <> o.contact_id
  GROUP BY t.day, o.id, a.recipient
),
places AS (
  SELECT k.*, coalesce(s.is_current_member, false) AS cur,
    row_number() OVER (PARTITION BY k.day, k.owner_membership_id, coalesce(s.is_current_member, false)
      ORDER BY k.carrier_id, k.contact_id) AS place
  FROM copies k LEFT JOIN membership_status s ON s.id = k.status_id
),
held AS (
  SELECT day, owner_membership_id, contact_id FROM places WHERE NOT cur OR max_related IS NULL OR place <= max_related
)
SELECT owner_membership_id, contact_id, day AS change_date, 'gained' AS change FROM held h
WHERE day > DATE '2026-01-15' AND NOT EXISTS (SELECT 1 FROM held p
  WHERE p.owner_membership_id = h.owner_membership_id AND p.contact_id = h.contact_id AND p.day = h.day - 1)
UNION ALL
SELECT owner_membership_id, contact_id, day + 1, 'lost' FROM held h
WHERE day < DATE '2026-01-15' + 90 AND NOT EXISTS (SELECT 1 FROM held n
  WHERE n.owner_membership_id = h.owner_membership_id AND n.contact_id = h.contact_id AND n.day = h.day + 1)"""
)
