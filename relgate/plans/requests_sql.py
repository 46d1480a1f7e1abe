"""Expected-result SQL (DuckDB dialect) for the request jobs that a single statement can state."""

_ORIENT = """
req AS (SELECT DISTINCT ON (request_id) * FROM relationship_request ORDER BY request_id),
o AS (
  SELECT *,
    lower(trim(relationship_type_key)) AS k,
    regexp_full_match(lower(trim(relationship_type_key)), '[0-9]+_(a_b|b_a)') AS ok
  FROM req
),
oriented AS (
  SELECT *,
    relationship_type_key IS NULL OR coalesce(ok, false) AS parsed,
    CASE WHEN ok THEN TRY_CAST(split_part(k, '_', 1) AS BIGINT) END AS key_type_id,
    CASE WHEN ok THEN CASE WHEN k LIKE '%_a_b' THEN contact_id ELSE other_contact_id END END AS key_a,
    CASE WHEN ok THEN CASE WHEN k LIKE '%_a_b' THEN other_contact_id ELSE contact_id END END AS key_b
  FROM o
),
resolved AS (
  SELECT x.*, r.id IS NOT NULL AS is_known, x.relationship_id IS NOT NULL AS is_update,
    CASE WHEN x.relationship_id IS NOT NULL THEN coalesce(x.key_type_id, r.relationship_type_id) ELSE x.key_type_id END AS type_id,
    CASE WHEN x.relationship_id IS NOT NULL THEN coalesce(x.key_a, r.contact_id_a) ELSE x.key_a END AS side_a,
    CASE WHEN x.relationship_id IS NOT NULL THEN coalesce(x.key_b, r.contact_id_b) ELSE x.key_b END AS side_b,
    r.is_permission_a_b AS s_pab, r.is_permission_b_a AS s_pba,
    r.is_permission_a_b_v AS s_pabv, r.is_permission_b_a_v AS s_pbav
  FROM oriented x LEFT JOIN relationship r ON r.id = x.relationship_id
)
"""

ORIENT_REQUESTS_SQL = (
    "WITH "
    + _ORIENT
    + """
SELECT request_id, parsed, key_type_id AS relationship_type_id, key_a AS contact_id_a, key_b AS contact_id_b
FROM oriented"""
)

VALIDATE_REQUESTS_SQL = (
    "WITH "
    + _ORIENT
    + """
SELECT x.request_id,
  coalesce(x.parsed AND (NOT x.is_update OR x.is_known) AND t.id IS NOT NULL AND ca.id IS NOT NULL AND cb.id IS NOT NULL
    AND (t.contact_type_a IS NULL OR t.contact_type_a = ca.contact_type)
    AND (t.contact_sub_type_a IS NULL OR coalesce(list_contains(ca.contact_sub_type, t.contact_sub_type_a), false))
    AND (t.contact_type_b IS NULL OR t.contact_type_b = cb.contact_type)
    AND (t.contact_sub_type_b IS NULL OR coalesce(list_contains(cb.contact_sub_type, t.contact_sub_type_b), false)),
    false) AS valid
FROM resolved x
LEFT JOIN relationship_type t ON t.id = x.type_id
LEFT JOIN contact ca ON ca.id = x.side_a
LEFT JOIN contact cb ON cb.id = x.side_b"""
)

_CREATES = """
creates AS (
  SELECT *, least(side_a, side_b) AS lo, greatest(side_a, side_b) AS hi,
    list_sort(list_distinct(list_filter(coalesce(custom_values, []),
      lambda e: e.value IS NOT NULL AND e.value <> '' AND e.value <> '0'))) AS cset
  FROM resolved
  WHERE NOT is_update AND parsed AND type_id IS NOT NULL AND side_a IS NOT NULL AND side_b IS NOT NULL
),
stored AS (
  SELECT *, least(contact_id_a, contact_id_b) AS lo, greatest(contact_id_a, contact_id_b) AS hi,
    list_sort(list_distinct(list_filter(coalesce(custom_values, []),
      lambda e: e.value IS NOT NULL AND e.value <> '' AND e.value <> '0'))) AS cset
  FROM relationship
)
"""

CUSTOM_VALUES_EQUAL_SQL = (
    "WITH "
    + _ORIENT
    + ","
    + _CREATES
    + """
SELECT c.request_id, s.id AS relationship_id, c.cset = s.cset AS equal
FROM creates c JOIN stored s ON s.relationship_type_id = c.type_id AND s.lo = c.lo AND s.hi = c.hi"""
)

DUPLICATE_REQUESTS_SQL = (
    "WITH "
    + _ORIENT
    + ","
    + _CREATES
    + """
SELECT c.request_id, min(s.id) AS duplicate_of
FROM creates c LEFT JOIN stored s ON s.relationship_type_id = c.type_id AND s.lo = c.lo AND s.hi = c.hi
  AND (NOT coalesce(list_contains(c.supplied, 'start_date'), false) OR c.start_date IS NOT DISTINCT FROM s.start_date)
  AND (NOT coalesce(list_contains(c.supplied, 'end_date'), false) OR c.end_date IS NOT DISTINCT FROM s.end_date)
  AND (NOT coalesce(list_contains(c.supplied, 'case_id'), false) OR c.case_id IS NOT DISTINCT FROM s.case_id)
  AND c.cset = s.cset
GROUP BY c.request_id"""
)

FORCED_PERMISSIONS_SQL = (
    "WITH "
    + _ORIENT
    + """
SELECT x.request_id,
  coalesce(CASE WHEN coalesce(list_contains(x.supplied, 'is_permission_a_b'), false) THEN x.is_permission_a_b
    WHEN x.is_update THEN x.s_pab END, false) OR coalesce(t.always_permission_a_b, false) AS is_permission_a_b,
  coalesce(CASE WHEN coalesce(list_contains(x.supplied, 'is_permission_b_a'), false) THEN x.is_permission_b_a
    WHEN x.is_update THEN x.s_pba END, false) OR coalesce(t.always_permission_b_a, false) AS is_permission_b_a,
  coalesce(CASE WHEN coalesce(list_contains(x.supplied, 'is_permission_a_b_v'), false) THEN x.is_permission_a_b_v
    WHEN x.is_update THEN x.s_pabv END, false) AS is_permission_a_b_v,
  coalesce(CASE WHEN coalesce(list_contains(x.supplied, 'is_permission_b_a_v'), false) THEN x.is_permission_b_a_v
    WHEN x.is_update THEN x.s_pbav END, false) AS is_permission_b_a_v
FROM resolved x LEFT JOIN relationship_type t ON t.id = x.type_id
WHERE (x.parsed AND x.key_type_id IS NOT NULL AND t.id IS NOT NULL) OR (x.is_update AND x.is_known)"""
)

SET_RELATIONSHIPS_ACTIVE_SQL = """
WITH req AS (SELECT DISTINCT ON (request_id) * FROM relationship_request ORDER BY request_id),
r AS (
  SELECT relationship_id AS id, arg_max(is_active, request_id) AS new_active FROM req
  WHERE relationship_id IS NOT NULL AND supplied = ['is_active'] AND is_active IS NOT NULL
  GROUP BY relationship_id
)
SELECT r.id, s.is_active AS old_active, r.new_active, s.is_active IS DISTINCT FROM r.new_active AS changed
FROM r JOIN relationship s ON s.id = r.id
"""
