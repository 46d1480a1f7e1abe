"""Expected-result SQL (DuckDB dialect) for the maintenance jobs, at 2026-01-15."""

NIGHTLY_RELATIONSHIP_EXPIRY_SQL = """
SELECT id, contact_id_a, contact_id_b, relationship_type_id FROM relationship
WHERE coalesce(is_active, false) AND end_date < DATE '2026-01-15'
"""

CLEAR_EMPLOYER_SQL = """
SELECT DISTINCT c.id AS contact_id, c.employer_id AS old_employer_id
FROM relationship r
JOIN relationship_type t ON t.id = r.relationship_type_id AND t.name_a_b = 'Employee of'
JOIN contact c ON c.id = r.contact_id_a AND c.employer_id = r.contact_id_b
WHERE coalesce(r.is_active, false) AND r.end_date < DATE '2026-01-15'
"""

DELETE_DANGLING_RELATIONSHIPS_SQL = """
SELECT id, contact_id_a, contact_id_b, relationship_type_id FROM relationship
WHERE contact_id_a NOT IN (SELECT id FROM contact) OR contact_id_b NOT IN (SELECT id FROM contact)
"""

PURGE_DELETED_CONTACTS_SQL = """
SELECT id, contact_id_a, contact_id_b FROM relationship
WHERE contact_id_a IN (SELECT id FROM contact WHERE is_deleted)
   OR contact_id_b IN (SELECT id FROM contact WHERE is_deleted)
"""

DELETE_RELATIONSHIPS_SQL = """
SELECT l.id AS relationship_id, CASE WHEN r.id IS NULL THEN 'unknown' ELSE 'deleted' END AS outcome,
  CASE WHEN t.name_a_b = 'Employee of' AND c.employer_id = r.contact_id_b THEN r.contact_id_b END AS cleared_employer_id
FROM (
  SELECT DISTINCT relationship_id AS id FROM relationship_request
  WHERE relationship_id IS NOT NULL AND (NOT is_active OR end_date < DATE '2026-01-15')
) l
LEFT JOIN relationship r ON r.id = l.id
LEFT JOIN relationship_type t ON t.id = r.relationship_type_id
LEFT JOIN contact c ON c.id = r.contact_id_a
"""

PERMISSION_BACKFILL_SQL = """
SELECT r.id AS relationship_id,
  CASE WHEN t.always_permission_a_b THEN true ELSE r.is_permission_a_b END AS is_permission_a_b,
  CASE WHEN t.always_permission_b_a THEN true ELSE r.is_permission_b_a END AS is_permission_b_a
FROM relationship r JOIN relationship_type t ON t.id = r.relationship_type_id
WHERE (t.always_permission_a_b AND NOT coalesce(r.is_permission_a_b, false))
  OR (t.always_permission_b_a AND NOT coalesce(r.is_permission_b_a, false))
"""
