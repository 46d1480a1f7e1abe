"""Expected-result SQL (DuckDB dialect) for the final results of the streaming jobs."""

GROUP_STATE_FROM_HISTORY_SQL = """
WITH d AS (
  SELECT contact_id, group_id, arg_max(status, (date, id)) AS status, max(date) AS changed_at
  FROM subscription_history GROUP BY contact_id, group_id
)
SELECT contact_id, group_id, status, changed_at FROM d WHERE status <> 'Deleted'
"""

DAILY_SUBSCRIPTION_COUNTS_SQL = """
WITH h AS (SELECT DISTINCT ON (id) * FROM subscription_history ORDER BY id)
SELECT group_id, CAST(date AS DATE) AS day, status, count(*) AS changes FROM h GROUP BY ALL
"""
