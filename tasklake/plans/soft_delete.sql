-- The whole task table after soft-deleting, at 2026-07-01 00:00 UTC, every eligible id named by a DELETE request.
WITH t AS (
  SELECT DISTINCT tenant, id, typ, state, created_at, not_before, inactive_since FROM task
), q AS (
  SELECT tenant, task_id AS id, true AS queued, bool_or(is_running) AS running
  FROM queue GROUP BY tenant, task_id
), s AS (
  SELECT t.*, CASE WHEN t.state IS NOT NULL THEN t.state
                   WHEN q.queued AND coalesce(q.running, false) THEN 'running'
                   WHEN q.queued AND t.not_before > TIMESTAMPTZ '2026-07-01 00:00:00+00' THEN 'deferred'
                   WHEN q.queued THEN 'pending'
                   ELSE 'created' END AS derived
  FROM t LEFT JOIN q ON q.tenant = t.tenant AND q.id = t.id
), req AS (
  SELECT DISTINCT tenant, lower(task_id) AS id FROM task_request
  WHERE method = 'DELETE'
    AND regexp_full_match(task_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
), e AS (
  SELECT DISTINCT s.tenant, s.id FROM s JOIN req ON req.tenant = s.tenant AND req.id = s.id
  WHERE s.inactive_since IS NULL AND s.derived NOT IN ('processing')
)
SELECT t.tenant, t.id, t.typ,
       CASE WHEN e.id IS NOT NULL THEN 'deleted' ELSE t.state END AS state,
       t.created_at, t.not_before,
       CASE WHEN e.id IS NOT NULL THEN TIMESTAMPTZ '2026-07-01 00:00:00+00' ELSE t.inactive_since END
         AS inactive_since
FROM t LEFT JOIN e ON e.tenant = t.tenant AND e.id = t.id
