-- Per tenant with open work at 2026-07-01 00:00 UTC: counts per open state and the oldest open creation.
WITH t AS (
  SELECT DISTINCT tenant, id, typ, state, created_at, not_before, inactive_since FROM task
), q AS (
  SELECT tenant, task_id AS id, true AS queued, bool_or(is_running) AS running
  FROM queue GROUP BY tenant, task_id
), s AS (
  SELECT t.tenant, t.created_at,
         CASE WHEN t.state IS NOT NULL THEN t.state
              WHEN q.queued AND coalesce(q.running, false) THEN 'running'
              WHEN q.queued AND t.not_before > TIMESTAMPTZ '2026-07-01 00:00:00+00' THEN 'deferred'
              WHEN q.queued THEN 'pending'
              ELSE 'created' END AS state
  FROM t LEFT JOIN q ON q.tenant = t.tenant AND q.id = t.id
)
SELECT tenant,
       count(*) FILTER (WHERE state = 'created') AS created,
       count(*) FILTER (WHERE state = 'pending') AS pending,
       count(*) FILTER (WHERE state = 'deferred') AS deferred,
       count(*) FILTER (WHERE state = 'running') AS running,
       min(created_at) AS oldest_open
FROM s WHERE state IN ('created', 'pending', 'deferred', 'running')
GROUP BY tenant
