-- Distinct task rows of type type_a whose state at 2026-07-01 00:00 UTC is pending.
WITH t AS (
  SELECT DISTINCT tenant, id, typ, state, created_at, not_before, inactive_since FROM task
), q AS (
  SELECT tenant, task_id AS id, true AS queued, bool_or(is_running) AS running
  FROM queue GROUP BY tenant, task_id
), s AS (
  SELECT t.tenant, t.id, t.typ,
         CASE WHEN t.state IS NOT NULL THEN t.state
              WHEN q.queued AND coalesce(q.running, false) THEN 'running'
              WHEN q.queued AND t.not_before > TIMESTAMPTZ '2026-07-01 00:00:00+00' THEN 'deferred'
              WHEN q.queued THEN 'pending'
              ELSE 'created' END AS state,
         t.created_at, t.not_before, t.inactive_since
  FROM t LEFT JOIN q ON q.tenant = t.tenant AND q.id = t.id
)
SELECT * FROM s WHERE typ = 'type_a' AND state = 'pending'
