-- Inserts, updates and deletes from the snapshot held at 2026-06-24 to the one at 2026-07-01, keyed by tenant and id.
WITH old_latest AS (
  SELECT * FROM (SELECT DISTINCT tenant, id, typ, state, created_at, not_before, inactive_since FROM task WHERE created_at < TIMESTAMPTZ '2026-06-24 00:00:00+00')
  QUALIFY row_number() OVER (PARTITION BY tenant, id ORDER BY created_at DESC NULLS LAST,
          typ DESC NULLS LAST, state DESC NULLS LAST, not_before DESC NULLS LAST,
          inactive_since DESC NULLS LAST) = 1
), old_q AS (
  SELECT tenant, task_id AS id, true AS queued, bool_or(is_running) AS running
  FROM queue WHERE queued_at < TIMESTAMPTZ '2026-06-24 00:00:00+00' GROUP BY tenant, task_id
), old_s AS (
  SELECT l.tenant, l.id, l.typ,
         CASE WHEN l.state IS NOT NULL THEN l.state
              WHEN q.queued AND coalesce(q.running, false) THEN 'running'
              WHEN q.queued AND l.not_before > TIMESTAMPTZ '2026-06-24 00:00:00+00' THEN 'deferred'
              WHEN q.queued THEN 'pending'
              ELSE 'created' END AS state,
         l.created_at, l.not_before, l.inactive_since
  FROM old_latest l LEFT JOIN old_q q ON q.tenant = l.tenant AND q.id = l.id
), old AS (
  SELECT * FROM old_s WHERE state = 'created'
  UNION ALL
  SELECT * FROM (SELECT * FROM old_s WHERE state <> 'created'
                 QUALIFY row_number() OVER (PARTITION BY tenant ORDER BY id DESC) <= 1000)
), new_latest AS (
  SELECT * FROM (SELECT DISTINCT tenant, id, typ, state, created_at, not_before, inactive_since FROM task )
  QUALIFY row_number() OVER (PARTITION BY tenant, id ORDER BY created_at DESC NULLS LAST,
          typ DESC NULLS LAST, state DESC NULLS LAST, not_before DESC NULLS LAST,
          inactive_since DESC NULLS LAST) = 1
), new_q AS (
  SELECT tenant, task_id AS id, true AS queued, bool_or(is_running) AS running
  FROM queue  GROUP BY tenant, task_id
), new_s AS (
  SELECT l.tenant, l.id, l.typ,
         CASE WHEN l.state IS NOT NULL THEN l.state
              WHEN q.queued AND coalesce(q.running, false) THEN 'running'
              WHEN q.queued AND l.not_before > TIMESTAMPTZ '2026-07-01 00:00:00+00' THEN 'deferred'
              WHEN q.queued THEN 'pending'
              ELSE 'created' END AS state,
         l.created_at, l.not_before, l.inactive_since
  FROM new_latest l LEFT JOIN new_q q ON q.tenant = l.tenant AND q.id = l.id
), new AS (
  SELECT * FROM new_s WHERE state = 'created'
  UNION ALL
  SELECT * FROM (SELECT * FROM new_s WHERE state <> 'created'
                 QUALIFY row_number() OVER (PARTITION BY tenant ORDER BY id DESC) <= 1000)
), j AS (
  SELECT coalesce(n.tenant, o.tenant) AS tenant, coalesce(n.id, o.id) AS id,
         CASE WHEN o.id IS NULL THEN NULL ELSE struct_pack(id := o.id, typ := o.typ, state := o.state, created_at := o.created_at, not_before := o.not_before, inactive_since := o.inactive_since) END AS old,
         CASE WHEN n.id IS NULL THEN NULL ELSE struct_pack(id := n.id, typ := n.typ, state := n.state, created_at := n.created_at, not_before := n.not_before, inactive_since := n.inactive_since) END AS new
  FROM old o FULL OUTER JOIN new n ON n.tenant = o.tenant AND n.id = o.id
)
SELECT tenant, id,
       CASE WHEN old IS NULL THEN 'I' WHEN new IS NULL THEN 'D' ELSE 'U' END AS operation, old, new
FROM j WHERE old IS NULL OR new IS NULL OR old IS DISTINCT FROM new
