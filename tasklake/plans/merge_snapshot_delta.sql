-- The snapshot at 2026-07-01 00:00 UTC, which merging the delta into the 2026-06-24 snapshot must give.
WITH snap_latest AS (
  SELECT * FROM (SELECT DISTINCT tenant, id, typ, state, created_at, not_before, inactive_since FROM task )
  QUALIFY row_number() OVER (PARTITION BY tenant, id ORDER BY created_at DESC NULLS LAST,
          typ DESC NULLS LAST, state DESC NULLS LAST, not_before DESC NULLS LAST,
          inactive_since DESC NULLS LAST) = 1
), snap_q AS (
  SELECT tenant, task_id AS id, true AS queued, bool_or(is_running) AS running
  FROM queue  GROUP BY tenant, task_id
), snap_s AS (
  SELECT l.tenant, l.id, l.typ,
         CASE WHEN l.state IS NOT NULL THEN l.state
              WHEN q.queued AND coalesce(q.running, false) THEN 'running'
              WHEN q.queued AND l.not_before > TIMESTAMPTZ '2026-07-01 00:00:00+00' THEN 'deferred'
              WHEN q.queued THEN 'pending'
              ELSE 'created' END AS state,
         l.created_at, l.not_before, l.inactive_since
  FROM snap_latest l LEFT JOIN snap_q q ON q.tenant = l.tenant AND q.id = l.id
), snap AS (
  SELECT * FROM snap_s WHERE state = 'created'
  UNION ALL
  SELECT * FROM (SELECT * FROM snap_s WHERE state <> 'created'
                 QUALIFY row_number() OVER (PARTITION BY tenant ORDER BY id DESC) <= 1000)
)
SELECT tenant, id, typ, state, created_at, not_before, inactive_since FROM snap
