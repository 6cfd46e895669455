-- Per tenant, queue rows for the 100 lowest-id created tasks at 2026-07-01 00:00 UTC (limit before the skip).
WITH latest AS (
  SELECT * FROM (SELECT DISTINCT tenant, id, typ, state, created_at, not_before, inactive_since FROM task)
  QUALIFY row_number() OVER (PARTITION BY tenant, id ORDER BY created_at DESC NULLS LAST,
          typ DESC NULLS LAST, state DESC NULLS LAST, not_before DESC NULLS LAST,
          inactive_since DESC NULLS LAST) = 1
), created AS (
  SELECT l.* FROM latest l
  WHERE l.state IS NULL AND NOT EXISTS (SELECT 1 FROM queue q WHERE q.tenant = l.tenant AND q.task_id = l.id)
), batch AS (
  SELECT * FROM created QUALIFY row_number() OVER (PARTITION BY tenant ORDER BY id) <= 100
)
SELECT tenant, id AS task_id, created_at AS task_created_at, coalesce(not_before, created_at) AS not_before,
       TIMESTAMPTZ '2026-07-01 00:00:00+00' AS queued_at, false AS is_running, CAST(0 AS SMALLINT) AS retries
FROM batch b
WHERE created_at IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM queue q WHERE q.tenant = b.tenant AND q.task_id = b.id
                  AND q.task_created_at = b.created_at)
