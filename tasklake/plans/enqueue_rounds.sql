-- The enqueue round of each created task at 2026-07-01 00:00 UTC with batches of 100: ceil(rank by id / 100).
WITH latest AS (
  SELECT * FROM (SELECT DISTINCT tenant, id, typ, state, created_at, not_before, inactive_since FROM task)
  QUALIFY row_number() OVER (PARTITION BY tenant, id ORDER BY created_at DESC NULLS LAST,
          typ DESC NULLS LAST, state DESC NULLS LAST, not_before DESC NULLS LAST,
          inactive_since DESC NULLS LAST) = 1
), ready AS (
  SELECT l.tenant, l.id FROM latest l
  WHERE l.state IS NULL AND l.created_at IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM queue q WHERE q.tenant = l.tenant AND q.task_id = l.id)
)
SELECT tenant, id, CAST(ceil(row_number() OVER (PARTITION BY tenant ORDER BY id) / 100) AS INTEGER) AS round
FROM ready
