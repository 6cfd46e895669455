-- Accepted distinct queue rows: no nulls, retries >= 0, a unique key and an existing task.
WITH q AS (
  SELECT DISTINCT tenant, task_id, task_created_at, not_before, queued_at, is_running, retries FROM queue
), k AS (
  SELECT tenant, task_id, task_created_at, count(*) AS n FROM q GROUP BY ALL
)
SELECT q.* FROM q JOIN k ON k.tenant = q.tenant AND k.task_id IS NOT DISTINCT FROM q.task_id
                        AND k.task_created_at IS NOT DISTINCT FROM q.task_created_at
WHERE k.n = 1 AND q.task_id IS NOT NULL AND q.task_created_at IS NOT NULL AND q.not_before IS NOT NULL
  AND q.queued_at IS NOT NULL AND q.is_running IS NOT NULL AND q.retries IS NOT NULL AND q.retries >= 0
  AND EXISTS (SELECT 1 FROM task t WHERE t.tenant = q.tenant AND t.id = q.task_id
              AND t.created_at = q.task_created_at)
