-- Distinct queue rows whose (tenant, task_id, task_created_at) names no task row.
SELECT DISTINCT q.tenant, q.task_id, q.task_created_at, q.not_before, q.queued_at, q.is_running, q.retries
FROM queue q
WHERE NOT EXISTS (SELECT 1 FROM task t WHERE t.tenant = q.tenant AND t.id = q.task_id
                  AND t.created_at = q.task_created_at)
