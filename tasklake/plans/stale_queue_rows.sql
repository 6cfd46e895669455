-- Distinct queue rows whose task rows (same tenant and id) all store a final state.
WITH closed AS (SELECT tenant, id FROM task GROUP BY tenant, id HAVING bool_and(state IS NOT NULL))
SELECT q.* FROM (SELECT DISTINCT tenant, task_id, task_created_at, not_before, queued_at, is_running, retries
                 FROM queue) q
JOIN closed c ON c.tenant = q.tenant AND c.id = q.task_id
