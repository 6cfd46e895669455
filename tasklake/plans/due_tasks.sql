-- Distinct queue rows that are idle, due by 2026-07-01 00:00 UTC and belong to a task with no stored state.
SELECT q.* FROM (SELECT DISTINCT tenant, task_id, task_created_at, not_before, queued_at, is_running, retries
                 FROM queue) q
WHERE q.is_running = false AND q.not_before <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
  AND EXISTS (SELECT 1 FROM task t WHERE t.tenant = q.tenant AND t.id = q.task_id AND t.state IS NULL)
