-- Distinct job rows whose task id names no task row of the same tenant.
SELECT DISTINCT j.tenant, j.id, j.task, j.started_at, j.finished_at, j.state FROM job j
WHERE NOT EXISTS (SELECT 1 FROM task t WHERE t.tenant = j.tenant AND t.id = j.task)
