-- Legacy states kept as they are (no mapping) and flagged when outside pending, deleted, running, failed, done.
SELECT id, tenant, state AS old_state, state,
       coalesce(state IN ('pending', 'deleted', 'running', 'failed', 'done'), false) AS in_domain
FROM (SELECT DISTINCT * FROM legacy_task)
