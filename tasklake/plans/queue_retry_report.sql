-- Per tenant, retries value and running flag: distinct queue rows and the oldest queued_at.
SELECT tenant, retries, is_running, count(*) AS rows, min(queued_at) AS oldest_queued_at
FROM (SELECT DISTINCT tenant, task_id, task_created_at, not_before, queued_at, is_running, retries FROM queue)
GROUP BY tenant, retries, is_running
