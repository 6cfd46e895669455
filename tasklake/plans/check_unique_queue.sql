-- Queue keys (tenant, task_id, task_created_at) carried by more than one row.
SELECT tenant, task_id, task_created_at, count(*) AS rows FROM queue GROUP BY ALL HAVING count(*) > 1
