-- Queue candidates for open task keys that the queue does not hold yet.
WITH c AS (
  SELECT tenant, id AS task_id, created_at AS task_created_at,
         min(coalesce(not_before, created_at)) AS not_before
  FROM task WHERE state IS NULL AND created_at IS NOT NULL
  GROUP BY tenant, id, created_at
)
SELECT * FROM c
WHERE NOT EXISTS (SELECT 1 FROM queue q WHERE q.tenant = c.tenant AND q.task_id = c.task_id
                  AND q.task_created_at = c.task_created_at)
