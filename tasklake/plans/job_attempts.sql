-- Per tenant: tasks with attempts, attempts, failed and unfinished attempts, most attempts of one task.
WITH j AS (SELECT DISTINCT * FROM job),
per_task AS (
  SELECT tenant, task, count(*) AS n, count(*) FILTER (WHERE state = 'failed') AS failed,
         count(*) FILTER (WHERE finished_at IS NULL) AS unfinished
  FROM j GROUP BY tenant, task
)
SELECT tenant, count(*) AS tasks, CAST(sum(n) AS BIGINT) AS attempts,
       CAST(sum(failed) AS BIGINT) AS failed_attempts, CAST(sum(unfinished) AS BIGINT) AS unfinished_attempts,
       max(n) AS max_attempts
FROM per_task GROUP BY tenant
