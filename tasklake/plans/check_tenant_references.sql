-- Rows of task, queue and job per tenant value that the tenant registry does not name.
WITH r AS (
  SELECT 'task' AS table_name, tenant FROM task
  UNION ALL SELECT 'queue', tenant FROM queue
  UNION ALL SELECT 'job', tenant FROM job
)
SELECT table_name, tenant, count(*) AS rows FROM r
WHERE tenant NOT IN (SELECT name FROM tenant WHERE name IS NOT NULL)
GROUP BY table_name, tenant
