-- Accepted distinct job rows with their start month label.
WITH j AS (
  SELECT DISTINCT tenant, id, task, started_at, finished_at, state FROM job
), k AS (
  SELECT tenant, id, started_at, count(*) AS n FROM j GROUP BY ALL
)
SELECT j.*, strftime(timezone('UTC', j.started_at), 'y%Ym%m') AS month
FROM j JOIN k ON k.tenant = j.tenant AND k.id IS NOT DISTINCT FROM j.id
             AND k.started_at IS NOT DISTINCT FROM j.started_at
WHERE k.n = 1 AND j.id IS NOT NULL AND j.task IS NOT NULL AND j.started_at IS NOT NULL
