-- Distinct job rows breaking a rule: errors and warnings named in rule order.
WITH j0 AS (
  SELECT DISTINCT tenant, id, task, started_at, finished_at, state FROM job
), j AS (
  SELECT *,
    list_filter([CASE WHEN id IS NULL THEN 'id_null' END,
                 CASE WHEN task IS NULL THEN 'task_null' END,
                 CASE WHEN started_at IS NULL THEN 'started_at_null' END], lambda x: x IS NOT NULL) AS errors,
    list_filter([CASE WHEN state NOT IN ('failed', 'done') THEN 'state_domain' END],
                lambda x: x IS NOT NULL) AS warnings
  FROM j0
)
SELECT * FROM j WHERE len(errors) > 0 OR len(warnings) > 0
