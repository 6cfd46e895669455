-- Distinct queue rows breaking a rule, rule names in order.
WITH q AS (
  SELECT DISTINCT tenant, task_id, task_created_at, not_before, queued_at, is_running, retries FROM queue
), j AS (
  SELECT *,
    list_filter([CASE WHEN task_id IS NULL THEN 'task_id_null' END,
                 CASE WHEN task_created_at IS NULL THEN 'task_created_at_null' END,
                 CASE WHEN not_before IS NULL THEN 'not_before_null' END,
                 CASE WHEN queued_at IS NULL THEN 'queued_at_null' END,
                 CASE WHEN is_running IS NULL THEN 'is_running_null' END,
                 CASE WHEN retries IS NULL THEN 'retries_null' END,
                 CASE WHEN retries < 0 THEN 'retries_check' END], lambda x: x IS NOT NULL) AS errors
  FROM q
)
SELECT * FROM j WHERE len(errors) > 0
