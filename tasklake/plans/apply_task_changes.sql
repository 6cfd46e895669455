-- The task table with the change feed merged in: per key the change with the greatest (changed_at, seq) wins.
WITH t AS (
  SELECT DISTINCT tenant, id, typ, state, created_at, not_before, inactive_since FROM task
), c AS (
  SELECT * FROM task_change QUALIFY row_number() OVER (PARTITION BY seq ORDER BY changed_at) = 1
), k AS (
  SELECT tenant, operation, new,
         CASE WHEN operation = 'D' THEN old.id ELSE new.id END AS k_id,
         CASE WHEN operation = 'D' THEN old.created_at ELSE new.created_at END AS k_created_at
  FROM c
  WHERE k_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY tenant, k_id, k_created_at ORDER BY changed_at DESC, seq DESC) = 1
)
SELECT t.* FROM t
WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.tenant = t.tenant AND k.k_id IS NOT DISTINCT FROM t.id
                  AND k.k_created_at IS NOT DISTINCT FROM t.created_at)
UNION ALL
SELECT tenant, new.id, new.typ, new.state, new.created_at, new.not_before, new.inactive_since
FROM k WHERE operation IN ('I', 'U')
