-- Accepted distinct task rows with their creation month label.
WITH t AS (
  SELECT DISTINCT tenant, id, typ, state, created_at, not_before, inactive_since FROM task
), k AS (
  SELECT tenant, id, created_at, count(*) AS n FROM t GROUP BY ALL
)
SELECT t.*, strftime(timezone('UTC', t.created_at), 'y%Ym%m') AS month
FROM t JOIN k ON k.tenant = t.tenant AND k.id IS NOT DISTINCT FROM t.id
             AND k.created_at IS NOT DISTINCT FROM t.created_at
WHERE k.n = 1 AND t.id IS NOT NULL AND t.typ IS NOT NULL AND t.created_at IS NOT NULL
  AND t.typ IN ('type_a', 'type_b', 'type_c')
  AND (t.not_before IS NULL
       OR timezone('UTC', t.not_before) <= timezone('UTC', t.created_at) + INTERVAL 1 MONTH)
