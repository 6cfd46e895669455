-- Task keys (tenant, id, created_at) carried by more than one row.
SELECT tenant, id, created_at, count(*) AS rows FROM task GROUP BY ALL HAVING count(*) > 1
