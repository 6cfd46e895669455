-- Task ids created more than once within a tenant, counting distinct non-null creation times.
SELECT tenant, id, count(DISTINCT created_at) AS created_count, min(created_at) AS first_created,
       max(created_at) AS last_created
FROM task WHERE created_at IS NOT NULL
GROUP BY tenant, id HAVING count(DISTINCT created_at) > 1
