-- Stored task rows of the tenant with the most rows (ties: the smallest name).
WITH top AS (SELECT tenant FROM task GROUP BY tenant ORDER BY count(*) DESC, tenant LIMIT 1)
SELECT t.tenant, t.id, t.typ, t.state, t.created_at, t.not_before, t.inactive_since
FROM task t JOIN top USING (tenant)
