-- Job keys (tenant, id, started_at) carried by more than one row.
SELECT tenant, id, started_at, count(*) AS rows FROM job GROUP BY ALL HAVING count(*) > 1
