-- Tenant names carried by more than one registry row.
SELECT name, count(*) AS rows FROM tenant GROUP BY ALL HAVING count(*) > 1
