-- Each tenant's calendar months of job starts: label, half-open bounds and row count.
WITH m AS (SELECT tenant, date_trunc('month', timezone('UTC', started_at)) AS ms FROM job WHERE started_at IS NOT NULL)
SELECT tenant, strftime(ms, 'y%Ym%m') AS label, timezone('UTC', ms) AS range_start,
       timezone('UTC', ms + INTERVAL 1 MONTH) AS range_end, count(*) AS rows
FROM m GROUP BY tenant, ms
