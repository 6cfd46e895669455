-- Task rows per tenant and creation month outside June and July 2026 (provisioned on 2026-06-15).
SELECT tenant, strftime(timezone('UTC', created_at), 'y%Ym%m') AS label, count(*) AS rows
FROM task
WHERE created_at IS NULL OR strftime(timezone('UTC', created_at), 'y%Ym%m') NOT IN ('y2026m06', 'y2026m07')
GROUP BY ALL
