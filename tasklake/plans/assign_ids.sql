-- A time-sortable id per distinct request: creation milliseconds, 4 hex digits of md5(tenant), the request id in hex.
WITH r AS (SELECT DISTINCT request_id, tenant, received_at FROM create_request),
h AS (
  SELECT request_id, tenant,
         lower(lpad(hex(epoch_us(received_at) // 1000), 12, '0') || substr(md5(tenant), 1, 4)
               || lpad(hex(request_id), 16, '0')) AS h
  FROM r
)
SELECT request_id, tenant,
       substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4)
       || '-' || substr(h, 21, 12) AS id
FROM h
