-- Task rows for the distinct creation requests that pass every check, with their time-sortable ids.
WITH r AS (SELECT DISTINCT request_id, tenant, received_at,
                  CASE WHEN coalesce(json_valid(body), false) THEN body ELSE '0' END AS body
           FROM create_request),
p AS (
  SELECT request_id, tenant, received_at,
         json_type(body) = 'OBJECT' AS is_object,
         json_extract_string(body, '$.task_type') AS task_type,
         json_type(body, '$.not_before') AS nb_type,
         json_extract_string(body, '$.not_before') AS nb_text
  FROM r
), t AS (
  SELECT *, CASE WHEN nb_type = 'VARCHAR' AND regexp_full_match(nb_text,
              '[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?([Zz]|[+-][0-9]{2}:[0-9]{2})')
            THEN try_cast(upper(nb_text) AS TIMESTAMPTZ) END AS not_before,
         lower(lpad(hex(epoch_us(received_at) // 1000), 12, '0') || substr(md5(tenant), 1, 4)
               || lpad(hex(request_id), 16, '0')) AS h
  FROM p
)
SELECT request_id, tenant,
       substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4)
       || '-' || substr(h, 21, 12) AS id,
       task_type AS typ, CAST(NULL AS VARCHAR) AS state, received_at AS created_at, not_before,
       CAST(NULL AS TIMESTAMPTZ) AS inactive_since
FROM t
WHERE is_object AND task_type IN ('type_a', 'type_b', 'type_c')
  AND (nb_type IS NULL OR nb_type = 'NULL' OR not_before IS NOT NULL)
  AND (not_before IS NULL OR timezone('UTC', not_before) <= timezone('UTC', received_at) + INTERVAL 1 MONTH)
