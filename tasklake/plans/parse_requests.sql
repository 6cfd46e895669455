-- Distinct creation requests whose body is a JSON object with a known task_type and a valid or absent due time.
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
            THEN try_cast(upper(nb_text) AS TIMESTAMPTZ) END AS not_before
  FROM p WHERE is_object
)
SELECT request_id, tenant, received_at, task_type, not_before FROM t
WHERE task_type IN ('type_a', 'type_b', 'type_c')
  AND (nb_type IS NULL OR nb_type = 'NULL' OR not_before IS NOT NULL)
