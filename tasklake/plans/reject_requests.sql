-- Distinct creation requests that cannot become a task, with the first reason they fail.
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
  FROM p
), j AS (
  SELECT request_id, tenant,
         CASE WHEN NOT is_object THEN 'malformed'
              WHEN task_type IS NULL OR task_type NOT IN ('type_a', 'type_b', 'type_c') THEN 'task_type'
              WHEN nb_type IS NOT NULL AND nb_type <> 'NULL' AND not_before IS NULL THEN 'not_before'
              WHEN timezone('UTC', not_before) > timezone('UTC', received_at) + INTERVAL 1 MONTH THEN 'horizon'
         END AS reason
  FROM t
)
SELECT * FROM j WHERE reason IS NOT NULL
