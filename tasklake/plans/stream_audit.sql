-- One audit row per distinct seq of the change feed read as a stream: new image for I and U, old for D.
WITH c AS (
  SELECT * FROM task_change QUALIFY row_number() OVER (PARTITION BY seq ORDER BY changed_at) = 1
), i AS (
  SELECT *, CASE WHEN operation = 'D' THEN old ELSE new END AS img FROM c
)
SELECT seq, tenant, id, operation, changed_at AS executed_at, 'scheduler' AS userid,
       CAST(NULL AS VARCHAR) AS app,
       '{"id":' || coalesce(to_json(img.id)::VARCHAR, 'null')
       || ',"typ":' || coalesce(to_json(img.typ)::VARCHAR, 'null')
       || ',"state":' || coalesce(to_json(img.state)::VARCHAR, 'null')
       || ',"created_at":' || coalesce('"' || strftime(timezone('UTC', img.created_at), '%Y-%m-%dT%H:%M:%S.%fZ') || '"', 'null')
       || ',"not_before":' || coalesce('"' || strftime(timezone('UTC', img.not_before), '%Y-%m-%dT%H:%M:%S.%fZ') || '"', 'null')
       || ',"inactive_since":' || coalesce('"' || strftime(timezone('UTC', img.inactive_since), '%Y-%m-%dT%H:%M:%S.%fZ') || '"', 'null')
       || '}' AS data
FROM i
