-- Each distinct task row with its JSON line: six keys in order, nulls kept, UTC times with six fraction digits.
WITH t AS (
  SELECT DISTINCT tenant, id, typ, state, created_at, not_before, inactive_since FROM task
)
SELECT tenant, id, created_at,
       '{"id":' || coalesce(to_json(id)::VARCHAR, 'null')
       || ',"typ":' || coalesce(to_json(typ)::VARCHAR, 'null')
       || ',"state":' || coalesce(to_json(state)::VARCHAR, 'null')
       || ',"created_at":' || coalesce('"' || strftime(timezone('UTC', created_at), '%Y-%m-%dT%H:%M:%S.%fZ') || '"', 'null')
       || ',"not_before":' || coalesce('"' || strftime(timezone('UTC', not_before), '%Y-%m-%dT%H:%M:%S.%fZ') || '"', 'null')
       || ',"inactive_since":' || coalesce('"' || strftime(timezone('UTC', inactive_since), '%Y-%m-%dT%H:%M:%S.%fZ') || '"', 'null')
       || '}' AS json
FROM t
