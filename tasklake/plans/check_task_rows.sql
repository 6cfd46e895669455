-- Distinct task rows breaking a rule: errors and warnings named in rule order.
WITH t AS (
  SELECT DISTINCT tenant, id, typ, state, created_at, not_before, inactive_since FROM task
), j AS (
  SELECT *,
    list_filter([CASE WHEN id IS NULL THEN 'id_null' END,
                 CASE WHEN typ IS NULL THEN 'typ_null' END,
                 CASE WHEN created_at IS NULL THEN 'created_at_null' END,
                 CASE WHEN typ NOT IN ('type_a', 'type_b', 'type_c') THEN 'typ_check' END,
                 CASE WHEN timezone('UTC', not_before) > timezone('UTC', created_at) + INTERVAL 1 MONTH
                      THEN 'not_before_check' END], lambda x: x IS NOT NULL) AS errors,
    list_filter([CASE WHEN state NOT IN ('deleted', 'failed', 'done') THEN 'state_domain' END],
                lambda x: x IS NOT NULL) AS warnings
  FROM t
)
SELECT * FROM j WHERE len(errors) > 0 OR len(warnings) > 0
