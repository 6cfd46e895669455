-- Each distinct task row labelled active while open, else with the year and quarter it became inactive.
WITH t AS (
  SELECT DISTINCT tenant, id, typ, state, created_at, not_before, inactive_since FROM task
)
SELECT *, CASE WHEN inactive_since IS NULL THEN 'active'
               ELSE CAST(year(timezone('UTC', inactive_since)) AS VARCHAR) || 'q'
                    || CAST(quarter(timezone('UTC', inactive_since)) AS VARCHAR) END AS archive
FROM t
