-- For every registered tenant, task and job months to provision at 2026-07-01: July and August 2026.
WITH n AS (SELECT DISTINCT name AS tenant FROM tenant),
m AS (SELECT * FROM (VALUES ('task', 'y2026m07', TIMESTAMPTZ '2026-07-01 00:00:00+00', TIMESTAMPTZ '2026-08-01 00:00:00+00'),
                            ('task', 'y2026m08', TIMESTAMPTZ '2026-08-01 00:00:00+00', TIMESTAMPTZ '2026-09-01 00:00:00+00'),
                            ('job', 'y2026m07', TIMESTAMPTZ '2026-07-01 00:00:00+00', TIMESTAMPTZ '2026-08-01 00:00:00+00'),
                            ('job', 'y2026m08', TIMESTAMPTZ '2026-08-01 00:00:00+00', TIMESTAMPTZ '2026-09-01 00:00:00+00'))
      AS v(table_name, label, range_start, range_end))
SELECT n.tenant, m.table_name, m.label, m.range_start, m.range_end FROM n, m
