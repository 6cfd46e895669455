"""The month predicates of the database import cover every row exactly once.

No database is reachable in the tests, so the predicates are evaluated by
DuckDB over rows the test makes up.
"""

from __future__ import annotations

import duckdb

from tasklake.sources.jdbc import month_predicates


def test_predicates_partition_every_time_once():
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute("""CREATE TABLE t AS SELECT * FROM (VALUES
        (TIMESTAMPTZ '2026-10-31 23:59:59.999999+00'), (TIMESTAMPTZ '2026-11-01 00:00:00+00'),
        (TIMESTAMPTZ '2026-11-30 12:00:00+00'), (TIMESTAMPTZ '2026-12-31 23:59:59+00'),
        (TIMESTAMPTZ '2027-01-01 00:00:00+00'), (NULL)) AS v(created_at)""")
    preds = month_predicates("created_at", "2026-11-01T00:00:00Z", "2027-01-01T00:00:00Z")
    assert len(preds) == 4
    counts = [con.execute(f"SELECT count(*) FROM t WHERE {p}").fetchone()[0] for p in preds]
    assert counts == [2, 1, 1, 2]
    total = con.execute("SELECT count(*) FROM t WHERE " + " OR ".join(f"({p})" for p in preds))
    assert total.fetchone()[0] == 6


def test_bounds_within_a_month_read_no_row_twice():
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute("CREATE TABLE t AS SELECT unnest(generate_series(TIMESTAMPTZ '2026-10-20 00:00:00+00', "
                "TIMESTAMPTZ '2027-01-10 00:00:00+00', INTERVAL 1 DAY)) AS created_at")
    preds = month_predicates("created_at", "2026-11-15T00:00:00Z", "2026-12-10T00:00:00Z")
    assert sum(con.execute(f"SELECT count(*) FROM t WHERE {p}").fetchone()[0] for p in preds) == 83
