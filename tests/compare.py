"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter

import duckdb

TABLES = ["tenant", "task", "queue", "job", "legacy_task", "create_request", "task_request",
          "list_request", "task_change"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).isoformat()
    if isinstance(v, dict):
        return json.dumps({k: _norm(x) for k, x in v.items()}, sort_keys=True)
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=False))
    if isinstance(v, (list, tuple)):
        return json.dumps([_norm(x) for x in v])
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def assert_same(df, con, sql: str) -> int:
    """The two results hold the same rows (as a multiset) under the same columns."""
    cols, expected = duck_rows(con, sql)
    assert df.columns == cols, (df.columns, cols)
    got = spark_rows(df)
    ce, cg = Counter(expected), Counter(got)
    missing, extra = ce - cg, cg - ce
    assert not missing and not extra, (
        f"{len(got)} rows vs {len(expected)} expected; "
        f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}")
    return len(got)
