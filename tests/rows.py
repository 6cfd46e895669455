"""Small tables built by the tests, with the declared schemas.

The ids, tenants and times below are invented for the tests.
"""

from __future__ import annotations

import datetime as dt

from tasklake.sources.schemas import CREATE_REQUEST, LIST_REQUEST, QUEUE, TASK, TASK_CHANGE, TASK_REQUEST

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 7, 1, tzinfo=UTC)


def t(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def tid(n: int, millis: int = 1_760_000_000_000) -> str:
    """A lower-case 8-4-4-4-12 id that sorts with ``n``."""
    h = f"{millis:012x}{n:020x}"
    return f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"


def tasks(spark, rows):
    """rows: (tenant, id, typ, state, created_at, not_before, inactive_since)."""
    cols = ["id", "tenant", "typ", "state", "created_at", "not_before", "inactive_since"]
    data = [dict(zip(["tenant", "id", "typ", "state", "created_at", "not_before",
                      "inactive_since"], r)) for r in rows]
    return spark.createDataFrame([tuple(d[c] for c in cols) for d in data], TASK)


def queue(spark, rows):
    """rows: (tenant, task_id, task_created_at, not_before, queued_at, is_running, retries)."""
    cols = ["task_id", "tenant", "task_created_at", "not_before", "queued_at", "is_running",
            "retries"]
    data = [dict(zip(["tenant", "task_id", "task_created_at", "not_before", "queued_at",
                      "is_running", "retries"], r)) for r in rows]
    return spark.createDataFrame([tuple(d[c] for c in cols) for d in data], QUEUE)


def requests(spark, rows):
    """rows: (request_id, tenant, method, task_id, requested_at)."""
    return spark.createDataFrame(rows, TASK_REQUEST)


def create_requests(spark, rows):
    """rows: (request_id, tenant, received_at, body)."""
    return spark.createDataFrame(rows, CREATE_REQUEST)


def list_requests(spark, rows):
    """rows: (request_id, tenant, typ, state, anchor, per_page, requested_at)."""
    return spark.createDataFrame(rows, LIST_REQUEST)


def changes(spark, rows):
    """rows: (seq, tenant, id, operation, changed_at, old, new) with images as tuples."""
    return spark.createDataFrame(rows, TASK_CHANGE)


def empty_queue(spark):
    return spark.createDataFrame([], QUEUE)


def utc(value):
    """Collected timestamps come back naive in the (UTC) session zone; make them aware."""
    if isinstance(value, dt.datetime) and value.tzinfo is None:
        return value.replace(tzinfo=UTC)
    return value


def plan_text(df, mode: str = "formatted") -> str:
    """The physical plan as ``explain`` prints it."""
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), mode)
