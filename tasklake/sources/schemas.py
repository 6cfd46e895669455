"""Declared schemas of every table, so no read ever infers one.

Nullability is declared as the tables promise it; Spark reads Parquet columns
back as nullable anyway, so rules that depend on presence are checked as
queries (see ``operators.quality``).
"""

from __future__ import annotations

from pyspark.sql import types as T

S, TS, B, SH, L, I = (T.StringType(), T.TimestampType(), T.BooleanType(),
                      T.ShortType(), T.LongType(), T.IntegerType())


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The six columns of a task row image; tenant is carried beside it.
TASK_IMAGE = _struct(("id", S), ("typ", S), ("state", S), ("created_at", TS),
                     ("not_before", TS), ("inactive_since", TS))

TASK = _struct(("id", S), ("tenant", S), ("typ", S), ("state", S), ("created_at", TS),
               ("not_before", TS), ("inactive_since", TS))

QUEUE = _struct(("task_id", S), ("tenant", S), ("task_created_at", TS), ("not_before", TS),
                ("queued_at", TS), ("is_running", B), ("retries", SH))

JOB = _struct(("id", L), ("tenant", S), ("task", S), ("started_at", TS),
              ("finished_at", TS), ("state", S))

TENANT = _struct(("name", S), ("created_at", TS))

LEGACY_TASK = _struct(("id", S), ("tenant", S), ("typ", S), ("state", S), ("created_at", TS),
                      ("deleted_at", TS), ("not_before", TS))

CREATE_REQUEST = _struct(("request_id", L), ("tenant", S), ("received_at", TS), ("body", S))

TASK_REQUEST = _struct(("request_id", L), ("tenant", S), ("method", S), ("task_id", S),
                       ("requested_at", TS))

LIST_REQUEST = _struct(("request_id", L), ("tenant", S), ("typ", S), ("state", S),
                       ("anchor", S), ("per_page", I), ("requested_at", TS))

TASK_CHANGE = T.StructType([
    T.StructField("seq", L), T.StructField("tenant", S), T.StructField("id", S),
    T.StructField("operation", S), T.StructField("changed_at", TS),
    T.StructField("old", TASK_IMAGE), T.StructField("new", TASK_IMAGE),
])

TASK_AUDIT = _struct(("seq", L), ("tenant", S), ("id", S), ("operation", S),
                     ("executed_at", TS), ("userid", S), ("app", S), ("data", S))

SCHEMAS: dict[str, T.StructType] = {
    "task": TASK, "queue": QUEUE, "job": JOB, "tenant": TENANT, "legacy_task": LEGACY_TASK,
    "create_request": CREATE_REQUEST, "task_request": TASK_REQUEST,
    "list_request": LIST_REQUEST, "task_change": TASK_CHANGE, "task_audit": TASK_AUDIT,
}

TASK_COLUMNS = ["tenant", "id", "typ", "state", "created_at", "not_before", "inactive_since"]
QUEUE_COLUMNS = ["tenant", "task_id", "task_created_at", "not_before", "queued_at",
                 "is_running", "retries"]
JOB_COLUMNS = ["tenant", "id", "task", "started_at", "finished_at", "state"]
IMAGE_COLUMNS = [f.name for f in TASK_IMAGE.fields]

# Queue rows that the enqueueing stream adds, stored by the month the task was created in.
ENQUEUED = T.StructType([SCHEMAS["queue"][c] for c in QUEUE_COLUMNS] + [T.StructField("month", S, True)])
