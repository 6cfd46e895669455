"""Column expressions for the task model.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Times are UTC instants; the jobs fix the session zone to UTC
(``tasklake.session.configure``) because month arithmetic and formatting follow
the session zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Task types accepted by the API.
TASK_TYPES = ("type_a", "type_b", "type_c")
# States a task row may store: only final states are stored.
FINAL_STATES = ("deleted", "failed", "done")
# States a job attempt may store.
JOB_STATES = ("failed", "done")
# Derived states of open tasks, in the order the rules try them.
OPEN_STATES = ("created", "pending", "deferred", "running")
# State words the list API accepts as a filter ("processing" is the API's
# name for a running task; the state view itself says "running").
LIST_STATES = ("created", "pending", "deferred", "deleted", "processing", "failed", "done")
# States a delete request may not touch unless the caller says otherwise.
DEFAULT_PROTECTED = ("processing",)

# A task id as the API accepts it: 8-4-4-4-12 hex digits, any case.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"
# An RFC 3339 date-time with seconds and an offset (Z or +hh:mm / -hh:mm).
RFC3339_PATTERN = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt][0-9]{2}:[0-9]{2}:[0-9]{2}"
                   r"(\.[0-9]+)?([Zz]|[+-][0-9]{2}:[0-9]{2})$")
# Month label of a monthly range, e.g. y2026m03.
MONTH_LABEL_FORMAT = "'y'yyyy'm'MM"
# Timestamp text in JSON output: UTC, six fraction digits always.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"

DEFAULT_AS_OF = "2026-07-01T00:00:00Z"


def to_instant(value: str | dt.datetime) -> dt.datetime:
    """A timezone-aware UTC datetime from ISO text or a datetime (naive = UTC)."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def ts(value: str | dt.datetime) -> Column:
    """A timestamp literal for an instant; independent of the session zone."""
    return F.lit(to_instant(value))


def one_month_later(col: Column) -> Column:
    """The same time of day one calendar month later, clamped at month end."""
    return col + F.make_ym_interval(F.lit(0), F.lit(1))


def month_start(col: Column) -> Column:
    return F.date_trunc("month", col)


def month_label(col: Column) -> Column:
    """y2026m03 for any time in March 2026; null for a null time."""
    return F.date_format(col, MONTH_LABEL_FORMAT)


def quarter_label(col: Column) -> Column:
    """2026q2 for any time in April to June 2026; null for a null time."""
    return F.concat(F.year(col).cast("string"), F.lit("q"), F.quarter(col).cast("string"))


def is_uuid(col: Column) -> Column:
    """True when the text is an 8-4-4-4-12 hex id (any case, nothing around)."""
    return F.coalesce(col.rlike(UUID_PATTERN), F.lit(False))


def derived_state(as_of: Column) -> Column:
    """The lifecycle state of a task row joined to its queue presence.

    Expects the task's ``state`` and ``not_before`` and the presence columns
    ``queued`` (true when the tenant has a queue row for the id) and
    ``running`` (true when any of those rows is running). The first rule that
    applies wins: the stored final state, then running, deferred (the task's
    own ``not_before`` strictly after ``as_of``), pending, and created.
    """
    queued = F.coalesce(F.col("queued"), F.lit(False))
    return (F.when(F.col("state").isNotNull(), F.col("state"))
            .when(queued & F.coalesce(F.col("running"), F.lit(False)), F.lit("running"))
            .when(queued & (F.col("not_before") > as_of), F.lit("deferred"))
            .when(queued, F.lit("pending"))
            .otherwise(F.lit("created")))


def time_sortable_id(time_col: Column, salt_col: Column, seq_col: Column) -> Column:
    """A lower-case 8-4-4-4-12 hex id that sorts by time.

    The first 12 hex digits are the epoch milliseconds of ``time_col``
    (truncated); the other 20 derive from the request key: 4 digits of the MD5
    of ``salt_col`` (the tenant), then ``seq_col`` (a bigint request id) as 16
    hex digits. Distinct request ids therefore give distinct ids exactly, and a
    rerun, a retry or another partitioning gives the same id.
    """
    millis = F.lpad(F.hex(F.unix_millis(time_col)), 12, "0")
    salt = F.substring(F.md5(F.coalesce(salt_col, F.lit(""))), 1, 4)
    seq = F.lpad(F.hex(seq_col.cast("bigint")), 16, "0")
    h = F.lower(F.concat(millis, salt, seq))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def image_json(image: Column) -> Column:
    """JSON text of a task row image: nulls kept, times as UTC with microseconds."""
    return F.to_json(image, {"ignoreNullFields": "false",
                             "timestampFormat": JSON_TIMESTAMP_FORMAT,
                             "timeZone": "UTC"})


def rule_names(*rules: tuple[str, Column]) -> Column:
    """The names of the broken rules, in the order given.

    Each rule is ``(name, broken)``; a rule whose test is null passes.
    """
    return F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules]))
