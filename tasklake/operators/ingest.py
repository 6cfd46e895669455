"""Task-creation requests: parse, validate, assign ids, build task rows.

A request body is JSON with a required ``task_type`` and an optional
``not_before``. Parsing stays JVM-side: a strict parser tells a JSON object
from anything else, ``from_json`` extracts both fields as text (so a
number or a bare date is never coerced into a time), and the due time must be
RFC 3339 with seconds and an offset before it is cast. Keys are
case-sensitive and unknown fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasklake.functions.columns import (RFC3339_PATTERN, TASK_TYPES, month_label,
                                        one_month_later, time_sortable_id)

BODY_FIELDS = "task_type STRING, not_before STRING"
OBJECT_SHAPE = r"(?s)^[ \t\r\n]*\{.*\}[ \t\r\n]*$"


def is_json_object() -> Column:
    """Whether ``body`` is exactly one JSON object, read strictly.

    The parser ignores what follows a value, so the body has to be the only
    element of an array and the only field of an object. An object may repeat a
    key; its last value counts.
    """
    strict = [F.try_parse_json(F.concat(F.lit(a), F.col("body"), F.lit(b))).isNotNull() for a, b in (("[", "]"), ('{"b":', "}"))]
    return F.coalesce(F.col("body").rlike(OBJECT_SHAPE) & strict[0] & strict[1], F.lit(False))


def instant(text: Column) -> Column:
    """The instant that an RFC 3339 time names, with any offset up to 23:59; null for impossible dates."""
    local = F.concat(F.regexp_replace(F.upper(text), r"(Z|[+-]\d{2}:\d{2})$", ""), F.lit("Z")).try_cast("timestamp")
    sign = F.when(F.substring(text, -6, 1) == "-", -1).otherwise(1)
    hours, minutes = (F.coalesce(F.regexp_extract(text, r"[+-](\d{2}):(\d{2})$", i).try_cast("int"), F.lit(0)) for i in (1, 2))
    offset = F.make_dt_interval(F.lit(0), sign * hours, sign * minutes)
    return F.when((hours <= 23) & (minutes <= 59), local - offset)


def judge_requests(requests: DataFrame) -> DataFrame:
    """Add ``task_type``, ``not_before`` (UTC instant) and the first ``reason``
    the request fails, null when it can become a task."""
    fields = F.from_json(F.col("body"), BODY_FIELDS)
    text = F.col("_nb_text")
    well_formed = F.coalesce(text.rlike(RFC3339_PATTERN), F.lit(False))
    parsed = (requests
              .withColumn("_is_object", is_json_object())
              .withColumn("_fields", fields)
              .withColumn("task_type", F.col("_fields.task_type"))
              .withColumn("_nb_text", F.col("_fields.not_before"))
              .withColumn("not_before", F.when(well_formed, instant(text))))
    bad_time = text.isNotNull() & F.col("not_before").isNull()
    reason = (F.when(~F.col("_is_object"), F.lit("malformed"))
              .when(~F.coalesce(F.col("task_type").isin(*TASK_TYPES), F.lit(False)),
                    F.lit("task_type"))
              .when(bad_time, F.lit("not_before"))
              .when(F.col("not_before") > one_month_later(F.col("received_at")), F.lit("horizon")))
    return parsed.withColumn("reason", reason).drop("_is_object", "_fields", "_nb_text")


def parse_requests(requests: DataFrame) -> DataFrame:
    """Requests whose body parses: type in the enum and a valid or absent due time.

    No horizon test here.
    """
    judged = judge_requests(requests)
    return judged.where(F.col("reason").isNull() | (F.col("reason") == "horizon")).drop("reason")


def reject_requests(requests: DataFrame) -> DataFrame:
    """Requests that cannot become a task, with the first reason they fail."""
    return judge_requests(requests).where(F.col("reason").isNotNull())


def assign_ids(requests: DataFrame) -> DataFrame:
    """Add a time-sortable ``id`` seeded by (tenant, request_id)."""
    return requests.withColumn("id", time_sortable_id(F.col("received_at"), F.col("tenant"),
                                                      F.col("request_id")))


def create_tasks(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New task rows for accepted requests, and the rejected requests.

    A task starts open: ``created_at`` is the request's arrival, ``state`` and
    ``inactive_since`` are null. Returns ``(tasks, rejected)``.
    """
    return split_judged(judge_requests(requests))


def split_judged(judged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Task rows and rejected requests from requests already judged."""
    tasks = assign_ids(judged.where(F.col("reason").isNull())).select(
        "request_id", "tenant", "id", F.col("task_type").alias("typ"),
        F.lit(None).cast("string").alias("state"), F.col("received_at").alias("created_at"),
        "not_before", F.lit(None).cast("timestamp").alias("inactive_since"))
    rejected = judged.where(F.col("reason").isNotNull()).select(
        "request_id", "tenant", "received_at", "body", "reason")
    return tasks, rejected


def with_month(tasks: DataFrame) -> DataFrame:
    return tasks.withColumn("month", month_label(F.col("created_at")))
