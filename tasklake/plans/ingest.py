"""Jobs over raw task-creation requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasklake.functions.columns import month_label
from tasklake.operators import ingest
from tasklake.session import configure, lake_root
from tasklake.sources import sinks
from tasklake.sources.tables import read_table

TASK_ROW = ["request_id", "tenant", "id", "typ", "state", "created_at", "not_before",
            "inactive_since"]


def _requests(spark: SparkSession, source_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, "create_request", source_dir).dropDuplicates()


def parse_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct requests whose body parses, with the type and the due time in UTC."""
    return ingest.parse_requests(_requests(spark, source_dir)).select(
        "request_id", "tenant", "received_at", "task_type", "not_before")


def reject_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct requests that cannot become a task, with the first failing reason."""
    return ingest.reject_requests(_requests(spark, source_dir)).select(
        "request_id", "tenant", "reason")


def assign_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """A time-sortable task id for every distinct request."""
    return ingest.assign_ids(_requests(spark, source_dir)).select("request_id", "tenant", "id")


def store_tasks(tasks: DataFrame, rejected: DataFrame, root: str) -> DataFrame:
    """Quarantine rejects and append new tasks to the monthly task layout.

    Tasks are keyed by id, which is a function of the request, so a rerun or a
    retried request appends nothing twice. Returns the stored tasks.
    """
    sinks.append_absent(rejected.withColumn("month", month_label(F.col("received_at"))),
                        f"{root}/quarantine/create_request", ["request_id"], ["month"], returning=False)
    stored = sinks.append_absent(ingest.with_month(tasks), f"{root}/created_task", ["id"],
                                 ["tenant", "month"])
    return stored.select(*TASK_ROW)


def ingest_create_requests(spark: SparkSession, source_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Validated task rows with ids for accepted requests, appended by tenant and month.

    The judged requests are checkpointed once, so bodies are parsed once for
    both the tasks and the quarantine.
    """
    judged = ingest.judge_requests(_requests(spark, source_dir)).checkpoint(eager=True)
    tasks, rejected = ingest.split_judged(judged)
    return store_tasks(tasks, rejected, lake_root(spark, source_dir, out_dir))
