"""Validation jobs: row rules, key and reference checks, export loading.

The loaders read an export with its declared schema, judge every distinct row,
write the accepted rows to the lake and the refused rows, with the names of the
rules they break, to a review table. Warnings never refuse a row; warned rows
are written to the same review table under their own verdict.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasklake.functions.columns import month_label
from tasklake.operators import quality as qa
from tasklake.session import configure, lake_root
from tasklake.sources import sinks
from tasklake.sources.schemas import JOB_COLUMNS, QUEUE_COLUMNS, TASK_COLUMNS
from tasklake.sources.tables import read_table

PROVISIONED_ON = "2026-06-15T00:00:00Z"


def _read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, name, source_dir)


def check_task_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct task rows breaking a rule, with error and warning names in rule order."""
    task = _read(spark, source_dir, "task").select(*TASK_COLUMNS).dropDuplicates()
    return qa.check_rows(task, qa.task_errors(), qa.task_warnings())


def check_queue_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct queue rows breaking a rule, with the rule names in order."""
    queue = _read(spark, source_dir, "queue").select(*QUEUE_COLUMNS).dropDuplicates()
    return qa.check_rows(queue, qa.queue_errors())


def check_job_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct job rows breaking a rule, with error and warning names in rule order."""
    job = _read(spark, source_dir, "job").select(*JOB_COLUMNS).dropDuplicates()
    return qa.check_rows(job, qa.job_errors(), qa.job_warnings())


def check_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct queue rows whose (tenant, task_id, task_created_at) names no task."""
    queue = _read(spark, source_dir, "queue").select(*QUEUE_COLUMNS).dropDuplicates()
    task = read_table(spark, "task", source_dir)
    return qa.check_references(queue, task, [("tenant", "tenant"), ("task_id", "id"),
                                             ("task_created_at", "created_at")])


def check_tenant_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of task, queue and job per tenant value missing from the registry."""
    configure(spark)
    tables = {n: read_table(spark, n, source_dir) for n in ("task", "queue", "job")}
    return qa.unregistered_tenants(tables, read_table(spark, "tenant", source_dir))


def check_coverage_task(spark: SparkSession, source_dir: str,
                        provisioned_on=PROVISIONED_ON) -> DataFrame:
    """Task rows per tenant and creation month outside the provisioned months."""
    return qa.check_coverage(_read(spark, source_dir, "task"), "created_at", provisioned_on)


def check_coverage_job(spark: SparkSession, source_dir: str,
                       provisioned_on=PROVISIONED_ON) -> DataFrame:
    """Job rows per tenant and start month outside the provisioned months."""
    return qa.check_coverage(_read(spark, source_dir, "job"), "started_at", provisioned_on)


def check_unique_task(spark: SparkSession, source_dir: str) -> DataFrame:
    return qa.check_unique(_read(spark, source_dir, "task"), ["tenant", "id", "created_at"])


def check_unique_queue(spark: SparkSession, source_dir: str) -> DataFrame:
    return qa.check_unique(_read(spark, source_dir, "queue"),
                           ["tenant", "task_id", "task_created_at"])


def check_unique_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return qa.check_unique(_read(spark, source_dir, "job"), ["tenant", "id", "started_at"])


def check_unique_tenant(spark: SparkSession, source_dir: str) -> DataFrame:
    return qa.check_unique(_read(spark, source_dir, "tenant"), ["name"])


def _judge(rows: DataFrame, errors, warnings=None) -> DataFrame:
    """Rows of ``distinct_by_key`` with their errors (repeated keys included) and warnings."""
    judged = qa.check_rows(rows, [*errors, ("repeated_key", F.col("repeated_key"))], warnings, only_broken=False)
    return judged.drop("repeated_key")


def _load(judged: DataFrame, columns: list[str], root: str, table: str,
          partition_by: list[str] | None, sort_by: list[str]) -> DataFrame:
    """Write refused and warned rows for review and accepted rows to the lake.

    The review table holds refused rows (``verdict`` = refused, with the
    rules they break) and accepted rows with warnings (``verdict`` = warned).
    The judged rows are checkpointed once to the shared folder, so the two
    writes read them back instead of recomputing the plan.
    """
    judged = judged.checkpoint(eager=True)
    verdict = F.when(F.size("errors") > 0, F.lit("refused"))
    if "warnings" in judged.columns:
        verdict = verdict.when(F.size("warnings") > 0, F.lit("warned"))
    review = judged.withColumn("verdict", verdict).where(F.col("verdict").isNotNull())
    sinks.save_version(review, f"{root}/review/{table}", ["verdict"])
    accepted = judged.where(F.size("errors") == 0).select(*columns)
    return sinks.save_version(accepted, f"{root}/{table}", partition_by,
                              sort_by=sort_by).select(*columns)


def load_task_exports(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accepted distinct task rows with their month, written by tenant and month."""
    task = qa.distinct_by_key(_read(spark, source_dir, "task").select(*TASK_COLUMNS), ["tenant", "id", "created_at"])
    judged = _judge(task, qa.task_errors(), qa.task_warnings())
    judged = judged.withColumn("month", month_label(F.col("created_at")))
    return _load(judged, TASK_COLUMNS + ["month"], lake_root(spark, source_dir, out_dir),
                 "task", ["tenant", "month"], ["id"])


def load_queue_exports(spark: SparkSession, source_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """Accepted distinct queue rows (rules, key and task reference), as a new version."""
    key = ["tenant", "task_id", "task_created_at"]
    queue = qa.distinct_by_key(_read(spark, source_dir, "queue").select(*QUEUE_COLUMNS), key)
    task = read_table(spark, "task", source_dir)
    keys = task.select("tenant", F.col("id").alias("task_id"),
                       F.col("created_at").alias("task_created_at")).distinct()
    linked = queue.join(keys.withColumn("has_task", F.lit(True)), key, "left")
    errors = qa.queue_errors() + [("task_reference", F.col("has_task").isNull())]
    judged = _judge(linked, errors)
    return _load(judged.drop("has_task"), QUEUE_COLUMNS, lake_root(spark, source_dir, out_dir),
                 "queue", None, ["tenant", "task_id"])


def load_job_exports(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accepted distinct job rows with their start month, written by tenant and month."""
    job = qa.distinct_by_key(_read(spark, source_dir, "job").select(*JOB_COLUMNS), ["tenant", "id", "started_at"])
    judged = _judge(job, qa.job_errors(), qa.job_warnings())
    judged = judged.withColumn("month", month_label(F.col("started_at")))
    return _load(judged, JOB_COLUMNS + ["month"], lake_root(spark, source_dir, out_dir),
                 "job", ["tenant", "month"], ["started_at"])


def check_job_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct job rows whose task id names no task of the same tenant.

    The scheduler enforces no reference from an attempt to its task, so
    attempts can outlive or precede their task rows.
    """
    job = _read(spark, source_dir, "job").select(*JOB_COLUMNS).dropDuplicates()
    task = read_table(spark, "task", source_dir)
    return qa.check_references(job, task, [("tenant", "tenant"), ("task", "id")])
