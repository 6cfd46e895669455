"""Jobs over the monthly layout: ranged scans, tenant scoping and month reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasklake.functions.columns import DEFAULT_AS_OF
from tasklake.operators.layout import months_to_provision, partition_report
from tasklake.session import configure
from tasklake.sources.schemas import SCHEMAS, TASK_COLUMNS
from tasklake.sources.tables import (created_between, read_monthly, read_table, scope_busiest_tenant,
                                     scope_tenant as scope)

# Stands for the busiest tenant; equal to no tenant's name.
BUSIEST = object()
RANGE_START = "2026-03-01T00:00:00Z"
RANGE_END = "2026-05-01T00:00:00Z"


def _read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, name, source_dir)


def read_table_range(spark: SparkSession, source_dir: str, start=RANGE_START,
                     end=RANGE_END, monthly_dir: str | None = None) -> DataFrame:
    """Stored task rows created in ``[start, end)``, repeats kept, typed as declared.

    With ``monthly_dir``, a version of the task table stored by tenant and month,
    rows come from there and folders of other months are never opened.
    """
    if monthly_dir:
        configure(spark)
        return read_monthly(spark, monthly_dir, SCHEMAS["task"], start, end).select(*TASK_COLUMNS)
    return created_between(_read(spark, source_dir, "task"), start, end).select(*TASK_COLUMNS)


def scope_tenant(spark: SparkSession, source_dir: str, tenant: str | None = BUSIEST) -> DataFrame:
    """Stored task rows of one tenant; by default the busiest; ``None`` keeps all."""
    task = _read(spark, source_dir, "task").select(*TASK_COLUMNS)
    if tenant is BUSIEST:
        return scope_busiest_tenant(task)
    return scope(task, tenant)


def partition_report_task(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each tenant's monthly task ranges by creation time, with row counts."""
    return partition_report(_read(spark, source_dir, "task"), "created_at")


def partition_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each tenant's monthly job ranges by start time, with row counts."""
    return partition_report(_read(spark, source_dir, "job"), "started_at")


def provision_months(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """For every registered tenant (each name once), the task and job months to
    provision: the month holding ``as_of`` and the next one."""
    names = _read(spark, source_dir, "tenant").select(F.col("name").alias("tenant")).distinct()
    return months_to_provision(names, as_of)
