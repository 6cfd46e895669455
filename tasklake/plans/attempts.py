"""Reports on job attempts and on how tasks ended."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasklake.functions.columns import DEFAULT_AS_OF, month_label
from tasklake.operators import attempts as at
from tasklake.session import configure, lake_root
from tasklake.sources import sinks
from tasklake.sources.schemas import SCHEMAS
from tasklake.sources.tables import read_monthly, read_table, table_path

DAYS_FROM = "2026-03-15T12:00:00Z"
DAYS_TO = "2026-05-10T00:00:00Z"


def peak_concurrency(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The most attempts of each tenant and day that ran at once: how many workers it needed."""
    configure(spark)
    return at.peak_concurrency(read_table(spark, "job", source_dir), as_of)


def audit_executions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tasks that were not processed once only, and not before their time."""
    configure(spark)
    return at.audit_executions(read_table(spark, "task", source_dir), read_table(spark, "job", source_dir))


def monthly_copy(spark: SparkSession, source_dir: str, name: str, time_col: str, out_dir: str | None = None) -> str:
    """The folder of an exported table stored by tenant and month; written when the export is new."""
    folder = f"{lake_root(spark, source_dir, out_dir)}/monthly/{name}/{sinks.fingerprint(spark, table_path(source_dir, name))}"
    stored = sinks.latest_version(spark, folder)
    if stored is None:
        rows = read_table(spark, name, source_dir).withColumn("month", month_label(F.col(time_col)))
        stored = sinks.write_version(rows, folder, ["tenant", "month"], ["id"])
    return stored


def outcomes_by_day(spark: SparkSession, source_dir: str, start=DAYS_FROM, end=DAYS_TO,
                    out_dir: str | None = None) -> DataFrame:
    """How the tasks created in ``[start, end)`` ended, by tenant, type and day, and their attempts.

    Only the months of the range are read from the stored tasks; an attempt may be of any month.
    """
    configure(spark)
    task = read_monthly(spark, monthly_copy(spark, source_dir, "task", "created_at", out_dir), SCHEMAS["task"], start, end)
    job = spark.read.schema(SCHEMAS["job"]).parquet(monthly_copy(spark, source_dir, "job", "started_at", out_dir))
    return at.outcomes_by_day(task, job)
