"""Jobs over change feeds, exports and first-generation rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tasklake.functions.columns import DEFAULT_AS_OF, month_label
from tasklake.operators import changes as ch
from tasklake.session import configure, lake_root
from tasklake.sources import sinks
from tasklake.sources.schemas import TASK_AUDIT, TASK_COLUMNS, TASK_IMAGE
from tasklake.sources.tables import read_table

ARCHIVED = TASK_COLUMNS + ["archive"]
UNDO_SINCE = "2026-06-15T00:00:00Z"
LEGACY_DOMAIN = ("pending", "deleted", "running", "failed", "done")


def _read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, name, source_dir)


def distinct_tasks(spark: SparkSession, source_dir: str) -> DataFrame:
    """One copy of every distinct task row (all seven columns, nulls equal)."""
    return _read(spark, source_dir, "task").select(*TASK_COLUMNS).dropDuplicates()


def quarantine_changes(unnamed: DataFrame, root: str) -> None:
    """Keep changes that name no task for review, once per ``seq``, by the month they happened in."""
    sinks.append_absent(unnamed.withColumn("month", month_label(F.col("changed_at"))),
                        f"{root}/quarantine/task_change", ["seq"], ["month"], returning=False)


def apply_task_changes(spark: SparkSession, source_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """The task table with the change feed merged in, written as a new version.

    Changes that name no task go to the lake's ``quarantine/task_change``.
    """
    task = _read(spark, source_dir, "task")
    root = lake_root(spark, source_dir, out_dir)
    named, unnamed = ch.split_unnamed(read_table(spark, "task_change", source_dir))
    quarantine_changes(unnamed, root)
    return sinks.save_version(ch.apply_changes(task, named), f"{root}/task_merged")


def write_audit_trail(spark: SparkSession, source_dir: str, userid: str = "scheduler",
                      app: str | None = None, out_dir: str | None = None) -> DataFrame:
    """One audit row per distinct change, appended by tenant and month.

    Rows are keyed by ``seq``: a seq already stored is not written again.
    """
    rows = ch.audit_rows(_read(spark, source_dir, "task_change"), userid, app)
    rows = rows.withColumn("month", month_label(F.col("executed_at")))
    stored = sinks.append_absent(rows, f"{lake_root(spark, source_dir, out_dir)}/task_audit",
                                 ["seq"], ["tenant", "month"])
    return stored.select(*TASK_AUDIT.fieldNames())


def export_json(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct task rows written as JSON lines under tenant folders.

    Returns what the files hold, parsed back: tenant, id, created_at and the
    JSON text of each line.
    """
    rows = ch.task_json(_read(spark, source_dir, "task").select(*TASK_COLUMNS).dropDuplicates())
    path = f"{lake_root(spark, source_dir, out_dir)}/task_json/{sinks.version_name()}"
    sinks.clustered(rows, ["tenant"]).select("tenant", "json").write.partitionBy(
        "tenant").text(path)
    back = spark.read.schema(T.StructType([T.StructField("value", T.StringType()),
                                           T.StructField("tenant", T.StringType())])).text(path)
    fields = F.from_json("value", TASK_IMAGE, {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSX"})
    return back.select("tenant", fields["id"].alias("id"),
                       fields["created_at"].alias("created_at"), F.col("value").alias("json"))


def split_archive(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct task rows labelled active or by closing quarter, written by tenant and label."""
    rows = _read(spark, source_dir, "task").select(*TASK_COLUMNS).dropDuplicates()
    labelled = rows.withColumn("archive", ch.archive_label())
    return sinks.save_version(labelled, f"{lake_root(spark, source_dir, out_dir)}/task_archive",
                              ["tenant", "archive"]).select(*ARCHIVED)


def migrate_legacy_tasks(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                         out_dir: str | None = None) -> DataFrame:
    """First-generation rows converted to live columns, written by tenant and period."""
    legacy = _read(spark, source_dir, "legacy_task").dropDuplicates()
    live = ch.backfill_legacy(legacy, as_of).withColumn("archive", ch.archive_label())
    return sinks.save_version(live, f"{lake_root(spark, source_dir, out_dir)}/legacy_migrated",
                              ["tenant", "archive"]).select(*ARCHIVED)


def remap_states(spark: SparkSession, source_dir: str, mapping: dict[str, str] | None = None,
                 domain=LEGACY_DOMAIN) -> DataFrame:
    """Legacy states rewritten through ``mapping``; rows outside ``domain`` flagged."""
    legacy = _read(spark, source_dir, "legacy_task").dropDuplicates()
    return ch.remap_states(legacy, mapping or {}, domain)


def task_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of every task in the change feed, with the time it was valid."""
    return ch.task_history(_read(spark, source_dir, "task_change"))


def reconcile_change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tasks whose rows are not what the change feed says they should be."""
    return ch.reconcile(_read(spark, source_dir, "task"), read_table(spark, "task_change", source_dir))


def undo_task_changes(spark: SparkSession, source_dir: str, since=UNDO_SINCE, out_dir: str | None = None) -> DataFrame:
    """The task table without the changes recorded since a faulty run, written as a new version.

    Changes that cannot be undone go to the lake's ``quarantine/task_change``.
    """
    root = lake_root(spark, source_dir, out_dir)
    restored, unclear = ch.undo_changes(_read(spark, source_dir, "task"), read_table(spark, "task_change", source_dir), since)
    quarantine_changes(unclear, root)
    return sinks.save_version(restored, f"{root}/task_restored")
