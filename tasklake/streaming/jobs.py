"""Continuous versions of the ingest, enqueue, snapshot, audit and delete jobs.

Each job reads a table as a stream of Parquet files, applies the batch
operators to every micro-batch in ``foreachBatch`` and checkpoints its progress
under the lake root, so a restart resumes where it stopped. ``foreachBatch``
may replay a batch after a failure; every sink therefore skips keys it already
holds (``append_absent``) or writes a new version folder, and no watermark is
used: a late row is processed like any other, never dropped.

The ``(spark, source_dir)`` functions run the stream until the available input
is processed (``availableNow``) and return the sink as read back. The
``start_*`` functions take a trigger for long-running use, such as
``{"processingTime": "1 minute"}`` for the minute-by-minute snapshot refresh.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tasklake.functions.columns import DEFAULT_AS_OF, DEFAULT_PROTECTED, month_label, to_instant
from tasklake.operators import changes as ch
from tasklake.operators import ingest
from tasklake.operators import lifecycle as lc
from tasklake.operators import state as st
from tasklake.session import configure, lake_root
from tasklake.sources import sinks
from tasklake.sources.schemas import ENQUEUED, QUEUE_COLUMNS, SCHEMAS, TASK_AUDIT, TASK_COLUMNS
from tasklake.sources.tables import read_table

AVAILABLE_NOW = {"availableNow": True}
_S, _TS, _L = T.StringType(), T.TimestampType(), T.LongType()
CREATED_TASK = T.StructType(
    [T.StructField("request_id", _L)]
    + [f for f in SCHEMAS["task"].fields]
    + [T.StructField("month", _S)])
AUDITED = T.StructType(list(TASK_AUDIT.fields) + [T.StructField("month", _S)])
DELETE_LOG = T.StructType([T.StructField("tenant", _S), T.StructField("id", _S),
                           T.StructField("requested_at", _TS), T.StructField("request_id", _L),
                           T.StructField("month", _S)])
SNAPSHOT_VERSION = T.StructType(list(SCHEMAS["task"].fields) + [
    T.StructField("as_of", T.TimestampType()), T.StructField("version", T.StringType())])
SNAPSHOT_TENANTS = T.StructType([T.StructField("tenant", _S), T.StructField("version", _S)])
# A changed tenant's rows are dealt to this many groups.
TENANT_PARTS = 32


def file_stream(spark: SparkSession, name: str, path: str, glob: str | None = None,
                files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` under ``path``.

    ``glob`` selects files by name (by default every ``*.parquet``), so an
    export folder holding several tables can feed one of them.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("pathGlobFilter", glob or "*.parquet")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def _run(stream: DataFrame, handle, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    configure(stream.sparkSession)
    return (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or AVAILABLE_NOW)).start())


def finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- creation requests -> tasks ------------------------------------------------------

def start_create_tasks(stream: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Turn creation requests into task rows; rejects go to quarantine."""
    def handle(batch: DataFrame, epoch_id: int) -> None:
        tasks, rejected = ingest.split_judged(ingest.judge_requests(batch.dropDuplicates()).checkpoint())
        sinks.append_absent(rejected.withColumn("month", month_label(F.col("received_at"))),
                            f"{root}/quarantine/create_request", ["request_id"], ["month"], returning=False)
        sinks.append_absent(ingest.with_month(tasks), f"{root}/created_task", ["id"],
                            ["tenant", "month"], returning=False)
    return _run(stream, handle, f"{root}/_checkpoints/create_tasks", trigger)


def stream_create_tasks(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                        glob: str = "create_request.parquet",
                        files_per_trigger: int | None = None) -> DataFrame:
    """Task rows for every accepted creation request read as a stream."""
    configure(spark)
    root = lake_root(spark, source_dir, out_dir)
    stream = file_stream(spark, "create_request", source_dir, glob, files_per_trigger)
    finish(start_create_tasks(stream, root))
    cols = ["request_id", "tenant", "id", "typ", "state", "created_at", "not_before",
            "inactive_since"]
    return sinks.read_stored(spark, f"{root}/created_task", CREATED_TASK).select(*cols)


# --- arriving tasks -> queue rows ----------------------------------------------------

def start_enqueue(stream: DataFrame, queue: DataFrame, root: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Queue every arriving open task once per key, skipping keys already queued.

    The whole micro-batch is enqueued: a row held back by a limit would never
    arrive again. Rows are stored by the month their task was created in, and a
    batch is compared with these months only.
    """
    key = ["tenant", "task_id", "task_created_at"]

    def handle(batch: DataFrame, epoch_id: int) -> None:
        fresh = lc.insert_if_absent(lc.queue_candidates(batch), queue, key)
        rows = lc.as_queue_rows(fresh, F.current_timestamp()).withColumn("month", month_label(F.col("task_created_at")))
        sinks.append_absent(rows, f"{root}/enqueued", key, ["month"], returning=False)
    return _run(stream, handle, f"{root}/_checkpoints/enqueue", trigger)


def stream_enqueue(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                   glob: str = "task.parquet", files_per_trigger: int | None = None) -> DataFrame:
    """Queue rows for tasks read as a stream, against the stored queue table."""
    configure(spark)
    root = lake_root(spark, source_dir, out_dir)
    queue = read_table(spark, "queue", source_dir)
    stream = file_stream(spark, "task", source_dir, glob, files_per_trigger)
    finish(start_enqueue(stream, queue, root))
    return sinks.read_stored(spark, f"{root}/enqueued", ENQUEUED).select(*QUEUE_COLUMNS)


# --- change feed -> per-tenant snapshot ----------------------------------------------

def _snapshot_home(root: str, as_of) -> str:
    """The folder for the progress and the versions of one ``as_of``; None follows the clock."""
    return f"{root}/stream_snapshot_at/{'now' if as_of is None else f'{to_instant(as_of):%Y%m%dT%H%M%S%f}'}"


def _of_tenants(rows: DataFrame, id_col: str, changed: DataFrame) -> DataFrame:
    """The rows of the changed tenants.

    Each tenant is dealt to ``TENANT_PARTS`` groups by id, so that a big one does not
    go to one task when there are too many changed tenants for a broadcast.
    """
    parts = changed.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(TENANT_PARTS - 1))))
    dealt = rows.withColumn("_part", F.pmod(F.hash(id_col), F.lit(TENANT_PARTS)))
    return dealt.join(parts, ["tenant", "_part"], "left_semi").drop("_part")


def _tenant_versions(spark: SparkSession, home: str) -> DataFrame:
    """The current version of every tenant, from the newest list."""
    newest = sinks.latest_version(spark, f"{home}/tenants")
    return sinks.read_back(spark, newest, SNAPSHOT_TENANTS) if newest else spark.createDataFrame([], SNAPSHOT_TENANTS)


def start_snapshot(stream: DataFrame, source_dir: str, root: str, as_of=None,
                   cap: int | None = st.SNAPSHOT_CAP, trigger: dict | None = None) -> StreamingQuery:
    """Recompute the snapshot of every tenant that appears in a micro-batch.

    Every micro-batch opens the task and queue tables of ``source_dir`` anew and,
    without ``as_of``, takes the current time, so a long-running stream follows
    both. It first writes the changed tenants' snapshots as a new version folder,
    stamped with ``as_of``, and then a new list of all tenants with their current
    version. The newest list is what counts, also for a tenant whose version has no
    rows, and a version that was cut short is never read.
    """
    home = _snapshot_home(root, as_of)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        now = dt.datetime.now(dt.timezone.utc) if as_of is None else as_of
        changed = batch.select("tenant").distinct()
        task, queue = (read_table(batch.sparkSession, n, source_dir) for n in ("task", "queue"))
        version = f"v{epoch_id:012d}-{sinks.version_name()}"
        snap = st.snapshot(_of_tenants(task, "id", changed), _of_tenants(queue, "task_id", changed),
                           now, cap).select(*TASK_COLUMNS, st.as_of_col(now).alias("as_of"))
        (sinks.clustered(snap, ["tenant"]).sortWithinPartitions("tenant", "id")
         .write.mode("errorifexists").partitionBy("tenant")
         .parquet(f"{home}/rows/version={version}"))
        others = _tenant_versions(batch.sparkSession, home).join(changed, "tenant", "left_anti")
        sinks.write_version(others.unionByName(changed.withColumn("version", F.lit(version))).coalesce(1), f"{home}/tenants")
    return _run(stream, handle, f"{home}/_checkpoint", trigger)


def current_snapshot(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per tenant, the rows of its newest snapshot at ``as_of`` (None: of the running clock).

    Only version folders that are some tenant's newest are opened.
    """
    home = _snapshot_home(root, as_of)
    newest = _tenant_versions(spark, home)
    folders = [f"{home}/rows/version={r['version']}"
               for r in newest.select("version").distinct().collect()]
    paths = [folder for folder in folders if sinks.exists(spark, folder)]
    if not paths:
        return spark.createDataFrame([], SCHEMAS["task"]).select(*TASK_COLUMNS)
    rows = spark.read.schema(SNAPSHOT_VERSION).option("basePath", f"{home}/rows").parquet(*paths)
    return rows.join(newest, ["tenant", "version"], "left_semi").select(*TASK_COLUMNS)


def stream_snapshot(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                    out_dir: str | None = None, glob: str = "task_change.parquet",
                    files_per_trigger: int | None = None) -> DataFrame:
    """Snapshots at ``as_of`` of the tenants named by the change feed."""
    configure(spark)
    root = lake_root(spark, source_dir, out_dir)
    stream = file_stream(spark, "task_change", source_dir, glob, files_per_trigger)
    finish(start_snapshot(stream, source_dir, root, as_of))
    return current_snapshot(spark, root, as_of)


# --- change feed -> audit trail ------------------------------------------------------

def start_audit(stream: DataFrame, root: str, userid: str = "scheduler", app: str | None = None,
                trigger: dict | None = None) -> StreamingQuery:
    """Append one audit row per change; a replayed seq is never written twice."""
    def handle(batch: DataFrame, epoch_id: int) -> None:
        rows = ch.audit_rows(batch, userid, app).withColumn(
            "month", month_label(F.col("executed_at")))
        sinks.append_absent(rows, f"{root}/stream_audit", ["seq"], ["tenant", "month"],
                            returning=False)
    return _run(stream, handle, f"{root}/_checkpoints/audit", trigger)


def stream_audit(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                 glob: str = "task_change.parquet",
                 files_per_trigger: int | None = None) -> DataFrame:
    """The audit trail of the change feed read as a stream."""
    configure(spark)
    root = lake_root(spark, source_dir, out_dir)
    stream = file_stream(spark, "task_change", source_dir, glob, files_per_trigger)
    finish(start_audit(stream, root))
    return sinks.read_stored(spark, f"{root}/stream_audit", AUDITED).select(
        *TASK_AUDIT.fieldNames())


# --- delete requests -> soft deletes -------------------------------------------------

def start_delete_requests(stream: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Log the valid delete requests, to be judged by ``apply_delete_requests``.

    The log is keyed by (tenant, id, requested_at), so a replayed request adds
    nothing. No micro-batch reads the task table.
    """
    def handle(batch: DataFrame, epoch_id: int) -> None:
        asked = (lc.requested_ids(batch).where(F.col("valid"))
                 .groupBy("tenant", "id", "requested_at").agg(F.min("request_id").alias("request_id"))
                 .withColumn("month", month_label(F.col("requested_at"))))
        sinks.append_absent(asked, f"{root}/delete_requested", ["tenant", "id", "requested_at"],
                            ["month"], returning=False)
    return _run(stream, handle, f"{root}/_checkpoints/delete_requested", trigger)


def apply_delete_requests(task: DataFrame, queue: DataFrame, root: str, as_of,
                          protected=DEFAULT_PROTECTED) -> DataFrame:
    """Judge all logged requests at ``as_of`` and write the new task table as a version.

    Each eligible id is deleted at its earliest request. Returns the changed rows.
    """
    first = (sinks.read_stored(task.sparkSession, f"{root}/delete_requested", DELETE_LOG)
             .groupBy("tenant", "id").agg(F.min("requested_at").alias("deleted_at")))
    eligible = lc.deletion_facts(task, queue, as_of, protected, first).where(F.col("eligible"))
    deletions = eligible.select("tenant", "id").join(first, ["tenant", "id"]).checkpoint()
    table = sinks.save_version(lc.apply_deletions(task, deletions), f"{root}/task_stream_deleted",
                               sort_by=["id"])
    return table.join(deletions, ["tenant", "id"], "left_semi").select(*TASK_COLUMNS)


def stream_delete_requests(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                           protected=DEFAULT_PROTECTED, out_dir: str | None = None,
                           glob: str = "task_request.parquet",
                           files_per_trigger: int | None = None) -> DataFrame:
    """Soft deletes from delete requests read as a stream.

    When the stream has caught up, every logged request is judged against the
    stored task and queue tables; the rows that the requests changed are returned.
    """
    configure(spark)
    root = lake_root(spark, source_dir, out_dir)
    stream = file_stream(spark, "task_request", source_dir, glob, files_per_trigger)
    finish(start_delete_requests(stream, root))
    task, queue = (read_table(spark, n, source_dir) for n in ("task", "queue"))
    return apply_delete_requests(task, queue, root, as_of, protected)
