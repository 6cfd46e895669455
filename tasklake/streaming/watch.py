"""Streams whose results move with the clock: live task states and overdue tasks.

Both keep a few facts about each task (see ``folds``) and derive the result when it is read. A
state that changes only because time passes, or because the queue does, is therefore always
right, without a row having to arrive for it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tasklake.functions.columns import DEFAULT_AS_OF, ts
from tasklake.operators import changes as ch
from tasklake.operators.state import with_state
from tasklake.plans.changes import quarantine_changes
from tasklake.session import configure, lake_root
from tasklake.sources.live import tables_before
from tasklake.sources.schemas import IMAGE_COLUMNS, TASK_COLUMNS, TASK_IMAGE
from tasklake.sources.tables import read_table
from tasklake.streaming.folds import folded, start_folding
from tasklake.streaming.jobs import AVAILABLE_NOW, file_stream, finish

_S, _TS = T.StringType(), T.TimestampType()

# --- change feed -> live states ------------------------------------------------------

CHANGE_KEY = ["tenant", "k_id", "k_created_at"]
LAST_CHANGE = {"last": F.max}
CHANGE_FACTS = T.StructType([
    T.StructField("tenant", _S), T.StructField("k_id", _S), T.StructField("k_created_at", _TS),
    T.StructField("last", T.StructType([T.StructField("changed_at", _TS), T.StructField("seq", T.LongType()),
                                        T.StructField("operation", _S), T.StructField("row", TASK_IMAGE)]))])


def start_live_state(changes: DataFrame, root: str, trigger: dict | None = None):
    """Remember the last change of every task. Changes that name no task are quarantined."""
    def aside(batch: DataFrame) -> DataFrame:
        quarantine_changes(ch.split_unnamed(batch)[1], root)
        image = ch.change_image()
        # Changes without a task stay as facts of no task: they move the clock, too.
        key = {"k_id": image["id"], "k_created_at": F.when(image["id"].isNotNull(), image["created_at"])}
        return batch.withColumns(key).select(*CHANGE_KEY, F.struct("changed_at", "seq", "operation", F.col("new").alias("row")).alias("last"))

    return start_folding(changes, f"{root}/live_state", CHANGE_KEY, LAST_CHANGE, trigger or AVAILABLE_NOW, aside)


def live_states(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Every task that the changes read so far leave, with its state at the time of the latest of them.

    The queue is read as it is now, up to that time.
    """
    configure(spark)
    known = folded(spark, f"{root}/live_state", CHANGE_FACTS, CHANGE_KEY, LAST_CHANGE)
    micros = known.agg(F.unix_micros(F.max("last.changed_at"))).first()[0] or 0
    clock = dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=micros)
    as_of = ts(clock)
    tasks = (known.where(F.col("k_id").isNotNull() & (F.col("last.operation") != "D"))
             .select("tenant", *[F.col("last.row")[c].alias(c) for c in IMAGE_COLUMNS]).select(*TASK_COLUMNS))
    queue = tables_before(spark, source_dir, clock, root).read("queue")
    return with_state(tasks, queue.where(F.col("queued_at") <= as_of), as_of).select(*TASK_COLUMNS, as_of.alias("as_of"))


def stream_live_state(spark: SparkSession, source_dir: str, out_dir: str | None = None, glob: str = "task_change.parquet",
                      files_per_trigger: int | None = None) -> DataFrame:
    """The live state of every task in the change feed, read as a stream."""
    configure(spark)
    root = lake_root(spark, source_dir, out_dir)
    finish(start_live_state(file_stream(spark, "task_change", source_dir, glob, files_per_trigger), root))
    return live_states(spark, source_dir, root)


# --- queue and attempts -> overdue tasks -----------------------------------------------

TASK_KEY = ["tenant", "task_id"]
FIRST_TIMES = {"due_at": F.min, "started_at": F.min}
TIME_FACTS = T.StructType([T.StructField("tenant", _S), T.StructField("task_id", _S),
                           T.StructField("due_at", _TS), T.StructField("started_at", _TS)])


def start_overdue(queue: DataFrame, job: DataFrame, root: str, trigger: dict | None = None):
    """Remember when every queued task was first due and when its first attempt started."""
    none = F.lit(None).cast("timestamp")
    # A row without not_before is never due.
    due = F.when(F.col("not_before").isNotNull(), F.greatest("not_before", "queued_at"))
    facts = (queue.select(*TASK_KEY, due.alias("due_at"), none.alias("started_at"))
             .unionByName(job.select("tenant", F.col("task").alias("task_id"), none.alias("due_at"), "started_at")))
    return start_folding(facts, f"{root}/overdue", TASK_KEY, FIRST_TIMES, trigger or AVAILABLE_NOW)


def overdue_tasks(spark: SparkSession, source_dir: str, root: str, as_of=DEFAULT_AS_OF, grace_seconds: int = 3600) -> DataFrame:
    """Queued tasks that no worker had started ``grace_seconds`` after they were due.

    A task that was closed by then is not overdue. Can be read at any time while the streams
    run. An attempt in time that arrives late takes its task off the report.
    """
    configure(spark)
    deadline = F.col("due_at") + F.make_dt_interval(secs=F.lit(grace_seconds))
    known = (folded(spark, f"{root}/overdue", TIME_FACTS, TASK_KEY, FIRST_TIMES).withColumn("deadline", deadline)
             .where(F.col("deadline") <= ts(as_of)).where("started_at IS NULL OR started_at > deadline"))
    closed = (read_table(spark, "task", source_dir).where("inactive_since IS NOT NULL")
              .groupBy("tenant", F.col("id").alias("task_id")).agg(F.min("inactive_since").alias("closed_at")))
    return (known.join(closed, TASK_KEY, "left").where("closed_at IS NULL OR closed_at > deadline")
            .select(*TASK_KEY, "due_at", F.when(F.col("started_at") <= ts(as_of), F.col("started_at")).alias("started_at")))


def stream_overdue_tasks(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, grace_seconds: int = 3600,
                         out_dir: str | None = None, globs: tuple[str, str] = ("queue.parquet", "job.parquet"),
                         files_per_trigger: int | None = None) -> DataFrame:
    """Overdue tasks from the queue and the attempts, both read as streams."""
    configure(spark)
    root = lake_root(spark, source_dir, out_dir)
    queue, job = (file_stream(spark, name, source_dir, glob, files_per_trigger) for name, glob in zip(("queue", "job"), globs))
    finish(start_overdue(queue, job, root))
    return overdue_tasks(spark, source_dir, root, as_of, grace_seconds)
