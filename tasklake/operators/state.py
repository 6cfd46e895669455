"""The task-state view and the listing snapshot.

A task stores only final states (deleted, failed, done); open states come from
the queue at a point in time ``as_of``:

1. the stored state, when there is one;
2. ``running`` when the tenant has a queue row for the id that is running;
3. ``deferred`` when it is queued and the task's own ``not_before`` is
   strictly after ``as_of``;
4. ``pending`` when it is queued;
5. ``created`` otherwise.

Queue rows match on (tenant, id) alone, whatever their ``task_created_at``.
The queue is first reduced to one presence row per (tenant, id) with a partial
(map-side) aggregation, so the join never fans out and a hot id is collapsed
before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasklake.functions.columns import derived_state, ts
from tasklake.operators.ranking import top_k
from tasklake.sources.schemas import IMAGE_COLUMNS, TASK_COLUMNS

SNAPSHOT_CAP = 1000


def as_of_col(as_of) -> Column:
    return as_of if isinstance(as_of, Column) else ts(as_of)


def queue_presence(queue: DataFrame) -> DataFrame:
    """One row per (tenant, id) that has queue rows: ``queued`` and ``running``."""
    return (queue.groupBy("tenant", F.col("task_id").alias("id"))
            .agg(F.lit(True).alias("queued"), F.bool_or("is_running").alias("running")))


def with_state(tasks: DataFrame, queue: DataFrame, as_of, into: str = "state") -> DataFrame:
    """Derive the state at ``as_of`` into column ``into``.

    With the default ``into="state"`` the stored state is replaced; any other
    name keeps the stored state beside the derived one.
    """
    joined = tasks.join(queue_presence(queue), ["tenant", "id"], "left")
    derived = derived_state(as_of_col(as_of)).alias(into)
    if into == "state":
        return joined.select(*[derived if c == "state" else F.col(c) for c in tasks.columns])
    return joined.select(*[F.col(c) for c in tasks.columns], derived)


def task_states(task: DataFrame, queue: DataFrame, as_of) -> DataFrame:
    """The live state view: one row per distinct task row, state derived.

    Exact repeats count once (deduplicated map-side before the shuffle); ids
    created again with another ``created_at`` stay as separate rows, and a
    stored state outside the domain is kept as written.
    """
    return with_state(task.select(*TASK_COLUMNS).dropDuplicates(), queue, as_of)


def latest_tasks(task: DataFrame) -> DataFrame:
    """One row per (tenant, id): the row with the latest ``created_at``.

    A null ``created_at`` counts as oldest. Rows that tie on ``created_at``
    are ordered by their other columns (nulls lowest), so the choice is
    deterministic. One partial aggregation collapses copies map-side.
    """
    rest = ["created_at", "typ", "state", "not_before", "inactive_since"]
    row = F.struct(*[F.col(c) for c in rest])
    best = task.groupBy("tenant", "id").agg(F.max(row).alias("_r"))
    return best.select("tenant", "id", *[F.col(f"_r.{c}").alias(c) for c in rest]).select(
        *TASK_COLUMNS)


def latest_states(task: DataFrame, queue: DataFrame, as_of) -> DataFrame:
    """Latest row per (tenant, id) with its derived state."""
    return with_state(latest_tasks(task), queue, as_of)


def snapshot(task: DataFrame, queue: DataFrame, as_of, cap: int | None = SNAPSHOT_CAP) -> DataFrame:
    """The listing snapshot: per tenant every ``created`` row plus the ``cap``
    highest ids among the others (``cap=None`` keeps all).

    The ``created`` branch is unbounded and is never collected; the capped
    branch is a per-tenant top-k planned with a partial limit before the
    shuffle. Both branches share one scan-and-join through exchange reuse.
    """
    states = latest_states(task, queue, as_of)
    if cap is None:
        return states
    created = states.where(F.col("state") == "created")
    others = top_k(states.where(~(F.col("state") == "created")), ["tenant"],
                   [F.col("id").desc()], cap)
    return created.unionByName(others)


def image(prefix: str = "") -> Column:
    """The six-column row image of a task as a struct."""
    return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in IMAGE_COLUMNS])


def retest_deferred(snapshot: DataFrame, now, into: str = "state") -> DataFrame:
    """Re-test a stored snapshot's deferred rows at read time ``now``.

    A deferred task turns pending with the clock alone, with no new row to
    trigger a refresh, so a reader of an older snapshot compares ``not_before``
    with its own time: deferred rows due by ``now`` read as pending.
    """
    due = (F.col("state") == "deferred") & (F.col("not_before") <= as_of_col(now))
    return snapshot.withColumn(into, F.when(due, F.lit("pending")).otherwise(F.col("state")))
