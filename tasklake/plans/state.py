"""Jobs over the live task-state view.

They read the tables as they stood at ``as_of``, with what earlier runs queued, started or
closed since the export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasklake.functions.columns import DEFAULT_AS_OF, OPEN_STATES
from tasklake.operators import state as st
from tasklake.operators.listing import filter_tasks as filter_states
from tasklake.operators.ranking import top_k
from tasklake.session import configure
from tasklake.sources.live import tables_before


def _task_queue(spark: SparkSession, source_dir: str, as_of, out_dir: str | None) -> tuple[DataFrame, DataFrame]:
    configure(spark)
    tables = tables_before(spark, source_dir, as_of, out_dir)
    return tables.read("task"), tables.read("queue")


def task_state(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Every distinct task row with its lifecycle state derived at ``as_of``."""
    task, queue = _task_queue(spark, source_dir, as_of, out_dir)
    return st.task_states(task, queue, as_of)


def project_tasks(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """The listing shape of the state view: tenant, id, type and derived state."""
    return task_state(spark, source_dir, as_of, out_dir).select("tenant", "id", "typ", "state")


def filter_tasks(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, typ="type_a",
                 state="pending", anchor=None, out_dir: str | None = None) -> DataFrame:
    """State-view rows matching every given filter (type, derived state, ids below anchor)."""
    return filter_states(task_state(spark, source_dir, as_of, out_dir), typ=typ, state=state, anchor=anchor)


def newest_pending_type_a(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                          k: int = 10, out_dir: str | None = None) -> DataFrame:
    """Per tenant, the ``k`` newest pending type_a tasks by id, ranked from 1.

    Uses the latest row per (tenant, id); the type filter applies to that row,
    so it sits above the aggregation. The per-tenant limit runs map-side first.
    """
    task, queue = _task_queue(spark, source_dir, as_of, out_dir)
    latest = st.latest_tasks(task).where(F.col("typ") == "type_a")
    pending = st.with_state(latest, queue, as_of).where(F.col("state") == "pending")
    ranked = top_k(pending, ["tenant"], [F.col("id").desc()], k, rank_col="rank")
    return ranked.select("tenant", "id", "typ", "state", "created_at", "not_before",
                         F.col("rank").cast("int").alias("rank"))


def task_state_counts(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Distinct task rows per tenant, type and derived state."""
    return (task_state(spark, source_dir, as_of, out_dir).groupBy("tenant", "typ", "state")
            .agg(F.count(F.lit(1)).alias("tasks")))


def tenant_backlog(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Per tenant with open work: counts per open state and the oldest open creation."""
    open_rows = task_state(spark, source_dir, as_of, out_dir).where(F.col("state").isin(*OPEN_STATES))
    counts = [F.count(F.when(F.col("state") == s, 1)).alias(s) for s in OPEN_STATES]
    return open_rows.groupBy("tenant").agg(*counts, F.min("created_at").alias("oldest_open"))
