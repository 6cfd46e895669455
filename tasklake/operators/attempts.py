"""Operators on job attempts: which tasks to start, and how attempts went."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tasklake.operators.ranking import group_positions
from tasklake.operators.state import as_of_col
from tasklake.sources.schemas import JOB_COLUMNS, TASK_COLUMNS


def startable_tasks(task: DataFrame, queue: DataFrame, as_of) -> DataFrame:
    """(tenant, task_id) of open tasks with a queue row due by ``as_of`` and none running."""
    ready = (queue.groupBy("tenant", "task_id")
             .agg(F.bool_or("is_running").alias("running"), F.min("not_before").alias("due"))
             .where(~F.col("running") & (F.col("due") <= as_of_col(as_of))))
    open_tasks = task.where(F.col("state").isNull()).select("tenant", F.col("id").alias("task_id")).distinct()
    return ready.select("tenant", "task_id").join(open_tasks, ["tenant", "task_id"], "left_semi")


def new_attempts(started: DataFrame, job: DataFrame, as_of) -> DataFrame:
    """One job row for each started task, numbered on from its tenant's greatest id.

    The numbers follow the task ids, so the same tasks get the same numbers again. They come
    from positions counted in many tasks, also within one tenant.
    """
    last = job.groupBy("tenant").agg(F.max("id").alias("last"))
    placed = group_positions(started, ["tenant"], ["task_id"], "place").join(last, "tenant", "left")
    return placed.select("tenant", (F.greatest(F.coalesce("last", F.lit(0)), F.lit(0)) + F.col("place")).alias("id"),
                         F.col("task_id").alias("task"), as_of_col(as_of).alias("started_at"),
                         F.lit(None).cast("timestamp").alias("finished_at"), F.lit(None).cast("string").alias("state"))


def judged_attempts(task: DataFrame, queue: DataFrame, job: DataFrame, as_of, timeout_seconds: int,
                    max_attempts: int) -> DataFrame:
    """``outcome``, ``attempts`` and ``lost`` of each running task whose last attempt is over.

    A task is judged if one of its queue rows is running and it has a row without a stored
    state. It is ``done`` if an attempt is; else nothing is said while one is under way; else it
    has ``failed`` for good after ``max_attempts``, and before that it is to ``retry``. An
    unfinished attempt that started at least ``timeout_seconds`` ago is lost.
    """
    running = queue.where("is_running").select("tenant", F.col("task_id").alias("id")).distinct()
    open_tasks = task.where(F.col("state").isNull()).select("tenant", "id").distinct()
    judged = running.join(open_tasks, ["tenant", "id"], "left_semi")
    unfinished = F.col("state").isNull()
    late = F.col("started_at") <= as_of_col(as_of) - F.make_dt_interval(secs=F.lit(timeout_seconds))
    tries = (job.select(*JOB_COLUMNS).dropDuplicates().groupBy("tenant", F.col("task").alias("id"))
             .agg(F.count("*").alias("attempts"), F.count_if(unfinished & late).alias("lost"),
                  F.count_if(unfinished & ~late).alias("under_way"), F.count_if(F.col("state") == "done").alias("done")))
    counted = judged.join(tries, ["tenant", "id"], "left").na.fill(0, ["attempts", "lost", "under_way", "done"])
    outcome = (F.when(F.col("done") > 0, "done").when(F.col("under_way") > 0, None)
               .when(F.col("attempts") >= max_attempts, "failed").otherwise("retry"))
    return (counted.select("tenant", "id", outcome.alias("outcome"), "attempts", "lost")
            .where(F.col("outcome").isNotNull()))


def peak_concurrency(job: DataFrame, as_of) -> DataFrame:
    """Per tenant and day, the most attempts that ran at once and the first instant with so many.

    Starts and ends are changes of a running number. They are summed up by instant, then by
    hour; the hours' sums say how many attempts ran when an hour began. So each hour of a tenant
    is counted on its own, and a busy tenant spreads over many tasks. Every midnight while
    attempts of a tenant ran counts as an instant, for days on which none starts or ends.
    """
    end = F.least(F.coalesce("finished_at", as_of_col(as_of)), as_of_col(as_of))
    runs = (job.select(*JOB_COLUMNS).dropDuplicates().select("tenant", "started_at", end.alias("ended_at"))
            .where("ended_at > started_at"))
    change = F.explode(F.array(F.struct(F.col("started_at").alias("at"), F.lit(1).alias("change")),
                               F.struct(F.col("ended_at").alias("at"), F.lit(-1).alias("change"))))
    ends = runs.groupBy("tenant").agg(F.min("started_at").alias("first"), F.max("ended_at").alias("last"))
    midnights = F.explode(F.sequence(F.date_trunc("day", "first"), F.col("last"), F.expr("INTERVAL 1 DAY")))
    changes = (runs.select("tenant", change.alias("c")).select("tenant", "c.*")
               .unionByName(ends.select("tenant", midnights.alias("at"), F.lit(0).alias("change")))
               .groupBy("tenant", F.date_trunc("hour", "at").alias("hour"), "at").agg(F.sum("change").alias("change")))
    earlier = Window.partitionBy("tenant").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (changes.groupBy("tenant", "hour").agg(F.sum("change").alias("change"))
             .select("tenant", "hour", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before")))
    within = F.sum("change").over(Window.partitionBy("tenant", "hour").orderBy("at"))
    counted = changes.withColumn("within", within).join(hours, ["tenant", "hour"])
    first_peak = F.max(F.struct((F.col("before") + F.col("within")).alias("running"), (-F.unix_micros("at")).alias("at")))
    return (counted.groupBy("tenant", F.to_date("at").alias("day")).agg(first_peak.alias("peak"))
            .select("tenant", "day", F.col("peak.running").alias("peak"), F.timestamp_micros(-F.col("peak.at")).alias("peak_at"))
            .where("peak > 0"))


def audit_executions(task: DataFrame, job: DataFrame) -> DataFrame:
    """Tasks that were started early, done more than once or run twice at the same time.

    A task may run from ``not_before`` on, or from its creation if it has none. An attempt
    overlaps if another one was running when it started. For that, two numbers are counted
    along a task's time, attempts started and attempts ended, so attempts never meet in pairs.
    An attempt that ends at or before its start never runs.
    """
    due = (task.groupBy("tenant", "id").agg(F.min(F.coalesce("not_before", "created_at")).alias("due")))
    ran = F.col("finished_at").isNull() | (F.col("finished_at") > F.col("started_at"))
    start = F.struct(F.col("started_at").alias("at"), ran.cast("int").alias("change"), F.lit(True).alias("starts"), "state",
                     ran.alias("ran"))
    end = F.struct(F.col("finished_at").alias("at"), F.lit(-1).alias("change"), F.lit(False).alias("starts"), "state",
                   ran.alias("ran"))
    events = (job.select(*JOB_COLUMNS).dropDuplicates().select("tenant", "task", F.explode(F.when(
        ran & F.col("finished_at").isNotNull(), F.array(start, end)).otherwise(F.array(start))).alias("e"))
        .select("tenant", F.col("task").alias("id"), "e.*"))
    # Ties count together: who ends at an instant is gone, and who starts at it is there.
    running = F.sum("change").over(Window.partitionBy("tenant", "id").orderBy("at"))
    starts = events.withColumn("others", running - F.col("ran").cast("int")).where("starts")
    judged = (starts.join(due, ["tenant", "id"]).groupBy("tenant", "id")
              .agg(F.count("*").alias("attempts"), F.count_if(F.col("at") < F.col("due")).alias("early"),
                   F.greatest(F.count_if(F.col("state") == "done") - 1, F.lit(0)).cast("long").alias("repeated"),
                   F.count_if(F.col("others") > 0).alias("overlapping")))
    return judged.where("early > 0 OR repeated > 0 OR overlapping > 0")


def outcomes_by_day(task: DataFrame, job: DataFrame) -> DataFrame:
    """How the tasks created on each day ended, per tenant and type, and the attempts they took.

    Attempts are counted per task first and meet tasks one to one, so a task with many rows or
    many attempts is one row in the join.
    """
    state = F.col("state")
    tasks = (task.select(*TASK_COLUMNS).dropDuplicates()
             .groupBy("tenant", "id", "typ", F.to_date("created_at").alias("day"))
             .agg(F.count("*").alias("tasks"), *[F.count_if(state == s).alias(s) for s in ("done", "failed", "deleted")],
                  F.count_if(state.isNull()).alias("open")))
    tries = (job.select(*JOB_COLUMNS).dropDuplicates().groupBy("tenant", F.col("task").alias("id"))
             .agg(F.count("*").alias("attempts")))
    counts = ("tasks", "done", "failed", "deleted", "open", "attempts")
    return (tasks.join(tries, ["tenant", "id"], "left").groupBy("tenant", "typ", "day")
            .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts]))
