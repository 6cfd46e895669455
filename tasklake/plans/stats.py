"""Dashboards: repeated ids, queue waits and distinct-id estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasklake.functions.columns import month_label, one_month_later
from tasklake.session import configure
from tasklake.sources.schemas import QUEUE_COLUMNS
from tasklake.sources.tables import read_table

QUANTILES = (0.5, 0.9, 0.99)
# percentile_approx keeps the rank error below n / accuracy.
QUANTILE_ACCURACY = 10000
# Relative standard deviation of the HyperLogLog++ distinct count.
DISTINCT_RSD = 0.01


def _read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, name, source_dir)


def repeated_task_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids created more than once within a tenant (distinct non-null created_at)."""
    task = _read(spark, source_dir, "task").where(F.col("created_at").isNotNull())
    return (task.groupBy("tenant", "id")
            .agg(F.count_distinct("created_at").alias("created_count"),
                 F.min("created_at").alias("first_created"),
                 F.max("created_at").alias("last_created"))
            .where(F.col("created_count") > 1))


def queue_wait_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per tenant: distinct queue rows and approximate wait quantiles in seconds.

    The wait runs from the task's creation to its enqueueing; negative waits
    count. ``percentile_approx`` merges per-partition sketches, so a large
    tenant is summarised map-side.
    """
    queue = _read(spark, source_dir, "queue").select(*QUEUE_COLUMNS).dropDuplicates()
    wait = (F.unix_micros("queued_at") - F.unix_micros("task_created_at")) / F.lit(1e6)
    q = F.percentile_approx(wait, list(QUANTILES), QUANTILE_ACCURACY)
    return (queue.groupBy("tenant").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("tenant", "n", *[F.col("_q")[i].alias(f"p{round(x * 100)}")
                                     for i, x in enumerate(QUANTILES)]))


def approx_distinct_tasks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct ids per tenant and creation month (HyperLogLog++)."""
    task = _read(spark, source_dir, "task").where(F.col("created_at").isNotNull())
    return (task.groupBy("tenant", month_label(F.col("created_at")).alias("label"))
            .agg(F.approx_count_distinct("id", DISTINCT_RSD).alias("ids")))


def job_attempts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per tenant: tasks with attempts, attempts, failed and unfinished attempts,
    and the most attempts any one task needed.

    Distinct job rows are counted per (tenant, task) first, a partial
    aggregation, then rolled up per tenant.
    """
    job = _read(spark, source_dir, "job").dropDuplicates()
    per_task = job.groupBy("tenant", "task").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("state") == "failed", 1)).alias("failed"),
        F.count(F.when(F.col("finished_at").isNull(), 1)).alias("unfinished"))
    return per_task.groupBy("tenant").agg(
        F.count(F.lit(1)).alias("tasks"), F.sum("n").alias("attempts"),
        F.sum("failed").alias("failed_attempts"), F.sum("unfinished").alias("unfinished_attempts"),
        F.max("n").alias("max_attempts"))


def queue_retry_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per tenant, retries value and running flag: distinct queue rows and the
    oldest ``queued_at`` among them, to spot work that keeps failing or is stuck.
    """
    queue = _read(spark, source_dir, "queue").select(*QUEUE_COLUMNS).dropDuplicates()
    return queue.groupBy("tenant", "retries", "is_running").agg(
        F.count(F.lit(1)).alias("rows"), F.min("queued_at").alias("oldest_queued_at"))


def tenant_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each tenant's use of the service by month: API calls, tasks, attempts and the time they ran.

    Every table is counted by tenant and month on its own, so only these counts meet. An
    attempt that runs past the end of a month gives each month its share of the time.
    """
    def counted(name: str, time_col: str, **counts) -> DataFrame:
        rows = _read(spark, source_dir, name).dropDuplicates().where(F.col(time_col).isNotNull())
        return (rows.groupBy("tenant", F.date_trunc("month", time_col).alias("start"))
                .agg(*[value.cast("long").alias(c) for c, value in counts.items()]))

    def calls(method: str):
        return F.count_if(F.col("method") == method)

    runs = _read(spark, source_dir, "job").dropDuplicates().where("finished_at > started_at")
    months = F.sequence(F.date_trunc("month", "started_at"), F.col("finished_at"), F.expr("INTERVAL 1 MONTH"))
    shares = runs.select("tenant", "started_at", "finished_at", F.explode(months).alias("start"))
    micros = (F.unix_micros(F.least("finished_at", one_month_later(F.col("start"))))
              - F.unix_micros(F.greatest("started_at", "start")))
    # A run that ends as a month begins has no share in it.
    run_time = (shares.withColumn("micros", micros).where("micros > 0").groupBy("tenant", "start")
                .agg(F.sum("micros").alias("run_micros")))
    parts = [counted("create_request", "received_at", creates=F.count("*")),
             counted("task_request", "requested_at", gets=calls("GET"), deletes=calls("DELETE")),
             counted("list_request", "requested_at", lists=F.count("*")),
             counted("task", "created_at", tasks=F.count("*")), counted("job", "started_at", attempts=F.count("*")), run_time]
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part, allowMissingColumns=True)
    counts = ("creates", "gets", "deletes", "lists", "tasks", "attempts")
    usage = every.groupBy("tenant", "start").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in (*counts, "run_micros")])
    names = _read(spark, source_dir, "tenant").select(F.col("name").alias("tenant"), F.lit(True).alias("known")).distinct()
    return (usage.where(" + ".join((*counts, "run_micros")) + " > 0").join(names, "tenant", "left")
            .select("tenant", month_label(F.col("start")).alias("month"), F.coalesce("known", F.lit(False)).alias("registered"),
                    *counts, (F.col("run_micros") / 1e6).alias("run_seconds")))
