"""Table rules as queries: row rules, key uniqueness, references, coverage.

Plain Parquet keeps no constraints (a NOT NULL column reads back nullable), so
each rule of the scheduler's schema is a column expression here. Rows are
judged in one pass and the names of the broken rules are listed in rule order;
a rule whose inputs are null passes, as a SQL CHECK does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasklake.functions.columns import (FINAL_STATES, JOB_STATES, TASK_TYPES, month_label,
                                        one_month_later, rule_names, to_instant)

Rule = tuple[str, Column]


def task_errors() -> list[Rule]:
    c = F.col
    return [("id_null", c("id").isNull()),
            ("typ_null", c("typ").isNull()),
            ("created_at_null", c("created_at").isNull()),
            ("typ_check", ~c("typ").isin(*TASK_TYPES)),
            ("not_before_check", c("not_before") > one_month_later(c("created_at")))]


def task_warnings() -> list[Rule]:
    return [("state_domain", ~F.col("state").isin(*FINAL_STATES))]


def queue_errors() -> list[Rule]:
    c = F.col
    return [("task_id_null", c("task_id").isNull()),
            ("task_created_at_null", c("task_created_at").isNull()),
            ("not_before_null", c("not_before").isNull()),
            ("queued_at_null", c("queued_at").isNull()),
            ("is_running_null", c("is_running").isNull()),
            ("retries_null", c("retries").isNull()),
            ("retries_check", c("retries") < 0)]


def job_errors() -> list[Rule]:
    c = F.col
    return [("id_null", c("id").isNull()),
            ("task_null", c("task").isNull()),
            ("started_at_null", c("started_at").isNull())]


def job_warnings() -> list[Rule]:
    return [("state_domain", ~F.col("state").isin(*JOB_STATES))]


def check_rows(df: DataFrame, errors: list[Rule], warnings: list[Rule] | None = None,
               only_broken: bool = True) -> DataFrame:
    """Add ``errors`` (and ``warnings``) arrays naming each row's broken rules."""
    out = df.withColumn("errors", rule_names(*errors))
    if warnings is not None:
        out = out.withColumn("warnings", rule_names(*warnings))
    if only_broken:
        broken = F.size("errors") > 0
        if warnings is not None:
            broken = broken | (F.size("warnings") > 0)
        out = out.where(broken)
    return out


def check_unique(df: DataFrame, key: list[str], count_col: str = "rows") -> DataFrame:
    """Key values carried by more than one row; a null is a value like any other."""
    return (df.groupBy(*key).agg(F.count(F.lit(1)).alias(count_col))
            .where(F.col(count_col) > 1))


def distinct_by_key(df: DataFrame, key: list[str], flag: str = "repeated_key") -> DataFrame:
    """Distinct rows; ``flag`` marks those whose key another distinct row shares.

    One grouping finds the least and the greatest row of each key. They are equal exactly if
    the key has one distinct row, which is then at hand. Only the rows of the other keys are
    looked up again.
    """
    row = F.struct(*[c for c in df.columns if c not in key])
    ends = df.groupBy(*key).agg(F.min(row).alias("least"), F.max(row).alias("greatest"))
    alone = F.col("least").eqNullSafe(F.col("greatest"))
    shared = ends.where(~alone).select(*[F.col(k).alias(f"_{k}") for k in key])
    rows = df.join(shared, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in key], "left_semi").dropDuplicates()
    return (ends.where(alone).select(*key, "least.*", F.lit(False).alias(flag))
            .unionByName(rows.withColumn(flag, F.lit(True))))


def check_references(child: DataFrame, parent: DataFrame, on: list[tuple[str, str]]) -> DataFrame:
    """Child rows with no parent row equal on every pair of columns (nulls never match)."""
    cond = [child[c] == parent[p] for c, p in on]
    return child.join(parent.select(*[p for _, p in on]).distinct(), cond, "left_anti")


def unregistered_tenants(tables: dict[str, DataFrame], tenant: DataFrame) -> DataFrame:
    """Row counts per table and tenant value that the registry does not name.

    Each table is counted per tenant first (a partial aggregation), so only a
    handful of rows meet the registry in the join.
    """
    counts = None
    for name, df in tables.items():
        c = df.groupBy("tenant").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "tenant", "rows")
        counts = c if counts is None else counts.unionByName(c)
    names = tenant.select(F.col("name").alias("tenant")).distinct()
    return counts.join(names, "tenant", "left_anti").select("table_name", "tenant", "rows")


def provisioned_labels(provisioned_on) -> list[str]:
    """The month of ``provisioned_on`` and the next one (December, then January)."""
    t = to_instant(provisioned_on)
    nxt = (t.year + 1, 1) if t.month == 12 else (t.year, t.month + 1)
    return [f"y{t.year:04d}m{t.month:02d}", f"y{nxt[0]:04d}m{nxt[1]:02d}"]


def check_coverage(df: DataFrame, time_col: str, provisioned_on) -> DataFrame:
    """Rows per tenant and month label that fall outside the provisioned months.

    A null time has a null label and is outside every month. The provisioned
    list has two entries, so the range test is a literal ``isin``.
    """
    label = month_label(F.col(time_col))
    outside = df.select("tenant", label.alias("label")).where(
        ~F.coalesce(F.col("label").isin(*provisioned_labels(provisioned_on)), F.lit(False)))
    return outside.groupBy("tenant", "label").agg(F.count(F.lit(1)).alias("rows"))

