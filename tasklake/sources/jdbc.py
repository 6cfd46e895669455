"""Import the scheduler's per-tenant tables from its relational database.

The database keeps two schemas per tenant, whose tables have the columns of the
exports minus ``tenant``; the registry lists the tenants. Each tenant table is
read with one JDBC partition per calendar month of its time column, so the
database serves many small range scans in parallel and the month partitions of
``task`` and ``job`` are read range by range. The result has the exports'
layout: a ``tenant`` column, written by tenant and month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasklake.functions.columns import month_label
from tasklake.sources import sinks
from tasklake.sources.schemas import SCHEMAS
from tasklake.sources.tables import month_labels_between

# Table, the time column its ranges follow, and whether the lake splits it by month.
TENANT_TABLES = (("task", "created_at", True), ("job", "started_at", True),
                 ("queue", "queued_at", False))


def month_predicates(time_col: str, start, end) -> list[str]:
    """One half-open range predicate per calendar month of ``[start, end)``,
    plus one for null times and one for all other months, so that every row is
    read once."""
    preds, edges = [], []
    for label in month_labels_between(start, end):
        y, m = int(label[1:5]), int(label[6:8])
        ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
        edges += [f"TIMESTAMPTZ '{y:04d}-{m:02d}-01 00:00:00+00'",
                  f"TIMESTAMPTZ '{ny:04d}-{nm:02d}-01 00:00:00+00'"]
        preds.append(f"{time_col} >= {edges[-2]} AND {time_col} < {edges[-1]}")
    preds.append(f"{time_col} IS NULL")
    preds.append(f"{time_col} < {edges[0]} OR {time_col} >= {edges[-1]}" if edges
                 else f"{time_col} IS NOT NULL")
    return preds


def registered_tenants(spark: SparkSession, url: str, properties: dict) -> list[str]:
    """Tenant names from the registry table (a few rows of metadata)."""
    names = spark.read.jdbc(url, "internal.tenant", properties=properties).select("name")
    return sorted(r.name for r in names.collect())


def read_tenant_table(spark: SparkSession, url: str, tenant: str, table: str, time_col: str,
                      start, end, properties: dict) -> DataFrame:
    columns = [f.name for f in SCHEMAS[table].fields if f.name != "tenant"]
    df = spark.read.jdbc(url, f'"{tenant}".{table}', predicates=month_predicates(time_col, start,
                                                                                 end),
                         properties=properties)
    return df.select(F.lit(tenant).alias("tenant"), *columns)


def import_tenant_schemas(spark: SparkSession, url: str, out_dir: str, start, end,
                          properties: dict, tenants: list[str] | None = None) -> dict[str, str]:
    """Copy every tenant's task, queue and job tables into lake tables.

    ``task`` and ``job`` are written by tenant and month label, ``queue`` by
    tenant. Returns the written path of each table.
    """
    tenants = tenants if tenants is not None else registered_tenants(spark, url, properties)
    written = {}
    for table, time_col, monthly in TENANT_TABLES:
        frames = [read_tenant_table(spark, url, t, table, time_col, start, end, properties)
                  for t in tenants]
        if not frames:
            continue
        df = frames[0]
        for f in frames[1:]:
            df = df.unionByName(f)
        df = df.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[table].fields])
        parts = ["tenant"]
        if monthly:
            df = df.withColumn("month", month_label(F.col(time_col)))
            parts.append("month")
        written[table] = sinks.write_version(df, f"{out_dir.rstrip('/')}/{table}", parts)
    return written
