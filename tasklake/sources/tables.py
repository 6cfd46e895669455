"""Typed scans of the scheduler's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tasklake.functions.columns import ts, to_instant
from tasklake.sources.schemas import SCHEMAS


def table_path(location: str, name: str) -> str:
    """An exported table is one Parquet file or folder named ``<name>.parquet``."""
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Scan a table with its declared schema; no schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(location, name))


def read_tables(spark: SparkSession, location: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, n, location) for n in names]


def month_labels_between(start, end) -> list[str]:
    """Labels of the calendar months that overlap ``[start, end)``.

    The list is computed from two parameters on the driver, never from data.
    """
    start, end = to_instant(start), to_instant(end)
    labels, y, m = [], start.year, start.month
    while (y, m) < (end.year, end.month) or (
            (y, m) == (end.year, end.month) and end > end.replace(day=1, hour=0, minute=0,
                                                                  second=0, microsecond=0)):
        labels.append(f"y{y:04d}m{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return labels


def created_between(df: DataFrame, start, end, time_col: str = "created_at") -> DataFrame:
    """Rows with ``start <= time < end``; a null time is in no range.

    Both bounds are literals, so the filter reaches the Parquet scan and skips
    row groups by their min/max statistics.
    """
    t = F.col(time_col)
    return df.where((t >= ts(start)) & (t < ts(end)))


def read_monthly(spark: SparkSession, path: str, schema: T.StructType, start, end,
                 time_col: str = "created_at") -> DataFrame:
    """Read a layout partitioned by ``tenant`` and ``month`` for ``[start, end)``.

    The month predicate is on the partition column, so folders of other months
    are never listed or opened; the time predicate then trims the edge months.
    """
    full = T.StructType(list(schema.fields) + [T.StructField("month", T.StringType())])
    df = spark.read.schema(full).parquet(path)
    return created_between(df.where(F.col("month").isin(month_labels_between(start, end))),
                           start, end, time_col)


def scope_tenant(df: DataFrame, tenant: str | None) -> DataFrame:
    """Rows of one tenant (compared exactly), or every row for ``None``.

    Keeping all tenants lets one job do the work of a per-tenant loop.
    """
    return df if tenant is None else df.where(F.col("tenant") == F.lit(tenant))


def busiest_tenant(df: DataFrame) -> DataFrame:
    """A one-row frame naming the tenant with the most rows (ties: smallest name)."""
    return (df.groupBy("tenant").count()
            .orderBy(F.col("count").desc(), F.col("tenant").asc()).limit(1).select("tenant"))


def scope_busiest_tenant(df: DataFrame) -> DataFrame:
    """Rows of the busiest tenant, without bringing its name to the driver.

    The filter side is a single row (a limit of one), so broadcasting it is
    bounded whatever the table's size.
    """
    return df.join(F.broadcast(busiest_tenant(df)), "tenant").select(df.columns)
