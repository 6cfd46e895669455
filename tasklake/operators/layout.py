"""The monthly layout: month ranges present in the data and months to provision."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasklake.functions.columns import month_label, month_start, one_month_later, ts, to_instant

TENANT_TABLES = ("task", "job")


def partition_report(df: DataFrame, time_col: str) -> DataFrame:
    """Per tenant and calendar month holding rows: label, half-open bounds, row count.

    Rows with a null time belong to no month and are left out; months without
    rows are absent because the report reads the data.
    """
    start = month_start(F.col(time_col))
    return (df.where(F.col(time_col).isNotNull())
            .groupBy("tenant", start.alias("range_start"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("tenant", month_label(F.col("range_start")).alias("label"), "range_start",
                    one_month_later(F.col("range_start")).alias("range_end"), "rows"))


def months_to_provision(tenants: DataFrame, as_of, tables=TENANT_TABLES) -> DataFrame:
    """Per tenant and table, the month holding ``as_of`` and the next one.

    December is followed by January of the next year. The two months come
    from the parameter and are attached to each tenant with ``explode``, so no
    join is involved.
    """
    t = to_instant(as_of)
    first = t.replace(day=1, hour=0, minute=0, second=0, microsecond=0)
    second = (first.replace(year=first.year + 1, month=1) if first.month == 12
              else first.replace(month=first.month + 1))
    months = [F.struct(F.lit(tbl).alias("table_name"), ts(m).alias("range_start"))
              for tbl in tables for m in (first, second)]
    rows = tenants.select("tenant", F.explode(F.array(*months)).alias("m"))
    return rows.select("tenant", "m.table_name", month_label(F.col("m.range_start")).alias("label"),
                       "m.range_start", one_month_later(F.col("m.range_start")).alias("range_end"))
