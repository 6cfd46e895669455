"""Writers for versioned, appended and partitioned tables.

Plain Parquet tables cannot be updated in place, so every job either writes a
new version to a fresh folder (readers of the previous version are never
disturbed) or appends only rows whose key is not stored yet (a rerun adds
nothing). Each writer returns what it reads back from storage, which also cuts
the lineage of the plan that produced it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tasklake.functions.columns import month_label


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def children(spark: SparkSession, path: str) -> list[str]:
    """Paths of the files and folders in a folder, without hidden ones; none if it does not exist."""
    fs, p = _fs(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
    return [f"{path}/{name}" for name in sorted(names) if name[0] not in "._"]


def fingerprint(spark: SparkSession, path: str) -> str:
    """A name for the present files of a table; it changes when they do."""
    fs, p = _fs(spark, path)
    top = fs.getFileStatus(p)
    found = fs.listStatus(p) if top.isDirectory() else [top]
    files = sorted((s.getPath().getName(), s.getLen(), s.getModificationTime()) for s in found)
    return hashlib.sha1(repr(files).encode()).hexdigest()[:16]


def read_text(spark: SparkSession, path: str) -> str:
    """The text of one small file."""
    return "\n".join(r[0] for r in spark.read.text(path).collect())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write one small file. It appears whole or not at all, and never replaces another."""
    fs, p = _fs(spark, path)
    unfinished = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path.rsplit('/', 1)[0]}/.{uuid.uuid4().hex}")
    stream = fs.create(unfinished, False)
    stream.write(bytearray(text.encode()))
    stream.close()
    if fs.exists(p) or not fs.rename(unfinished, p):
        raise FileExistsError(path)


def committed(spark: SparkSession, path: str) -> bool:
    """True when a write job finished there (Spark leaves a _SUCCESS marker)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def version_name() -> str:
    """Sortable by write time, unique across concurrent writers."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"v{stamp}-{uuid.uuid4().hex[:8]}"


def read_back(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(*([path] if isinstance(path, str) else path))


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A stored table with its declared schema; empty when nothing was stored yet."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return read_back(spark, path, schema)


def clustered(df: DataFrame, partition_by: list[str] | None) -> DataFrame:
    """Group rows by their output folder before a partitioned write.

    A rebalance shuffles on the folder columns so each folder gets few files,
    and adaptive execution splits a folder that is too big for one task (a hot
    tenant's month) instead of writing it from a single task.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def write_version(df: DataFrame, table_dir: str, partition_by: list[str] | None = None,
                  sort_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version folder under ``table_dir``; returns its path.

    ``sort_by`` orders rows within each written file, so Parquet min/max
    statistics let range filters on those columns skip row groups (task ids
    begin with their creation time, so sorting by id also clusters by time).
    """
    path = f"{table_dir.rstrip('/')}/{version_name()}"
    out = clustered(df, partition_by)
    if sort_by:
        out = out.sortWithinPartitions(*(partition_by or []), *sort_by)
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    """The newest committed version folder under ``table_dir``, if any."""
    versions = (f for f in reversed(children(spark, table_dir)) if f.rsplit("/", 1)[1].startswith("v"))
    return next((path for path in versions if committed(spark, path)), None)


def committed_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Every committed version folder under ``table_dir``, oldest first."""
    if not exists(spark, table_dir):
        return []
    fs, p = _fs(spark, table_dir)
    names = sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())
    paths = [f"{table_dir.rstrip('/')}/{n}" for n in names if n.startswith("v")]
    return [path for path in paths if committed(spark, path)]


def save_version(df: DataFrame, table_dir: str, partition_by: list[str] | None = None,
                 sort_by: list[str] | None = None) -> DataFrame:
    """Write a new version and return it as read back from storage."""
    spark = df.sparkSession
    path = write_version(df, table_dir, partition_by, sort_by)
    return read_back(spark, path, df.schema)


def _touched(stored: DataFrame, df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Stored rows limited to the range of partition values that ``df`` writes to.

    One row with the least and greatest value of each partition column reaches the
    driver, to become a partition filter, however many partitions there are.
    """
    ends = df.agg(*[f(c).alias(f"{c}_{i}") for c in partition_by
                    for i, f in enumerate((F.min, F.max, lambda x: F.bool_or(F.col(x).isNull())))]).first()
    for c in partition_by:
        inside = F.col(c).between(ends[f"{c}_0"], ends[f"{c}_1"])
        stored = stored.where(inside | F.col(c).isNull() if ends[f"{c}_2"] else inside)
    return stored


def append_absent(df: DataFrame, path: str, key: list[str],
                  partition_by: list[str] | None = None, returning: bool = True) -> DataFrame | None:
    """Append the rows of ``df`` whose key is not stored at ``path`` yet.

    Keys are compared null-safely, so a rerun on the same input stores nothing
    twice. With ``partition_by`` the rows of one key must always land in the
    same partition (the partition columns derive from the key's row), and only
    the partitions ``df`` touches are read for the comparison, so an append
    costs what the batch touches rather than the whole table. One writer per
    table at a time.

    With ``returning`` the input is checkpointed once and the stored rows for
    its keys are returned as read back (on a rerun: the rows stored the first
    time); otherwise nothing is returned.
    """
    spark = df.sparkSession
    if returning:
        df = df.checkpoint(eager=True)
    fresh = df
    # Rows of an append that was cut short count as stored, whatever markers it left.
    if exists(spark, path):
        stored = read_back(spark, path, df.schema)
        if partition_by:
            stored = _touched(stored, df, partition_by)
        on = key + [c for c in (partition_by or []) if c not in key]
        cond = [df[k].eqNullSafe(stored[k]) for k in on]
        fresh = df.join(stored.select(*on), cond, "left_anti")
    writer = clustered(fresh, partition_by).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    if not returning:
        return None
    back = read_back(spark, path, df.schema)
    if partition_by:
        back = _touched(back, df, partition_by)
    keys = df.select(*key).distinct()
    return back.join(keys, [back[k].eqNullSafe(keys[k]) for k in key], "left_semi")


def write_monthly(df: DataFrame, time_col: str, table_dir: str) -> DataFrame:
    """Write rows by tenant and the month label of ``time_col`` (y2026m03) as a
    new version; returns the stored rows with their ``month``."""
    labelled = df.withColumn("month", month_label(F.col(time_col)))
    return save_version(labelled, table_dir, ["tenant", "month"], ["id"])
