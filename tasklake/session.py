"""Session settings the jobs rely on and the shared output root."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
# Version of the stored layout; a new value starts new tables beside the old.
LAYOUT = "layout2"


def configure(spark: SparkSession) -> None:
    """Fix the session settings the jobs depend on.

    * The session time zone is UTC: month labels, calendar-month arithmetic and
      timestamp formatting follow it, and every time in these tables is a UTC
      instant.
    * Parquet timestamps are written as TIMESTAMP_MICROS, which keeps min/max
      statistics usable for filter pushdown (INT96 has none).
    * A JSON object may repeat a key, as the API that takes request bodies allows.
    * Limits per group apply before the shuffle, however large the limit is.
    * ``DataFrame.checkpoint`` writes to the context's checkpoint folder; when
      the session names ``spark.checkpoint.dir`` but the context has none yet,
      the context takes the session's folder.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", str(2**31 - 1))
    named = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if named and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(named)


def has_shared_dir(spark: SparkSession) -> bool:
    return bool(spark.conf.get(CHECKPOINT_DIR_CONF, None) or spark.sparkContext.getCheckpointDir())


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    It holds written tables and streaming checkpoints. Nothing here invents a
    machine-local folder: if the setting is missing the job cannot run.
    """
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_CONF} is not set; name a shared folder for written tables"
        )
    return root.rstrip("/")


def _absolute(location: str) -> str:
    """A local path made absolute; a location with a scheme only loses trailing slashes."""
    return location.rstrip("/") if "://" in location else os.path.abspath(location)


def lake_root(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> str:
    """Where the jobs for one source folder write their tables.

    An explicit ``out_dir`` wins. Otherwise each source folder gets its own
    subfolder of the shared folder, so lakes built from different sources do
    not mix.
    """
    if out_dir:
        return out_dir.rstrip("/")
    digest = hashlib.sha1(_absolute(source_dir).encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/tasklake/{LAYOUT}/{digest}"
