"""Shared helpers for operators that read whole texts in Arrow batches.

A word is a run of characters other than space and the control characters
tab to carriage return. These separators are single bytes in UTF-8, so words
are found on the encoded bytes of a whole Arrow column at once.
"""

from __future__ import annotations

from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tasklake.session import configure

# Rows per Arrow batch. Texts can be long, so batches are kept far below
# Spark's default of 10,000 rows.
BATCH_ROWS = 256
# Texts are processed in slices of about this many bytes.
SLICE_BYTES = 1 << 19

_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

U64 = np.uint64


def prepare(spark: SparkSession) -> None:
    """Session settings of these operators; call before building their plans."""
    configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


@contextmanager
def shuffles_removed(spark: SparkSession):
    """Remove the shuffle files of every job within as soon as it is done.

    For steps that end in a checkpoint. Without it, files of finished steps stay on
    disk until the driver collects its garbage.
    """
    before = spark.conf.get(_CLEANUP_CONF)
    spark.conf.set(_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP_CONF, before)


def read(spark: SparkSession, location: str, table: str, *columns: str) -> DataFrame:
    """The named columns of ``<location>/<table>.parquet``."""
    prepare(spark)
    return spark.read.parquet(f"{location.rstrip('/')}/{table}.parquet").select(*columns)


def some_of_each(rows: DataFrame, group: str, most: int) -> DataFrame:
    """At most ``most`` rows of each group, those whose ``doc_id`` has the least hash.

    Every task forwards at most ``most`` rows of a group. These are ranked in 64 parts
    first, so that the last ranking reads a bounded number of rows at any input size.
    """
    rows = rows.withColumn("_part", F.pmod(F.spark_partition_id(), F.lit(64)))
    for keys in ([group, "_part"], [group]):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.xxhash64("doc_id"), "doc_id"))
        rows = rows.withColumn("_place", place).where(F.col("_place") <= most).drop("_place")
    return rows.drop("_part")


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts of a column and the offsets of each; null reads as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:][:len(column) + 1]
    if not len(column) or column.buffers()[2] is None:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str):
    """Cut a batch into runs of rows with about ``SLICE_BYTES`` of text, one row at least."""
    _, offsets = column_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1
        end = min(max(end, at + 1), batch.num_rows)
        yield batch.slice(at, end - at)
        at = end


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and the index of each text's first word.

    The last array has one entry more than there are texts, as ``offsets`` has.
    """
    inside = (data != 32) & ((data < 9) | (data > 13))
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=U64)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each byte span, eight bytes at a time for all spans at once."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    left = ends - starts
    out = mix(left.astype(U64) + U64(0x9E3779B97F4A7C15 * (seed + 1) % 2**64))
    live, at = np.flatnonzero(left > 0), starts[left > 0]
    left = left[live]
    while live.size:
        out[live] = mix(out[live] * U64(0x2545F4914F6CDD1D) + (eight[at] & _KEEP[np.minimum(left, 8)]))
        more = left > 8
        live, at, left = live[more], at[more] + 8, left[more] - 8
    return out


class RollingHash:
    """Hashes of any run of words, from sums of word hashes times powers of an odd base."""

    def __init__(self, words: np.ndarray, base: int):
        n = len(words) + 1
        powers = np.full(n, base, U64)
        powers[0] = 1
        back = np.full(n, pow(base, -1, 1 << 64), U64)
        back[0] = 1
        powers, self.back = np.cumprod(powers, dtype=U64), np.cumprod(back, dtype=U64)
        self.sums = np.append(U64(0), np.cumsum(words * powers[:-1], dtype=U64))

    def of(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[first]) * self.back[first])


@F.arrow_udf(T.LongType())
def word_count(text: pa.Array) -> pa.Array:
    """Number of words of each text; 0 for null."""
    counts = []
    for part in slices(pa.record_batch([text], ["text"]), "text"):
        _, _, firsts = word_bounds(*column_bytes(part.column("text")))
        counts.append(np.diff(firsts))
    return pa.array(np.concatenate(counts) if counts else np.empty(0, np.int64), pa.int64())


def word_pieces(text: bytes, size: int = 1 << 20):
    """Lists of the words of a text, cut between words after about ``size`` bytes each."""
    at = 0
    while at < len(text):
        end = at + size
        while end < len(text) and text[end:end + 1].strip():
            end += 1
        yield text[at:end].split()
        at = end
