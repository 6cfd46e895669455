"""Embedding vectors as whole numbers, for results that are exact at any scale.

An entry c becomes floor(256 c). A vector is usable if it is not null, has the
commonest length of its table, and all its entries are finite and less than 2^20
in magnitude. Usable vectors travel as bytes, in the narrowest of three integer
types that holds them, so equal vectors have equal bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 256
LARGEST = 2.0**20
WIDTHS = (np.int16, np.int32)


def vector_size(rows: DataFrame, column: str) -> int:
    """The commonest length of a column of vectors, the greater one of two; 0 for an empty table."""
    sizes = rows.where(F.col(column).isNotNull()).groupBy(F.size(column).alias("size")).count()
    most = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    return most["size"] if most else 0


def whole_numbers(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the usable vectors of a column, and these vectors as rows of whole numbers."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    entries = pc.fill_null(column.flatten().cast(pa.float64()), np.nan).to_numpy(zero_copy_only=False)
    places = np.flatnonzero(lengths == size) if size else np.empty(0, np.int64)
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    vectors = entries[starts[places, None] + np.arange(size)] if len(places) else np.empty((0, size))
    usable = (np.abs(vectors) < LARGEST).all(1)
    return places[usable], np.floor(vectors[usable] * SCALE).astype(np.int64)


def pack(vectors: np.ndarray) -> list[bytes]:
    """Each row as bytes."""
    out = np.empty(len(vectors), object)
    width = np.searchsorted([np.iinfo(t).max for t in WIDTHS], np.abs(vectors).max(1, initial=0))
    for i, t in enumerate(WIDTHS):
        rows = np.flatnonzero(width == i)
        data, step = vectors[rows].astype(t).tobytes(), vectors.shape[1] * np.dtype(t).itemsize
        out[rows] = [data[at:at + step] for at in range(0, len(data), step or 1)]
    return out.tolist()


def unpack(packed: list[bytes], size: int) -> np.ndarray:
    """The rows that ``pack`` made, as 64-bit numbers."""
    out = np.empty((len(packed), size), np.int64)
    lengths = np.array([len(p) for p in packed], np.int64)
    for t in WIDTHS:
        rows = np.flatnonzero(lengths == size * np.dtype(t).itemsize)
        out[rows] = np.frombuffer(b"".join(packed[i] for i in rows), t).reshape(len(rows), size)
    return out
