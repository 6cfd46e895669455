"""Whiten embeddings: turn them onto their principal components, each with variance one.

The covariance has to be exact, however many vectors there are, so it is counted
instead of summed up in floating point. Vectors become whole numbers. Within a task,
every dimension is shifted to start at zero and cut into its bits, and each bit is
packed across rows into 64-bit words. The product of two dimensions is then a sum of
powers of two, each times the number of ones that two bit rows have in common. Tasks
send these sums only; they are added up and centred as integers, and only the centred
matrix is rounded, once, before it is decomposed.

The model learns from each distinct vector once, so copies do not pull it towards them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tasklake.llm.vectors import pack, unpack, vector_size, whole_numbers

# Rows whose bits are packed at once.
SLAB_ROWS = 1 << 14

WHITENED = "array<struct<component:int,deviation:bigint,whitened:double>>"


@dataclass(frozen=True)
class Whitening:
    """``n`` vectors with the sums ``sums``, and their components by falling variance.

    ``turn`` has one column for each component; a component without variance has a
    column of nan. ``explained`` is each component's share of the variance, and
    ``identity_error`` how far the covariance of the whitened vectors, which follows
    from the exact one, is from the identity at most.
    """
    size: int
    n: int
    sums: list[int]
    turn: np.ndarray
    explained: np.ndarray
    identity_error: float


def cross_products(vectors: np.ndarray) -> np.ndarray:
    """The exact product of each pair of columns, as Python integers."""
    rows, size = vectors.shape
    low = vectors.min(0)
    shifted = vectors - low
    bits = max(int(shifted.max()).bit_length(), 1)
    planes = np.zeros((size, bits, -(-rows // 64) * 8), np.uint8)
    for b in range(bits):
        planes[:, b, :-(-rows // 8)] = np.packbits((shifted >> b & 1).astype(bool), axis=0).T
    words = planes.reshape(size * bits, -1).view(np.uint64)
    common = np.empty((len(words), len(words)), np.int64)
    for i, row in enumerate(words):
        common[i, i:] = common[i:, i] = np.bitwise_count(words[i:] & row).sum(1, dtype=np.int64)
    # Below 2^62 the weighted sums fit in 64 bits.
    exact = np.int64 if 2 * bits + rows.bit_length() < 62 else object
    weights = np.array([1 << b for b in range(bits)], exact)
    products = (common.reshape(size, bits, size, bits).astype(exact) * weights).sum(3)
    products = (products * weights[:, None]).sum(1).astype(object)
    low, total = low.astype(object), shifted.sum(0).astype(object)
    return products + np.outer(low, total) + np.outer(total, low) + rows * np.outer(low, low)


def fit(vectors: DataFrame, column: str, components: int | None = None) -> Whitening:
    """Learn the first ``components`` components (None: all) from the distinct usable vectors.

    A table without usable vectors gives a model of no components. Only sums reach the
    driver, one for each pair of dimensions.
    """
    size = vector_size(vectors, column)

    @F.arrow_udf(T.BinaryType())
    def packed(column: pa.Array) -> pa.Array:
        places, found = whole_numbers(column, size)
        out = np.full(len(column), None, object)
        out[places] = pack(found)
        return pa.array(out, pa.binary())

    def scatter(batches):
        total, waiting, count = 0, [], 0

        def counted():
            found = unpack(waiting, size)
            # A column of ones gives the sums and the number of rows beside the products.
            return cross_products(np.column_stack([found, np.ones(len(found), np.int64)]))

        for batch in batches:
            waiting += batch.column(0).drop_null().to_pylist()
            if len(waiting) >= SLAB_ROWS:
                total, waiting = total + counted(), []
        if waiting:
            total = total + counted()
        if isinstance(total, np.ndarray):
            i, j = np.triu_indices(size + 1)
            yield pa.record_batch([pa.array(i, pa.int32()), pa.array(j, pa.int32()),
                                   pa.array(total[i, j].tolist(), pa.decimal128(38, 0))], ["i", "j", "product"])

    distinct = vectors.select(packed(column).alias("vector")).distinct()
    sums = (distinct.mapInArrow(scatter, "i int, j int, product decimal(38,0)")
            .groupBy("i", "j").agg(F.sum("product").alias("product")).collect())
    products = np.zeros((size + 1, size + 1), object)
    for row in sums:
        products[row["i"], row["j"]] = products[row["j"], row["i"]] = int(row["product"])
    return _decompose(products, components)


def _decompose(products: np.ndarray, components: int | None) -> Whitening:
    size, n, sums = len(products) - 1, products[-1, -1], products[-1, :-1]
    if not n:
        return Whitening(size, 0, [], np.empty((size, 0)), np.empty(0), 0.0)
    centred = n * products[:-1, :-1] - np.outer(sums, sums)
    covariance = (centred / (n * n)).astype(float)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    # Either sign is right; the largest entry of a component is taken as positive.
    vectors = vectors * np.sign(vectors[np.abs(vectors).argmax(0), np.arange(len(values))])
    varies = values > values[0] * size * np.finfo(float).eps
    turn = np.where(varies, vectors / np.sqrt(np.where(varies, values, 1)), np.nan)
    kept = turn[:, varies]
    error = np.abs(kept.T @ covariance @ kept - np.eye(kept.shape[1])).max(initial=0)
    trace = np.trace(covariance)
    return Whitening(size, n, sums.tolist(), turn, values / trace if trace else np.zeros(len(values)), float(error))


def whitened(column: str | Column, model: Whitening) -> Column:
    """One struct for each component of a vector: ``component`` from 1, ``deviation`` and ``whitened``.

    ``deviation`` is the exact squared distance from the mean, times the square of the
    number of vectors that the model learned from; null beyond 64 bits. ``whitened`` is
    null for a component without variance. The array is empty for unusable vectors.
    """
    sums = np.array(model.sums, object)

    @F.arrow_udf(WHITENED)
    def turned(column: pa.Array) -> pa.Array:
        places, found = whole_numbers(column, model.size if model.n else 0)
        count = model.turn.shape[1]
        rows = np.zeros(len(column), np.int64)
        rows[places] = count
        offsets = pa.array(np.append(0, np.cumsum(rows)), pa.int32())
        values = np.empty((0, count))
        deviation = np.empty(0, object)
        if len(found):
            values = (found - (sums / model.n).astype(float)) @ model.turn
            farthest = max(model.n * int(np.abs(found).max()) + max(map(abs, model.sums)), 1)
            exact = np.int64 if farthest**2 * model.size < 2**63 else object
            deviation = ((model.n * found.astype(exact) - sums.astype(exact))**2).sum(1)
            if exact is object:
                deviation = np.where(deviation < 2**63, deviation, None)
        flat = values.ravel()
        return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(
            [pa.array(np.tile(np.arange(1, count + 1), len(found)), pa.int32()),
             pa.array(np.repeat(deviation, count), pa.int64()), pa.array(flat, mask=np.isnan(flat))],
            ["component", "deviation", "whitened"]))

    return turned(column)


def whiten(rows: DataFrame, column: str, components: int | None = None) -> DataFrame:
    """Every usable vector on the first components of its table, one row for each of them.

    The other columns stay; ``component``, ``n``, ``deviation``, ``whitened``,
    ``explained`` and ``identity_error`` are added and replace columns of these names.
    """
    model = fit(rows, column, components)
    added = ("component", "n", "deviation", "whitened", "explained", "identity_error")
    kept = [c for c in rows.columns if c not in (column, *added)]
    shares = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return (rows.select(*kept, F.inline(whitened(column, model)))
            .select(*kept, "component", F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(shares, F.col("component") - 1).alias("explained"),
                    F.lit(model.identity_error).alias("identity_error")))
