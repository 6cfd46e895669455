"""Find passages that repeat across documents, by relative Lempel-Ziv parsing.

A window is ``window`` consecutive words of one document. A word is a repeat if
it lies in a window whose words also stand, in this order, in a document with a
smaller id. The documents themselves are the reference:

1. Reference blocks. Every window picks the least hash among its runs of
   ``ANCHOR_WORDS`` words as its anchor. Neighbouring windows mostly pick the same
   one; the words that these windows cover are a block. Equal text is cut into
   equal blocks wherever it stands. The index holds each different block with
   the first document that has it.
2. Factor boundaries. Where a copied passage starts or ends, a block differs but
   some of its windows may still be copied. Only blocks that are the first of
   their kind and share their anchor with a different block can hold such
   windows. These few are compared window by window.
3. Factors. Every document is parsed from left to right against what was found: a
   factor goes on while each next window is copied from some earlier document. Factors
   of at least ``window`` words are the repeated passages.

Blocks, anchors and windows are reduced to their first document before anything is
joined, so copies never meet in pairs, however many documents share a passage.
Hashes of blocks and windows have 128 bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasklake.llm.text import (U64, RollingHash, column_bytes, shuffles_removed, slices, span_hashes,
                                word_bounds)

ANCHOR_WORDS = 8
_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
_PLACE = U64((1 << 30) - 1)


def _hashed(part: pa.RecordBatch):
    data, offsets = column_bytes(part.column("text"))
    starts, ends, firsts = word_bounds(data, offsets)
    return [RollingHash(span_hashes(data, starts, ends, seed), base) for seed, base in enumerate(_BASES)], firsts


def _least_of_each(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    return np.minimum(values[:len(values) - width + span], values[width - span:]) if span < width else values


def _longs(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64), pa.int64())


def blocks(docs: DataFrame, window: int) -> DataFrame:
    """The blocks of every text: ``anchor``, ``h1``, ``h2`` (its hash), ``doc_id``,
    ``start`` (first word) and ``windows`` (how many windows it has)."""
    def cut(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                (one, two), firsts = _hashed(part)
                n = len(one.sums) - 1
                if n < window:
                    continue
                at = np.arange(n - ANCHOR_WORDS + 1)
                anchors = one.of(at, at + ANCHOR_WORDS)
                # The place in the low bits tells where the least anchor stands; the first of equals wins.
                least = _least_of_each(anchors & ~_PLACE | at.astype(U64), window - ANCHOR_WORDS + 1)
                chosen = (least & _PLACE).astype(np.int64)
                doc = np.repeat(np.arange(part.num_rows), np.diff(firsts))
                begins = np.flatnonzero(doc[:n - window + 1] == doc[window - 1:])
                if not begins.size:
                    continue
                new = np.ones(len(begins), bool)
                new[1:] = (chosen[begins[1:]] != chosen[begins[:-1]]) | (doc[begins[1:]] != doc[begins[:-1]])
                first = begins[new]
                count = np.diff(np.append(np.flatnonzero(new), len(begins)))
                end = first + count + window - 1
                yield pa.record_batch(
                    [_longs(anchors[chosen[first]]), _longs(one.of(first, end)), _longs(two.of(first, end)),
                     part.column("doc_id").take(pa.array(doc[first])),
                     pa.array(first - firsts[doc[first]], pa.int64()), pa.array(count, pa.int32())],
                    ["anchor", "h1", "h2", "doc_id", "start", "windows"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.where("doc_id is not null and text is not null").select("doc_id", "text").mapInArrow(
        cut, f"anchor long, h1 long, h2 long, doc_id {ids}, start long, windows int")


def _window_hashes(docs: DataFrame, wanted: DataFrame, window: int) -> DataFrame:
    """``w1``, ``w2``, ``doc_id``, ``start`` of each window of the blocks in ``wanted``."""
    def expand(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                (one, two), firsts = _hashed(part)
                doc, at = [], []
                for i, spans in enumerate(part.column("spans").to_pylist()):
                    for span in spans:
                        at.append(firsts[i] + span["start"] + np.arange(span["windows"]))
                        doc.append(np.full(span["windows"], i))
                doc, at = np.concatenate(doc), np.concatenate(at)
                yield pa.record_batch(
                    [_longs(one.of(at, at + window)), _longs(two.of(at, at + window)),
                     part.column("doc_id").take(pa.array(doc)), pa.array(at - firsts[doc], pa.int64())],
                    ["w1", "w2", "doc_id", "start"])

    spans = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))
    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.where("text is not null").select("doc_id", "text").join(spans, "doc_id").mapInArrow(
        expand, f"w1 long, w2 long, doc_id {ids}, start long")


def repeated_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """``doc_id``, ``start`` and ``end`` (exclusive) of runs of repeated words; they may overlap."""
    with shuffles_removed(docs.sparkSession):
        found = blocks(docs, window)
        # What is joined below is stored first, so that Spark can split the rows of a hot key.
        # Most text stands in one document only. Its anchors go first, before blocks are moved.
        anchors = found.groupBy("anchor").agg(
            F.min("doc_id").alias("first"), F.max("doc_id").alias("last"),
            (F.min("h1") != F.max("h1")).alias("differ")).where("first < last").checkpoint()
        parsed = found.join(anchors.select("anchor", "first", "differ"), "anchor").where("differ or doc_id > first").checkpoint()
        key = ["anchor", "h1", "h2"]
        index = parsed.where("differ").groupBy(*key).agg(F.min("doc_id").alias("first")).checkpoint()
        factors = parsed.where("differ").drop("first").join(index, key).select("doc_id", "start", "windows", "first").checkpoint()
        copied = parsed.where("not differ").select("doc_id", "start", "windows").union(
            factors.where("doc_id > first").select("doc_id", "start", "windows"))
        single = _window_hashes(docs, factors.where("doc_id = first"), window).checkpoint()
        earliest = single.groupBy("w1", "w2").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").checkpoint()
    partly = single.join(earliest, ["w1", "w2"]).where("doc_id > first").select("doc_id", "start", F.lit(1).alias("windows"))
    return copied.union(partly).select(
        "doc_id", "start", (F.col("start") + F.col("windows") + F.lit(window - 1)).alias("end"))


def parse(spans: list[tuple[int, int]], window: int) -> list[tuple[int, int]]:
    """The factors of a document, from the spans that earlier documents have.

    A span that starts later than one window after the last copied one begins a new factor,
    even if the two share words: the windows between them are no copies.
    """
    factors: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if factors and start <= factors[-1][1] - window + 1:
            factors[-1] = factors[-1][0], max(factors[-1][1], end)
        else:
            factors.append((start, end))
    return [(start, end) for start, end in factors if end - start >= window]


def without_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every word that repeats a passage of a document with a smaller id.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept``, the other words joined by one
    space, and ``factors``, the repeated passages as runs of words from ``start`` up to
    ``end``, for every row. A null text has no words. Rows with a null
    ``doc_id`` keep all words and are no reference; rows that share an id should
    share their text too, and never count as repeats of each other.
    """
    def cut(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                data, offsets = column_bytes(part.column("text"))
                starts, ends, firsts = word_bounds(data, offsets)
                edges = np.zeros(len(starts) + 1, np.int64)
                factors = [parse([(s["start"], s["end"]) for s in spans or ()], window) for spans in part.column("spans").to_pylist()]
                for first, found in zip(firsts, factors):
                    for start, end in found:
                        edges[first + start] += 1
                        edges[first + end] -= 1
                keep = np.cumsum(edges)[:-1] == 0
                raw = data.tobytes()
                kept = [" ".join(raw[a:b].decode() for a, b in zip(starts[i:j][keep[i:j]].tolist(), ends[i:j][keep[i:j]].tolist()))
                        for i, j in zip(firsts[:-1], firsts[1:])]
                total = np.diff(firsts)
                removed = total - np.diff(np.append(0, np.cumsum(keep))[firsts])
                yield pa.record_batch([part.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                                       pa.array(kept, pa.string()), pa.array([[{"start": a, "end": b} for a, b in f] for f in factors], factor_type)],
                                      ["doc_id", "n_words", "n_removed", "kept", "factors"])

    factor_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    spans = (repeated_spans(docs, window).groupBy("doc_id")
             .agg(F.collect_list(F.struct("start", "end")).alias("spans")))
    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").join(spans, "doc_id", "left").mapInArrow(
        cut, f"doc_id {ids}, n_words long, n_removed long, kept string, factors array<struct<start:long,end:long>>")
