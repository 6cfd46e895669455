"""Group near-duplicates by SimHash and multi-index hashing.

A fingerprint has 64 bits; documents whose fingerprints differ in at most three
bits are linked. Such fingerprints differ in at most one bit in one of their
two halves. So every fingerprint is filed under each of its halves, and looked
up under each half and the halves one bit away. Whatever is found is verified
on all 64 bits.

Equal fingerprints are merged first, so copies never meet in pairs. If very many
different fingerprints share a half, they are looked up by a quarter of the
other half as well, again with the quarters one bit away: three bits cannot
spoil both quarters. Then a fingerprint meets only those that agree with it on
almost 48 bits, however large the table is.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from tasklake.llm.components import connected_components
from tasklake.llm.text import word_pieces

MAX_BITS = 3
# Fingerprints under one half beyond which a quarter of the other half is used too.
CROWDED = 1000
_LOW = 0xFFFFFFFF


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """SimHash of a text's word shingles, lower-cased in A-Z; 0 without words.

    Repeated shingles count each time. A text of fewer words is one shingle.
    """
    ones, total, carry = np.zeros(64, np.int64), 0, []

    def add(shingles: list[bytes]) -> None:
        nonlocal ones, total
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(seed)), "<u8", len(shingles))
        for at in range(0, len(hashes), 4096):
            bits = np.unpackbits(hashes[at:at + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            ones += bits.sum(0, dtype=np.int64)
        total += len(hashes)

    for words in word_pieces((text or "").encode().lower()):
        words = carry + words
        add([b" ".join(x) for x in zip(*(words[i:] for i in range(shingle_words)))])
        carry = words[max(0, len(words) - shingle_words + 1):]
    if not total and carry:
        add([b" ".join(carry)])
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed long, of every row."""
    @F.arrow_udf(T.LongType())
    def bits(text: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle_words) for t in text], pa.int64())

    return docs.select("doc_id", bits("text").alias("bits"))


def _flips(value, width: int, only_zeros: bool):
    """``value`` and the values one bit away; ``only_zeros`` leaves out those with a bit less."""
    one = F.transform(F.sequence(F.lit(0), F.lit(width - 1)),
                      lambda i: value.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), i)))
    return F.concat(F.array(value), F.filter(one, lambda x: x > value) if only_zeros else one)


def near_pairs(prints: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of different fingerprints (column ``bits``) within ``MAX_BITS`` bits.

    ``bits`` must hold no value twice. Of two halves that differ in one bit, the
    one with the zero looks for the other, so that a pair is found once per half.
    """
    low = F.col("bits").bitwiseAND(F.lit(_LOW))
    high = F.shiftrightunsigned("bits", 32)
    halves = F.array(F.struct(F.lit(0).alias("side"), low.alias("half"), high.alias("other")),
                     F.struct(F.lit(1).alias("side"), high.alias("half"), low.alias("other")))
    filed = prints.select("bits", F.inline(halves))
    sought = filed.select(F.col("bits").alias("b"), "side", F.col("other").alias("b_other"),
                          F.explode(_flips(F.col("half"), 32, True)).alias("half"))
    filed = filed.withColumnRenamed("bits", "a")
    crowded = filed.groupBy("side", "half").count().where(F.col("count") > CROWDED).select("side", "half").checkpoint()
    keys = ["side", "half"]
    near = (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS) & (F.col("a") != F.col("b"))
    plain = sought.join(filed.join(crowded, keys, "left_anti"), keys).where(near).select("a", "b")

    def quarters(other: str):
        return F.array(F.struct(F.lit(0).alias("part"), F.col(other).bitwiseAND(F.lit(0xFFFF)).alias("quarter")),
                       F.struct(F.lit(1).alias("part"), F.shiftright(other, 16).alias("quarter")))

    filed_finer = filed.join(crowded, keys, "left_semi").select("a", *keys, F.inline(quarters("other")))
    sought_finer = (sought.join(crowded, keys, "left_semi").select("b", *keys, F.inline(quarters("b_other")))
                    .withColumn("quarter", F.explode(_flips(F.col("quarter"), 16, False))))
    finer = sought_finer.join(filed_finer, [*keys, "part", "quarter"]).where(near).select("a", "b")
    return plain.union(finer)


def near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Group documents that are linked directly or through others.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the least ``doc_id`` of the group, for every row. Texts
    without words have fingerprint zero and are linked as any other. Rows with a
    null ``doc_id`` are grouped too, but never name a group.
    """
    prints = fingerprints(docs, shingle_words).checkpoint()
    first = prints.groupBy("bits").agg(F.min("doc_id").alias("first")).checkpoint()
    pairs = near_pairs(first.where("first is not null").select("bits")).distinct()
    links = (pairs.join(first.select(F.col("bits").alias("a"), F.col("first").alias("first_a")), "a")
             .join(first.select(F.col("bits").alias("b"), F.col("first").alias("first_b")), "b")
             .select(F.col("first_a").alias("a"), F.col("first_b").alias("b")))
    roots = connected_components(links)
    groups = (first.join(roots, F.col("first") == F.col("node"), "left")
              .select("bits", F.coalesce("root", "first").alias("component_id")))
    return (prints.join(groups, "bits")
            .select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"))


def first_of_each_group(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """The rows of ``docs`` but for documents whose group has a smaller ``doc_id``.

    Rows that share the ``doc_id`` that stays all stay, and so do rows without one.
    """
    extra = near_duplicates(docs, shingle_words).where("doc_id != component_id").select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)
