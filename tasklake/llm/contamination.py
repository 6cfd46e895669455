"""Find benchmark passages in documents through latent semantic retrieval.

1. Benchmark items are cut into passages of up to ``PASSAGE_WORDS`` words. Their
   features are words and pairs of neighbouring words, weighted by how few of all
   documents have them (TF-IDF over the whole corpus).
2. Passages are taken in blocks of ``RANK``. A randomised singular value decomposition
   of each block, computed in Spark, gives as many latent dimensions as it has passages,
   so nothing is lost, however large the benchmark is.
3. Every document is read in overlapping windows. Windows with enough weight are
   folded into the latent space and compared with all passages by cosine.
4. Candidates are verified on their words: the longest common subsequence must
   hold 80% of the passage. A looser paraphrase counts if it has 60% and the last
   sentence of the item, its answer, stands there word for word. An answer of one or
   two words, which may stand anywhere by chance, has to follow the rest of the passage.

Case and punctuation never matter. A large benchmark is searched for in several scans of
the documents, each with about ``ITEMS_AT_ONCE`` items, which bounds what is broadcast.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasklake.llm.text import U64, column_bytes, mix, slices, span_hashes, word_bounds

PASSAGE_WORDS = 48
# A window has four steps. Every passage lies in some window as a whole.
STEP = 16
RANK = 256
ITEMS_AT_ONCE = 2048
# Features are folded to at most this many dimensions before the decomposition.
DIMENSIONS = 1 << 12
LEAST_COSINE = 0.5
SAME_PART, PARAPHRASE_PART = 0.8, 0.6
# Answers of at least this many words may stand anywhere in a window.
ANSWER_WORDS = 3
# Single words that more of the documents have are left to the word pairs.
COMMON_PART = 0.05

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[[c for c in range(33, 128) if not chr(c).isalnum()]] = 32


def folded_text(text: Column) -> Column:
    """``text`` in lower case, with spaces for all signs and spaces beyond ASCII."""
    # The capital form of a sharp s is a double s.
    lower = F.replace(F.lower(text), F.lit("ß"), F.lit("ss"))
    return F.regexp_replace(lower, r"[\p{P}\p{S}\p{Z}&&[^\x00-\x7F]]", " ")


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, without ASCII case and punctuation, and each text's first word."""
    data, offsets = column_bytes(texts)
    data = _PLAIN[data]
    starts, ends, firsts = word_bounds(data, offsets)
    return span_hashes(data, starts, ends), firsts


def _pairs(words: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """A hash for each word and its successor; 0 for the last word of a text."""
    pairs = np.zeros(len(words), U64)
    pairs[:-1] = mix(words[:-1] * U64(3) + words[1:])
    ends = firsts[1:][firsts[1:] > 0]
    pairs[ends - 1] = 0
    return pairs


@dataclass
class Passages:
    """The passages of a benchmark: their words, the item of each and the item's last sentence."""
    items: list
    words: list[np.ndarray]
    answers: list[np.ndarray]
    vocabulary: np.ndarray
    weights: np.ndarray | None = None
    basis: np.ndarray | None = None
    latent: np.ndarray | None = None
    least_energy: float = 0.0

    def __post_init__(self):
        self.seen = np.zeros(1 << 22, bool)
        self.seen[(self.vocabulary & U64((1 << 22) - 1)).astype(np.int64)] = True

    def hits(self, words: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the features of the vocabulary, in order, and their numbers."""
        places, numbers = [], []
        for hashes in (words, _pairs(words, firsts)):
            at = np.flatnonzero(self.seen[(hashes & U64((1 << 22) - 1)).astype(np.int64)])
            number = np.minimum(np.searchsorted(self.vocabulary, hashes[at]), len(self.vocabulary) - 1)
            real = self.vocabulary[number] == hashes[at]
            places.append(at[real])
            numbers.append(number[real])
        place, number = np.concatenate(places), np.concatenate(numbers)
        order = np.argsort(place, kind="stable")
        return place[order], number[order]

    def folded(self, numbers: np.ndarray) -> np.ndarray:
        """The place of a text with these features in the latent space."""
        return self.weights[numbers].astype(np.float32) @ self.basis[numbers % len(self.basis)]


def cut_passages(rows: list) -> list[Passages]:
    """Cut the items (``item_id``, ``text``) into passages, in blocks of ``RANK``; items without words have none."""
    cut = []
    for row in rows:
        text = row["text"] or ""
        own, _ = word_hashes(pa.array([text]))
        last, _ = word_hashes(pa.array([re.split(r"[.!?:]\s+", text.strip())[-1]]))
        for part in np.array_split(own, -(-len(own) // PASSAGE_WORDS)) if len(own) else ():
            cut.append((row["item_id"], part, last))
    blocks = []
    for first in range(0, len(cut), RANK):
        items, words, answers = map(list, zip(*cut[first:first + RANK]))
        features = [x for part in words for x in (part, _pairs(part, np.array([0, len(part)]))[:-1])]
        blocks.append(Passages(items, words, answers, np.unique(np.concatenate(features))))
    return blocks


def document_counts(docs: DataFrame, blocks: list[Passages]) -> tuple[int, list[np.ndarray]]:
    """How many documents there are, and how many have each feature of each block's vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast(blocks)

    def count(batches):
        totals, rows = [np.zeros(len(known.vocabulary), np.int64) for known in shared.value], 0
        for batch in batches:
            for part in slices(batch, "text"):
                words, firsts = word_hashes(part.column("text"))
                rows += part.num_rows
                for known, total in zip(shared.value, totals) if words.size else ():
                    place, number = known.hits(words, firsts)
                    doc = np.searchsorted(firsts, place, "right") - 1
                    once = np.unique(doc * len(total) + number)
                    total += np.bincount(once % len(total), minlength=len(total))
        # The number of documents comes after all features.
        found = np.append(np.concatenate(totals), rows)
        used = np.flatnonzero(found)
        yield pa.record_batch([pa.array(used), pa.array(found[used])], ["number", "n"])

    counts = docs.select("text").mapInArrow(count, "number long, n long").groupBy("number").agg(F.sum("n").alias("n")).toPandas()
    ends = np.cumsum([len(known.vocabulary) for known in blocks])
    out = np.zeros(ends[-1] + 1, np.int64)
    out[counts["number"]] = counts["n"]
    return int(out[-1]), np.split(out[:-1], ends[:-1])


def decompose(spark, passages: Passages, rank: int = RANK, rounds: int = 2, seed: int = 0) -> None:
    """Fill in the latent space of the weighted passages by a randomised SVD over Spark's tasks."""
    size = min(DIMENSIONS, len(passages.vocabulary))
    rows = []
    for words in passages.words:
        _, number = passages.hits(words, np.array([0, len(words)]))
        rows.append((number % size, passages.weights[number]))
    spread = spark.sparkContext.parallelize(rows, max(1, min(len(rows) // 100, 200)))
    width = min(rank + 8, len(rows), size)

    def times(matrix: np.ndarray, back: bool) -> np.ndarray:
        """A'(A M), or (A M)'(A M), where the rows of A are the passages."""
        shared = spark.sparkContext.broadcast(matrix.astype(np.float32))

        def partial(part):
            out = np.zeros(matrix_shape if back else (matrix_shape[1],) * 2, np.float32)
            for number, weight in part:
                row = weight @ shared.value[number]
                if back:
                    np.add.at(out, number, np.outer(weight, row))
                else:
                    out += np.outer(row, row)
            yield out

        matrix_shape = matrix.shape
        return spread.mapPartitions(partial).treeReduce(np.add)

    basis = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, width)))[0]
    for _ in range(rounds):
        basis = np.linalg.qr(times(basis, True))[0]
    values, turn = np.linalg.eigh(times(basis, False))
    keep = np.argsort(values)[::-1][:rank]
    basis = (basis @ turn[:, keep]).astype(np.float32)
    passages.basis = basis
    latent = np.array([passages.folded(passages.hits(w, np.array([0, len(w)]))[1]) for w in passages.words])
    passages.latent = latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
    passages.least_energy = min(float((weight ** 2).sum()) for _, weight in rows)


def common_words(passage: np.ndarray, window: np.ndarray) -> int:
    """Length of the longest common subsequence, with one big integer as a row of bits."""
    places: dict[int, int] = {}
    for i, word in enumerate(passage.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(passage)) - 1
    row = full
    for word in window.tolist():
        match = row & places.get(word, 0)
        if match:
            row = (row + match | row & ~match) & full
    return len(passage) - row.bit_count()


def has_answer(window: np.ndarray, passage: np.ndarray, answer: np.ndarray) -> bool:
    """Whether the answer stands in the window; a short one only right after the rest of its passage."""
    size = len(answer)
    if not 0 < size <= len(window):
        return False
    places = np.flatnonzero((np.lib.stride_tricks.sliding_window_view(window, size) == answer).all(1))
    if size >= ANSWER_WORDS:
        return places.size > 0
    if not np.array_equal(passage[-size:], answer):
        return False
    rest = passage[:-size]
    # A paraphrase may be longer by a quarter.
    reach = len(rest) + len(rest) // 4 + 1
    return any(common_words(rest, window[max(at - reach, 0):at]) + size >= PARAPHRASE_PART * len(passage) for at in places)


def _candidates(words: np.ndarray, firsts: np.ndarray, known: Passages):
    """Windows (text, first word, end) and the passage that each resembles."""
    place, number = known.hits(words, firsts)
    if not place.size:
        return
    sizes = np.diff(firsts)
    steps = -(-sizes // STEP)
    base = np.append(0, np.cumsum(steps))
    text = np.searchsorted(firsts, place, "right") - 1
    step = base[text] + (place - firsts[text]) // STEP
    owner = np.repeat(np.arange(len(sizes)), steps)
    energy = np.bincount(step, known.weights[number] ** 2, minlength=base[-1])
    summed = np.append(0, np.cumsum(energy))
    last = np.minimum(np.arange(base[-1]) + 4, base[owner + 1])
    # A window that shares 60% of a passage's words has at least this part of its weight.
    chosen = np.flatnonzero(summed[last] - summed[:-1] >= known.least_energy * 0.25)
    used, first = np.unique(step, return_index=True)
    ends = np.append(first[1:], len(step))
    for window in np.array_split(chosen, -(-len(chosen) // 2000)) if chosen.size else ():
        latent = np.zeros((len(window), known.basis.shape[1]), np.float32)
        near = np.unique(np.concatenate([window + i for i in range(4)]))
        at = np.searchsorted(used, near)
        near, at = near[at < len(used)], at[at < len(used)]
        near, at = near[used[at] == near], at[used[at] == near]
        sums = np.array([known.folded(number[first[a]:ends[a]]) for a in at])
        for i in range(4):
            of = np.searchsorted(near, window + i)
            there = (of < len(near)) & (window + i < last[window])
            there[there] = near[of[there]] == window[there] + i
            latent[there] += sums[of[there]]
        latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
        for w, p in zip(*np.nonzero(latent @ known.latent.T >= LEAST_COSINE)):
            doc = owner[window[w]]
            begin = firsts[doc] + (window[w] - base[doc]) * STEP
            yield doc, begin, min(begin + 4 * STEP, firsts[doc + 1]), p


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items that stand in documents: ``doc_id``, ``item_id``, ``overlap``, ``has_answer``.

    One row per row of ``docs`` and item. ``overlap`` is the part of the passage's words
    that stand in the document in the same order, ``has_answer`` whether the item's last
    sentence does. Null and empty texts match nothing on either side.
    """
    docs, benchmark = (rows.withColumn("text", folded_text(F.col("text"))) for rows in (docs, benchmark))
    schema = docs.select("doc_id").schema
    for field in benchmark.select("item_id").schema:
        schema = schema.add(field)
    schema = schema.add("overlap", "double").add("has_answer", "boolean")
    items = benchmark.select("item_id", "text").distinct()
    scans = -(-items.count() // ITEMS_AT_ONCE)
    found = docs.sparkSession.createDataFrame([], schema)
    for scan in range(scans):
        # Rows that share an item meet in one scan.
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(scans)) == scan).orderBy("item_id", "text").toArrow()
        blocks = cut_passages(rows.to_pylist())
        if blocks:
            leaks = _leaks_of(docs, blocks, schema, rows.schema.field("item_id").type)
            found = leaks if scan == 0 else found.union(leaks)
    return found


def _leaks_of(docs: DataFrame, blocks: list[Passages], schema, item_type: pa.DataType) -> DataFrame:
    """Search all documents for some blocks of passages."""
    spark = docs.sparkSession
    total, counts = document_counts(docs, blocks)
    for passages, count in zip(blocks, counts):
        single = np.isin(passages.vocabulary, np.concatenate(passages.words))
        passages.weights = np.where(single & (count > COMMON_PART * total), 0.0, np.log1p(total / np.maximum(count, 1)))
        decompose(spark, passages)
    shared = spark.sparkContext.broadcast(blocks)

    def search(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                words, firsts = word_hashes(part.column("text"))
                best: dict[tuple, tuple] = {}
                near = ((known, *found) for known in shared.value for found in _candidates(words, firsts, known)) if words.size else ()
                for known, doc, begin, end, p in near:
                    window, passage = words[begin:end], known.words[p]
                    share = common_words(passage, window) / len(passage)
                    answer = share >= PARAPHRASE_PART and has_answer(window, passage, known.answers[p])
                    if share >= SAME_PART or answer:
                        key = (int(doc), known.items[p])
                        best[key] = max(best.get(key, (0.0, False)), (share, answer))
                keys = list(best)
                yield pa.record_batch(
                    [part.column("doc_id").take(pa.array([k[0] for k in keys], pa.int64())), pa.array([k[1] for k in keys], item_type),
                     pa.array([best[k][0] for k in keys], pa.float64()), pa.array([best[k][1] for k in keys], pa.bool_())],
                    ["doc_id", "item_id", "overlap", "has_answer"])

    return docs.select("doc_id", "text").mapInArrow(search, schema)


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item was found."""
    leaked = find_leaks(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)
