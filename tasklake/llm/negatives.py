"""Mine hard negatives: vectors of other labels that score almost as high as a true match.

Vectors are whole numbers (see ``vectors``) and scores are inner products, so all
results are exact. All vectors are indexed in R-trees: rows are sorted into slabs along
one coordinate, each slab along the next one, and so on, until what is left fits a leaf.
Every node keeps the least and greatest value of each coordinate, which bound the score
of an anchor with anything inside.

Spark cuts the first slabs, and every task searches the trees of its own. A queue yields
the node with the highest possible score. A node is left out for the anchors whose score
window it cannot meet and for those that have enough better matches; one that may tie
with their last match is still opened. The best of all tasks are ranked at the end.
Searches are sent to the tasks in blocks of a fixed size.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tasklake.llm.text import prepare, shuffles_removed
from tasklake.llm.vectors import pack, unpack, vector_size, whole_numbers

LEAF_ROWS = 1024
FANOUT = 8
TREE_ROWS = LEAF_ROWS * FANOUT**2
# Searches sent to the tasks at once, and searches that share a queue.
BLOCK = 1 << 17
TOGETHER = 256
# Stands for the score of a match that is still missing.
NONE = -(1 << 62)


def usable_rows(rows: DataFrame, size: int, vector_column: str, id_column: str, label_column: str) -> DataFrame:
    """``id``, ``label``, ``vector`` and two of its coordinates, of the rows that have all of them.

    Of rows that share an id, the one with the least label counts, then the one with the
    least vector.
    """
    def packed(batches):
        for batch in batches:
            places, found = whole_numbers(batch.column(2), size)
            if len(places):
                yield pa.record_batch([*(batch.column(i).take(pa.array(places)) for i in range(2)),
                                       pa.array(pack(found), pa.binary()), pa.array(found[:, 0]), pa.array(found[:, -1])],
                                      ["id", "label", "vector", "first", "last"])

    named = rows.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"),
                        F.col(vector_column).alias("vector")).where("id IS NOT NULL AND label IS NOT NULL")
    return (named.mapInArrow(packed, "id long, label long, vector binary, first long, last long").groupBy("id")
            .agg(F.min(F.struct("label", "vector", "first", "last")).alias("row")).select("id", "row.*"))


def _tiles(vectors: np.ndarray, rows: np.ndarray, axis: int = 1) -> list[np.ndarray]:
    """Rows dealt to leaves, by sorting and cutting along one coordinate after the other."""
    if len(rows) <= LEAF_ROWS:
        return [rows]
    rows = rows[np.argsort(vectors[rows, axis % vectors.shape[1]], kind="stable")]
    parts = min(FANOUT, -(-len(rows) // LEAF_ROWS))
    return [leaf for part in np.array_split(rows, parts) for leaf in _tiles(vectors, part, axis + 1)]


def stored_leaves(rows: DataFrame, size: int) -> DataFrame:
    """The leaves of the trees over all ``usable_rows``: their ids, labels and vectors as bytes."""
    def leaves(batches):
        waiting, count = [], 0

        def tiled():
            table = pa.Table.from_batches(waiting)
            ids, labels = table["id"].to_numpy(), table["label"].to_numpy()
            vectors = unpack(table["vector"].to_pylist(), size)
            vectors = vectors.astype(np.int16 if np.abs(vectors).max() < 1 << 15 else np.int32)
            out = [(ids[leaf].tobytes(), labels[leaf].tobytes(), vectors[leaf].tobytes())
                   for leaf in _tiles(vectors, np.arange(len(ids)))]
            return pa.record_batch([pa.array(column, pa.binary()) for column in zip(*out)], ["ids", "labels", "vectors"])

        for batch in batches:
            waiting.append(batch)
            count += batch.num_rows
            if count >= TREE_ROWS:
                yield tiled()
                waiting, count = [], 0
        if count:
            yield tiled()

    # Ids come last, so that a very common vector is cut, too.
    slabs = rows.repartitionByRange("first", "last", "id").select("id", "label", "vector")
    return slabs.mapInArrow(leaves, "ids binary, labels binary, vectors binary").checkpoint()


def _leaf(ids: bytes, labels: bytes, vectors: bytes, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, np.int64)
    width = len(vectors) // (len(ids) * size)
    return ids, np.frombuffer(labels, np.int64), np.frombuffer(vectors, f"i{width}").reshape(-1, size)


class _Tree:
    """Boxes over some leaves. The last node is the root; leaves come first and have no children."""

    def __init__(self, leaves: list[tuple[np.ndarray, np.ndarray, np.ndarray]]):
        self.leaves = leaves
        low, high = [v.min(0) for _, _, v in leaves], [v.max(0) for _, _, v in leaves]
        self.children: list[list[int]] = [[] for _ in leaves]
        level = list(range(len(leaves)))
        while len(level) > 1:
            groups = [level[i:i + FANOUT] for i in range(0, len(level), FANOUT)]
            level = list(range(len(low), len(low) + len(groups)))
            low += [np.min([low[i] for i in group], 0) for group in groups]
            high += [np.max([high[i] for i in group], 0) for group in groups]
            self.children += groups
        self.low, self.high = np.array(low), np.array(high)


def _number_type(size: int, largest: int) -> type:
    """The fastest type in which inner products of such vectors are exact."""
    most = size * largest**2
    return np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64


class _Searches:
    """Anchors with their labels and score windows, and the ``k`` best matches of each so far."""

    def __init__(self, table: pa.Table, size: int, k: int, same_label: bool):
        self.anchors, self.labels = table["anchor_id"].to_numpy(), table["label"].to_numpy()
        self.low, self.high = table["low"].to_numpy(), table["high"].to_numpy()
        self.vectors = unpack(table["vector"].to_pylist(), size)
        self.k, self.same_label = k, same_label
        self.scores = np.full((len(self.anchors), k), NONE)
        self.ids = np.zeros((len(self.anchors), k), np.int64)

    def visit(self, tree: _Tree) -> None:
        largest = int(max(np.abs(self.vectors).max(), np.abs(tree.low).max(), np.abs(tree.high).max()))
        exact = _number_type(self.vectors.shape[1], largest)
        for first in range(0, len(self.anchors), TOGETHER):
            self._visit(tree, np.arange(first, min(first + TOGETHER, len(self.anchors))), exact)

    def _visit(self, tree: _Tree, group: np.ndarray, exact: type) -> None:
        vectors = self.vectors[group].astype(exact)
        above, below = np.maximum(vectors, 0), np.minimum(vectors, 0)
        queue = []

        def add(nodes):
            low, high = tree.low[nodes].T.astype(exact), tree.high[nodes].T.astype(exact)
            most, least = above @ high + below @ low, above @ low + below @ high
            fits = (most >= self.low[group, None]) & (least <= self.high[group, None])
            for i, node in enumerate(nodes):
                if fits[:, i].any():
                    heapq.heappush(queue, (-most[fits[:, i], i].max(), node, most[:, i], fits[:, i]))

        add([len(tree.low) - 1])
        while queue:
            _, node, most, fits = heapq.heappop(queue)
            need = np.flatnonzero(fits & (most >= self.scores[group, -1]))
            if len(need) and tree.children[node]:
                add(tree.children[node])
            elif len(need):
                self._match(group[need], vectors[need], *tree.leaves[node])

    def _match(self, at: np.ndarray, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray, leaf: np.ndarray) -> None:
        scores = vectors @ leaf.T.astype(vectors.dtype)
        least = np.maximum(self.scores[at, -1], self.low[at])
        hit = (scores >= least[:, None]) & (scores <= self.high[at, None])
        hit &= ((labels == self.labels[at, None]) == self.same_label) & (ids != self.anchors[at, None])
        if hit.sum() > 8 * self.k * len(at):
            # Leave out what the leaf itself has enough better matches for.
            kth = np.partition(np.where(hit, scores, NONE), -self.k, axis=1)[:, -self.k]
            hit &= scores >= kth[:, None]
        row, column = np.nonzero(hit)
        if not len(row):
            return
        changed = np.unique(row)
        search = np.concatenate([at[row], np.repeat(at[changed], self.k)])
        score = np.concatenate([scores[row, column].astype(np.int64), self.scores[at[changed]].ravel()])
        found = np.concatenate([ids[column], self.ids[at[changed]].ravel()])
        order = np.lexsort((found, -score, search))
        search, score, found = search[order], score[order], found[order]
        place = np.arange(len(search)) - np.searchsorted(search, search)
        best = place < self.k
        self.scores[search[best], place[best]] = score[best]
        self.ids[search[best], place[best]] = found[best]


def _best_matches(leaves: DataFrame, size: int, searches: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best matches of each search, ranked from 1; ties go to the smaller id.

    ``searches`` has ``anchor_id``, ``label``, ``vector``, ``positive_id`` and the least and
    greatest score, ``low`` and ``high``. It is read in blocks, each of which meets all leaves.
    """
    searches = searches.checkpoint()
    blocks = max(-(-searches.count() // BLOCK), 1)
    results = []
    for block in range(blocks):
        table = searches.where(F.pmod(F.xxhash64("anchor_id"), F.lit(blocks)) == block).toArrow()

        def search(batches, table=table):
            if not table.num_rows:
                return
            best = _Searches(table, size, k, same_label)
            for batch in batches:
                rows = [_leaf(*row, size) for row in zip(*(column.to_pylist() for column in batch.columns))]
                for first in range(0, len(rows), FANOUT**2):
                    best.visit(_Tree(rows[first:first + FANOUT**2]))
            row, place = np.nonzero(best.scores > NONE)
            for at in range(0, len(row), 1 << 16):
                part, spot = row[at:at + (1 << 16)], place[at:at + (1 << 16)]
                yield pa.record_batch([*(table[c].combine_chunks().take(pa.array(part)) for c in ("anchor_id", "positive_id", "high")),
                                       pa.array(best.ids[part, spot]), pa.array(best.scores[part, spot])],
                                      ["anchor_id", "positive_id", "high", "id", "score"])

        found = leaves.mapInArrow(search, "anchor_id long, positive_id long, high long, id long, score long")
        order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
        results.append(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).checkpoint())
    out = results[0]
    for more in results[1:]:
        out = out.union(more)
    return out


def hard_negatives(rows: DataFrame, anchors: DataFrame, vector_column: str, id_column: str, label_column: str,
                   positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """Negatives for each of ``anchors``, which has the columns of ``rows``.

    The positives of an anchor are its best other rows of the same label. For each of them,
    the negatives are the best rows of other labels that score from ``least_percent`` percent
    of the positive's score up to the whole of it, ranked from 1. A positive that scores below
    zero has none. Rows without an id, a label or a usable vector take no part, and rows that
    share an id count once.
    """
    prepare(rows.sparkSession)
    size = vector_size(rows, vector_column)
    names = (size, vector_column, id_column, label_column)
    with shuffles_removed(rows.sparkSession):
        leaves = stored_leaves(usable_rows(rows, *names), size)
        wanted = usable_rows(anchors, *names).select(F.col("id").alias("anchor_id"), "label", "vector").checkpoint()
        matches = _best_matches(leaves, size, wanted.select(
            "*", F.lit(0).cast("long").alias("positive_id"), F.lit(NONE + 1).alias("low"), F.lit(-NONE).alias("high")),
            positives, same_label=True)
        pairs = wanted.join(matches.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("high")), "anchor_id")
        # The least whole number that is no less than the given part of the score.
        windows = pairs.withColumn("low", F.expr(f"(high * {least_percent} + IF(high > 0, 99, 0)) DIV 100"))
        found = _best_matches(leaves, size, windows, negatives, same_label=False)
    return found.select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
                        F.col("high").alias("positive_score"), F.col("score").alias("negative_score"))
