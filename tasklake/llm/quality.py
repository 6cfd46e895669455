"""Rank documents by quality with a Bradley-Terry model of preference pairs.

Every good text is preferred to every bad one. The model gives a text a strength,
a weighted sum of its features, and the probability that one text is preferred to
another is the logistic function of the difference of their strengths. Weights are
learned by logistic loss on the differences of features over all pairs of labelled
texts. Pairs are not listed: texts of one label and nearly the same strength are
pooled, and the loss follows from sums over each pool, which Spark adds up once for
each step of Newton's method. A quantile of the strengths of all labelled texts is
the threshold between good and bad ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tasklake.llm.text import column_bytes, shuffles_removed, slices, span_hashes, word_bounds

# A text at the threshold has this score.
THRESHOLD = 0.7
# Pools of texts are this wide in strength near the average text, and wider far from it.
POOL_WIDTH = 1 / 32
# Ranges of strength that are counted at once in the search for the threshold.
RANGES = 1000


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values between each bound and the next."""
    return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[bounds])


def features(texts: pa.Array) -> np.ndarray:
    """One row per text of shares and means that tell prose from lists, shouting, noise and repetition."""
    data, offsets = column_bytes(texts)
    starts, ends, firsts = word_bounds(data, offsets)
    size, n = np.maximum(np.diff(offsets), 1), np.maximum(np.diff(firsts), 1)
    upper = (data >= 65) & (data <= 90)
    letters = upper | (data >= 97) & (data <= 122) | (data >= 128)
    digits = (data >= 48) & (data <= 57)
    space = (data == 32) | (data >= 9) & (data <= 13)
    marks = ~(letters | digits | space)
    stops = (data == 44) | (data == 46)
    out = [np.log1p(np.diff(firsts)), _sums(upper, offsets) / np.maximum(_sums(letters, offsets), 1),
           _sums(digits, offsets) / size, _sums(marks & ~stops, offsets) / size, _sums(stops, offsets) / size,
           np.log1p(_sums(data == 10, offsets)) - np.log1p(np.diff(firsts))]
    if starts.size:
        words = span_hashes(data, starts, ends)
        text = np.repeat(np.arange(len(texts)), np.diff(firsts))
        same = np.append(False, (words[1:] == words[:-1]) & (text[1:] == text[:-1]))
        order = np.lexsort((words, text))
        first = np.append(True, (words[order][1:] != words[order][:-1]) | (text[order][1:] != text[order][:-1]))
        noisy = marks[ends - 1] & ~stops[ends - 1]
        single = ends - starts == 1
        lengths = ends - starts
        out += [_sums(same, firsts) / n, _sums(first, firsts) / n / (1 + np.log(n)), _sums(noisy, firsts) / n,
                _sums(single, firsts) / n, np.log1p(_sums(lengths, firsts) / n)]
    else:
        out += [np.zeros(len(texts))] * 5
    rows = np.stack(out, axis=1)
    return np.concatenate([rows, np.sqrt(rows[:, 1:4]), np.sqrt(rows[:, 6:7]), np.sqrt(rows[:, 8:9])], axis=1)


@dataclass(frozen=True)
class Model:
    """Strength is ``features @ weights``; ``threshold`` is the strength at the chosen quantile."""
    weights: np.ndarray
    threshold: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        lead = features(texts) @ self.weights - self.threshold
        return 1 / (1 + np.exp(-np.clip(lead, -30, 30)) * (1 - THRESHOLD) / THRESHOLD)


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def _measured(texts: pa.Array) -> pa.Array:
    """The features of each text."""
    rows = [features(part.column("text")) for part in slices(pa.record_batch([texts], ["text"]), "text")]
    sizes = np.concatenate([[0], *(np.full(len(r), r.shape[1]) for r in rows)])
    return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()),
                                    pa.array(np.concatenate([np.empty(0), *(r.ravel() for r in rows)])))


def _pools(texts: DataFrame, centre: np.ndarray, scale: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pools of good and of bad texts by the strength that ``weights`` give to their scaled features.

    A pool is the sum of the products of each pair of its texts' features, with a first
    feature that is always 1. So it also holds the number of texts and the sum of each feature.
    """
    def pooled(batches):
        sums: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = (batch.column("features").flatten().to_numpy().reshape(batch.num_rows, -1) - centre) / scale
            place = np.rint(30 * np.arcsinh(rows @ weights / 30) / POOL_WIDTH).astype(np.int64)
            keys = np.stack([batch.column("quality").to_numpy(), place], axis=1)
            order = np.lexsort(keys.T)
            keys, rows = keys[order], np.column_stack([np.ones(len(rows)), rows])[order]
            times = batch.column("n").to_numpy()[order, None]
            starts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(1)))
            products = np.add.reduceat((times * rows)[:, :, None] * rows[:, None, :], starts)
            for key, product in zip(map(tuple, keys[starts].tolist()), products):
                sums[key] = sums.get(key, 0) + product
        if sums:
            yield pa.record_batch([*map(pa.array, zip(*sums)), pa.array([p.ravel() for p in sums.values()])],
                                  ["quality", "place", "products"])

    found = (texts.mapInArrow(pooled, "quality long, place long, products array<double>").groupBy("quality", "place")
             .agg(Summarizer.sum(array_to_vector("products")).alias("products")).orderBy("quality", "place").collect())
    size = len(centre) + 1
    good, bad = ([r["products"].toArray() for r in found if r["quality"] == q] for q in (1, 0))
    return np.reshape(good, (-1, size, size)), np.reshape(bad, (-1, size, size))


def _newton_step(good: np.ndarray, bad: np.ndarray, weights: np.ndarray, penalty: float) -> np.ndarray:
    """The change of the weights that one step of Newton's method makes, from all pairs of pools."""
    (n_good, sum_good), (n_bad, sum_bad) = ((pools[:, 0, 0], pools[:, 0, 1:]) for pools in (good, bad))
    gaps = (sum_good @ weights / n_good)[:, None] - sum_bad @ weights / n_bad
    wrong = 1 / (1 + np.exp(np.clip(gaps, -30, 30)))
    bend = wrong * (1 - wrong)
    pairs = n_good.sum() * n_bad.sum()
    slope = (wrong @ n_bad @ sum_good - n_good @ wrong @ sum_bad) / pairs - penalty * weights
    mixed = sum_good.T @ bend @ sum_bad
    curve = (np.tensordot(bend @ n_bad, good[:, 1:, 1:], 1) + np.tensordot(n_good @ bend, bad[:, 1:, 1:], 1)
             - mixed - mixed.T) / pairs + penalty * np.eye(len(weights))
    return np.linalg.solve(curve, slope)


def _threshold(strengths: DataFrame, turned_down: int) -> float:
    """The strength below which are ``turned_down`` texts, or fewer where equal texts would be parted.

    Each row of ``strengths`` stands for ``n`` texts. They are counted by ranges of strength,
    and again within the range of the first text that is not turned down, until it is found.
    """
    low, high = strengths.agg(F.min("strength"), F.max("strength")).first()
    below = low
    while low < high:
        place = F.floor((F.col("strength") - low) * (RANGES / (high - low)))
        ranges = (strengths.where(F.col("strength").between(low, high)).groupBy(place.alias("place"))
                  .agg(F.sum("n").alias("n"), F.min("strength").alias("low"), F.max("strength").alias("high"))
                  .orderBy("place").collect())
        for part in ranges:
            if part["n"] > turned_down:
                break
            turned_down -= part["n"]
            below = part["high"]
        low, high = part["low"], part["high"]
    return (below + low) / 2


def train(docs: DataFrame, labels: DataFrame, penalty: float = 1e-3) -> Model:
    """Fit a model to ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``quality``: 1 or 0).

    Learns from every whole text that has a label. The threshold turns down as many of
    them as have label 0. Rows with a null label or text teach nothing. Without texts of
    both kinds, every text gets the score of the threshold.
    """
    labels = (labels.where("quality in (0, 1)").groupBy("doc_id", F.col("quality").cast("long").alias("quality"))
              .agg(F.count("*").alias("n")))
    size = features(pa.array([""])).shape[1]
    with shuffles_removed(docs.sparkSession):
        # Texts are measured before the join, so that only their features are shuffled.
        texts = (docs.where("text is not null").select("doc_id", _measured("text").alias("features"))
                 .join(labels, "doc_id").select("quality", "n", "features").hint("rebalance").checkpoint())
        weights, centre, scale = np.zeros(size), np.zeros(size), np.ones(size)
        good, bad = _pools(texts, centre, scale, weights)
        if not len(good) or not len(bad):
            return Model(weights, 0.0)
        total = good.sum(0) + bad.sum(0)
        centre = total[0, 1:] / total[0, 0]
        scale = np.sqrt(np.maximum(total.diagonal()[1:] / total[0, 0] - centre**2, 0)) + 1e-6
        for _ in range(25):
            step = _newton_step(*_pools(texts, centre, scale, weights), weights, penalty)
            weights = weights + step
            if np.abs(step).max() < 1e-3:
                break
        weights = weights / scale
        products = F.zip_with("features", F.array(*map(F.lit, weights.tolist())), lambda x, w: x * w)
        strengths = texts.select("n", F.aggregate(products, F.lit(0.0), lambda total, x: total + x).alias("strength"))
        return Model(weights, _threshold(strengths, round(bad[:, 0, 0].sum())))


def quality_score(text: Column | str, model: Model) -> Column:
    """Score of each whole text from 0 to 1, at least ``THRESHOLD`` for good ones; null reads as empty."""
    @F.arrow_udf(T.DoubleType())
    def score(column: pa.Array) -> pa.Array:
        parts = [model.scores(part.column("text")) for part in slices(pa.record_batch([column], ["text"]), "text")]
        return pa.array(np.concatenate(parts) if parts else np.empty(0), pa.float64())

    return score(text)
