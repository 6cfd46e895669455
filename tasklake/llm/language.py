"""Identify languages by multinomial naive Bayes over hashed character n-grams.

Texts are lower-cased, everything in ASCII that is no letter counts as a space,
and runs of one to three characters are hashed to ``BUCKETS`` features. Training
counts the features of a bounded number of texts per language in Spark; the
resulting matrix of log-probabilities is broadcast and every whole text is
scored with it in numpy.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tasklake.llm.text import slices, some_of_each

BUCKETS = 1 << 15
UNKNOWN = "und"
# A text counts as at most this many n-grams of evidence, so that the score of a
# long text tells how clearly it is in one language, not how long it is.
EVIDENCE = 60
_LETTER = re.compile(r"[^\W\d_]")
_ASCII = np.arange(128, dtype=np.uint32)
_ASCII[[not chr(c).isalpha() for c in range(128)]] = 32


@dataclass(frozen=True)
class Model:
    """``log_probs[i]`` holds the log-probability of every feature in ``languages[i]``."""
    languages: list[str]
    log_probs: np.ndarray


def features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of all texts in a row, and where those of each text start."""
    joined = ("  ".join(texts) + "  ").lower()
    chars = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).copy()
    low = chars < 128
    chars[low] = _ASCII[chars[low]]
    second, third = np.append(chars[1:], 32), np.append(chars[2:], (32, 32))
    grams = np.empty((len(chars), 3), np.uint32)
    grams[:, 0] = chars * np.uint32(0x9E3779B1)
    grams[:, 1] = (grams[:, 0] ^ second) * np.uint32(0x85EBCA6B)
    grams[:, 2] = (grams[:, 1] ^ third) * np.uint32(0xC2B2AE35)
    lengths = np.fromiter((len(t.lower()) + 2 for t in texts), np.int64, len(texts))
    return (grams >> np.uint32(17)).ravel(), 3 * np.append(0, np.cumsum(lengths)[:-1])


def train(labelled: DataFrame, texts_per_language: int = 500, smoothing: float = 0.5) -> Model:
    """Fit a model to ``doc_id``, ``text`` and ``lang``.

    Uses at most ``texts_per_language`` whole texts of each language (at most
    1,000), chosen by a hash of ``doc_id``. Rows with a null text or language
    teach nothing; without any others the model knows no language.
    """
    labelled = labelled.where("text is not null and lang is not null")
    chosen = some_of_each(labelled.select("doc_id", "lang"), "lang", texts_per_language)
    sample = labelled.select("doc_id", "text").join(
        F.broadcast(chosen), "doc_id").select("lang", "text")  # a bounded number per class

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch, "text"):
                for lang, text in zip(part.column("lang").to_pylist(), part.column("text").to_pylist()):
                    grams, _ = features([text])
                    totals[lang] = totals.get(lang, 0) + np.bincount(grams, minlength=BUCKETS)
        for lang, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pa.record_batch([pa.array([lang] * len(used)), pa.array(used), pa.array(counts[used])],
                                  ["lang", "feature", "n"])

    counts = (sample.mapInArrow(count, "lang string, feature long, n long")
              .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.full((len(languages), BUCKETS), smoothing)
    table[counts["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(np.int64), counts["feature"]] += counts["n"]
    return Model(languages, np.log(table / table.sum(1, keepdims=True)).astype(np.float32))


def classify(texts: list[str | None], model: Model) -> tuple[list[str], np.ndarray]:
    """The likeliest language of each text and its probability."""
    grams, starts = features([t or "" for t in texts])
    sizes = np.diff(np.append(starts, len(grams)))
    means = np.array([np.add.reduceat(row[grams], starts, dtype=np.float64) / sizes for row in model.log_probs])
    best = means.argmax(0)
    odds = np.exp((means - means.max(0)) * np.minimum(sizes, EVIDENCE))
    scores = 1 / odds.sum(0)
    known = np.array([bool(t and _LETTER.search(t)) for t in texts])
    return [model.languages[b] if k else UNKNOWN for b, k in zip(best, known)], np.where(known, scores, 0.0)


def language(text: Column | str, model: Model) -> Column:
    """A struct of each whole text's ``lang`` and the ``score`` (0 to 1) that it is right.

    A text that is null or has no letter is ``und`` with score 0, and so is every
    text if the model knows no language.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf(T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())]))
    def predict(column: pa.Array) -> pa.Array:
        labels, scores = [], [np.empty(0)]
        for part in slices(pa.record_batch([column], ["text"]), "text"):
            texts = part.column("text").to_pylist()
            found = classify(texts, shared.value) if shared.value.languages else ([UNKNOWN] * len(texts), np.zeros(len(texts)))
            labels += found[0]
            scores.append(found[1])
        return pa.StructArray.from_arrays([pa.array(labels, pa.string()), pa.array(np.concatenate(scores), pa.float64())],
                                          ["lang", "score"])

    return predict(text)
