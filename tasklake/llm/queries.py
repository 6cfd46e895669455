"""The corpus operators applied to a folder of tables.

Every function takes ``(spark, source_dir)``, works on the whole of its table. Most return one row
per row of it; ``benchmark_leaks`` returns what it found, and ``whitened_embeddings`` four
rows per vector. Models learn only from documents outside the held-out
quarter, so that their accuracy can be measured on the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasklake.llm import (contamination, language, mixing, page_text, pseudonyms, quality, secret_scan, simhash,
                          substrings, whitening)
from tasklake.llm.text import read

KEY_CONF = "spark.tasklake.pseudonymKey"
BASE_SECRETS = ("assign", "access", "hex")


def held_out():
    """Whether a document is in the quarter that models never learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def mixed_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix takes that is half as large again as the corpus.

    Sources weigh 5, 2, 1 in turn by name, and no document is taken more than twice.
    """
    return mixing.taken_words(read(spark, source_dir, "documents", "doc_id", "source", "text"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The SimHash of each document and the group of near-duplicates that it is in."""
    return simhash.near_duplicates(read(spark, source_dir, "documents", "doc_id", "text"))


def pseudonymized(spark: SparkSession, source_dir: str) -> DataFrame:
    """All texts with personal numbers and dates replaced, and how many there were.

    The key comes from the session's ``spark.tasklake.pseudonymKey``. Set it to keep
    pseudonyms secret; without it they only keep the values out of sight.
    """
    docs = read(spark, source_dir, "documents", "doc_id", "text")
    return pseudonyms.pseudonymize(docs, spark.conf.get(KEY_CONF, "tasklake"))


def languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of each document and how likely it is."""
    docs = read(spark, source_dir, "documents", "doc_id", "text", "lang")
    model = language.train(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), language.language("text", model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of each document, how many repeat 50 words of an earlier one, and a digest of the others."""
    kept = substrings.without_repeats(read(spark, source_dir, "documents", "doc_id", "text"), window=50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each document holds credentials; counts and digest are of the three base rules."""
    found = read(spark, source_dir, "documents", "doc_id", "text").select("doc_id", secret_scan.secret_spans("text").alias("found"))

    def count(kind: str):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("found", lambda s: s["kind"].isin(*BASE_SECRETS))
    return found.select("doc_id", *map(count, BASE_SECRETS), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quality score for each document, learned from ``labels``, and whether it is good enough."""
    docs = read(spark, source_dir, "documents", "doc_id", "text")
    labels = read(spark, source_dir, "labels", "doc_id", "quality")
    model = quality.train(docs, labels.where(~held_out()))
    return (docs.select("doc_id", held_out().alias("held_out"), quality.quality_score("text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= quality.THRESHOLD).cast("int")))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents hold which items of ``benchmark``, word for word or paraphrased."""
    return contamination.find_leaks(read(spark, source_dir, "documents", "doc_id", "text"),
                                    read(spark, source_dir, "benchmark", "item_id", "text"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of each web page."""
    return (page_text.extract(read(spark, source_dir, "pages", "page_id", "url", "html"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every vector of ``embeddings`` on the first four principal components, each with variance one."""
    return (whitening.whiten(read(spark, source_dir, "embeddings", "vec_id", "embedding"), "embedding", components=4)
            .select("vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"))
