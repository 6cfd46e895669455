"""Turn raw documents into a training mix, stage by stage.

Each stage takes ``(spark, docs, source_dir)`` and returns the documents that it
keeps. ``run`` stores the result of every stage as Parquet in the shared folder of
the session and hands what it reads back to the next one, so a lost executor never
costs more than the current stage. All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasklake.llm import contamination, language, mixing, secret_scan, simhash
from tasklake.llm.text import prepare, read
from tasklake.session import shared_dir

LEAST_LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop texts without letters and texts that are in no language more likely than not."""
    prepare(spark)
    model = language.train(docs)
    found = docs.withColumn("_found", language.language("text", model))
    known = (F.col("_found.lang") != language.UNKNOWN) & (F.col("_found.score") >= LEAST_LANGUAGE_SCORE)
    return found.where(known).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near-duplicates."""
    prepare(spark)
    return simhash.first_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return contamination.without_leaks(docs, read(spark, source_dir, "benchmark", "item_id", "text"))


def mask_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Mask credentials; every document stays."""
    prepare(spark)
    return secret_scan.mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat and cut documents so that sources meet their weights; adds ``copy``, ``finish``, ``words``."""
    prepare(spark)
    return mixing.mixed_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the stored mix."""
    docs = read(spark, source_dir, "documents", "*")
    folder = f"{shared_dir(spark)}/tasklake/corpus/{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
