"""What is known of every key of a stream, kept from batch to batch.

Facts about a key have to be of a kind that can be folded together in any order, such as a
least or greatest value. Then it does not matter how late a row arrives or whether it arrives
again. Each micro-batch is folded by key and written as one folder. Once there are ``WIDTH``
folders of a tier, they are folded into one of the next tier, so a row is written again only
as often as the logarithm of the stream's length.

A small list names the folders that count. It is written last, so readers always see whole
batches, and a batch that was stopped is simply done again.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tasklake.session import configure
from tasklake.sources import sinks

WIDTH = 8
Folds = dict[str, Callable[[str], Column]]


def fold(rows: DataFrame, key: list[str], folds: Folds) -> DataFrame:
    return rows.groupBy(*key).agg(*[f(column).alias(column) for column, f in folds.items()])


def _tiers(spark: SparkSession, home: str) -> tuple[int, list[list[str]]]:
    """The number of the last listed batch and the folders of each tier."""
    lists = sinks.children(spark, f"{home}/lists")
    if not lists:
        return -1, []
    return int(lists[-1].rsplit("/", 1)[1].removesuffix(".json")), json.loads(sinks.read_text(spark, lists[-1]))


def start_folding(facts: DataFrame, home: str, key: list[str], folds: Folds, trigger: dict,
                  aside: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    """Fold a stream of ``facts`` into the store at ``home``.

    ``aside`` is given each micro-batch first and returns the rows to go on with.
    """
    configure(facts.sparkSession)

    def write(rows: DataFrame) -> str:
        path = f"{home}/facts/{sinks.version_name()}"
        fold(rows, key, folds).sortWithinPartitions(*key).write.parquet(path)
        return path

    def handle(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        last, tiers = _tiers(spark, home)
        if number <= last:
            return
        rows = aside(batch) if aside else batch
        full = write(rows)
        for tier in range(len(tiers) + 1):
            if tier == len(tiers):
                tiers.append([])
            tiers[tier].append(full)
            if len(tiers[tier]) < WIDTH:
                break
            full, tiers[tier] = write(sinks.read_back(spark, tiers[tier], rows.schema)), []
        sinks.write_text(spark, f"{home}/lists/{number:012d}.json", json.dumps(tiers))

    return (facts.writeStream.foreachBatch(handle).option("checkpointLocation", f"{home}/_checkpoint")
            .trigger(**trigger).start())


def folded(spark: SparkSession, home: str, schema: T.StructType, key: list[str], folds: Folds) -> DataFrame:
    """One row for each key, with everything that the listed batches say of it."""
    folders = [folder for tier in _tiers(spark, home)[1] for folder in tier]
    rows = sinks.read_back(spark, folders, schema) if folders else spark.createDataFrame([], schema)
    return fold(rows, key, folds)
