"""Mix sources to target weights by weighted fair queueing.

Each source is a queue of documents in shuffled order, served again from its
start up to ``max_repeats`` times. A document finishes at the virtual time at
which its source, served in proportion to its weight, has delivered it: the
source's cumulative words divided by the weight. Sorting all copies by that
time interleaves the sources at their weights, and the mix is cut where the
words served reach the budget. A source that runs out leaves the rest of its
share to the others by weight.

No source is ever handled by one task: cumulative words are taken within
``BUCKETS`` slices of the shuffled order, and only the sums of the slices are
added up along a source. The cut is found in the same way: times are dealt to ranges,
the words served are added up range by range, and only the range that holds the cut
is read in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tasklake.llm.text import word_count

BUCKETS = 4096


def numbered(docs: DataFrame) -> DataFrame:
    """Add ``_row``, which tells rows apart even if they repeat an id or have none."""
    return docs.withColumn("_row", F.monotonically_increasing_id())


def sized(docs: DataFrame) -> DataFrame:
    """``_row``, ``doc_id``, ``source`` and ``size`` (words) of every numbered row, stored once.

    Rows stand for themselves even if they repeat an id. A null text has size 0.
    """
    return docs.select("_row", "doc_id", "source", F.coalesce(word_count("text"), F.lit(0)).alias("size")).checkpoint()


def source_targets(sizes: DataFrame, weights: DataFrame, budget_share: float,
                   max_repeats: int) -> DataFrame:
    """``source``, ``source_size``, ``weight``, ``target`` of every source.

    The budget is ``budget_share`` of all words. Targets are in proportion to
    ``weights`` (``source``, ``weight``; positive), but stop at ``max_repeats``
    times a source's size; what they leave is shared again by weight. Null is a
    source like any other.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).alias("t")
    weights = weights.select("source", F.col("weight").cast("double").alias("weight")).alias("w")
    known = (totals.join(weights, F.col("t.source").eqNullSafe(F.col("w.source")))
             .select("t.source", "source_size", "weight")
             .withColumn("_cap", F.col("source_size") * float(max_repeats))
             .withColumn("_full", F.col("_cap") / F.col("weight")))
    # Sources fill up in the order of _full. The service level at which the budget
    # is used up lies before the first source that it does not fill.
    order = Window.orderBy("_full", F.col("source").asc_nulls_last())
    whole = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = F.coalesce(F.sum("_cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = known.withColumn(
        "_level", (F.sum("source_size").over(whole) * budget_share - before) / rest)
    level = F.min(F.when(F.col("_level") <= F.col("_full"), F.struct("_full", "_level"))).over(whole)
    share = F.col("weight") * level["_level"]
    return levels.select("source", "source_size", "weight",
                         F.coalesce(F.least(share, F.col("_cap")), F.col("_cap")).alias("target"))


def queue_positions(sizes: DataFrame, seed: int) -> DataFrame:
    """Add ``before``: the words that precede a document in its source's shuffled order."""
    placed = (sizes.withColumn("_at", F.xxhash64(F.lit(seed), "doc_id"))
              .withColumn("_bucket", F.pmod(F.shiftright("_at", 52), F.lit(BUCKETS)))
              .withColumn("_source", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))))
    slices = placed.groupBy("_source", "_bucket").agg(F.sum("size").alias("_words"))
    earlier = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("_source", "_bucket", F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_start"))
    within = (Window.partitionBy("_source", "_bucket").orderBy("_at", "doc_id", "_row")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (placed.withColumn("_within", F.coalesce(F.sum("size").over(within), F.lit(0)))
            .join(slices, ["_source", "_bucket"])
            .withColumn("before", F.col("_start") + F.col("_within"))
            .drop("_source", "_bucket", "_at", "_within", "_start"))


def cut_time(copies: DataFrame, budget: float) -> float:
    """The virtual time at which ``budget`` words of all ``copies`` are served; infinite if they have no more.

    A copy is served at the weight of its source, from ``start`` words of the source up to
    ``start + size``. Up to a time t, all copies together give t * rate - words, where both sums
    rise when a copy starts and fall when it finishes.
    """
    ends = F.explode(F.array(
        F.struct((F.col("start") / F.col("weight")).alias("time"), F.col("weight").alias("rate"), F.col("start").alias("words")),
        F.struct(F.col("finish").alias("time"), (-F.col("weight")).alias("rate"), (-F.col("start") - F.col("size")).alias("words"))))
    dealt = (copies.where("size > 0").select(ends.alias("e")).select("e.*").repartitionByRange("time")
             .withColumn("part", F.spark_partition_id()).checkpoint())
    sums = [F.sum("rate").alias("rate"), F.sum("words").alias("words")]
    rate, words = 0.0, 0
    for part in dealt.groupBy("part").agg(*sums, F.max("time").alias("last")).orderBy("part").collect():  # one row for each range
        if part["last"] * (rate + part["rate"]) - (words + part["words"]) > budget:
            in_order = Window.partitionBy("part").orderBy("time")
            served = dealt.where(F.col("part") == part["part"]).select("time", *[
                (F.sum(c).over(in_order) + before).alias(c) for c, before in (("rate", rate), ("words", words))])
            last = served.where(F.col("time") * F.col("rate") - F.col("words") <= budget).agg(F.max_by(F.struct("rate", "words"), "time")).first()[0]
            rate, words = last or (rate, words)
            return (budget + words) / rate
        rate, words = rate + part["rate"], words + part["words"]
    return float("inf")


def schedule(sizes: DataFrame, sources: DataFrame, budget_share: float, max_repeats: int, seed: int = 0) -> DataFrame:
    """The mix: one row for each copy of a document, sorted by virtual finish time.

    ``sources`` has the ``source_size`` and ``weight`` of each source. Columns: ``_row``,
    ``doc_id``, ``copy`` (0 for the first), ``finish`` and ``words``, the number of its words
    that the mix takes. That is the whole document, except for the copy that each source is
    serving when the budget ends: of this the mix takes the first words only.
    """
    queued = queue_positions(sizes, seed).alias("q")
    joined = queued.join(sources.alias("t"), F.col("q.source").eqNullSafe(F.col("t.source")))
    start = F.col("copy") * F.col("source_size") + F.col("before")
    copies = (joined.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
              .select("_row", "doc_id", "copy", "size", "weight", start.alias("start"), ((start + F.col("size")) / F.col("weight")).alias("finish")))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    cut = cut_time(copies, total * budget_share)
    part = F.round(F.col("weight") * cut).cast("long") - F.col("start")
    words = F.when(F.col("finish") <= cut, F.col("size")).otherwise(F.least(F.col("size"), part))
    return (copies.withColumn("words", words).where("words > 0")
            .select("_row", "doc_id", "copy", "finish", "words")
            .orderBy("finish", "doc_id", "_row", "copy"))


def cycled_weights(sizes: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Weights for all sources: those of ``cycle`` in turn, by the sources' names, null last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    at = F.element_at(F.array(*map(F.lit, cycle)), (rank % len(cycle) + 1).cast("int"))
    return sizes.select("source").distinct().withColumn("weight", at)


def taken_words(docs: DataFrame, cycle: tuple[float, ...] = (5.0, 2.0, 1.0),
                budget_share: float = 1.5, max_repeats: int = 2, seed: int = 0) -> DataFrame:
    """How many words of each document the mix takes, over all its copies.

    Returns ``doc_id``, ``size``, ``source_size``, ``target`` (of the source) and
    ``taken`` for every row of ``docs``; an empty table gives an empty result.
    """
    sizes = sized(numbered(docs))
    targets = source_targets(sizes, cycled_weights(sizes, cycle), budget_share, max_repeats).checkpoint()
    taken = (schedule(sizes, targets, budget_share, max_repeats, seed).groupBy("_row")
             .agg(F.sum("words").alias("taken")))
    return (sizes.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
            .select("_row", "doc_id", "size", "source_size", "target").join(taken, "_row", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def mixed_documents(docs: DataFrame, cycle: tuple[float, ...] = (5.0, 2.0, 1.0),
                    budget_share: float = 1.5, max_repeats: int = 2, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` in the mix, once for each copy, with ``copy``, ``finish`` and ``words``.

    Sort by ``finish`` to read the sources interleaved at their weights. Rows stand for
    themselves even if they repeat an id or have none. Columns of these names in ``docs`` are
    replaced, and a column named ``_row`` is left out.
    """
    kept = [c for c in docs.columns if c not in ("copy", "finish", "words", "_row")]
    # Numbers of rows hold only as long as the rows are stored with them.
    stored = numbered(docs.select(*kept)).checkpoint()
    sizes = sized(stored)
    targets = source_targets(sizes, cycled_weights(sizes, cycle), budget_share, max_repeats).checkpoint()
    copies = schedule(sizes, targets, budget_share, max_repeats, seed).select("_row", "copy", "finish", "words")
    return stored.join(copies, "_row").select(*kept, "copy", "finish", "words")
