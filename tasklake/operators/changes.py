"""Change sets: snapshot deltas, change-feed merges, audit rows, legacy rows.

A change row carries ``operation`` (I, U or D) and two row images, ``old``
(null for I) and ``new`` (null for D).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasklake.functions.columns import FINAL_STATES, image_json, quarter_label
from tasklake.operators.state import as_of_col, image
from tasklake.sources.schemas import IMAGE_COLUMNS, TASK_COLUMNS


def snapshot_delta(old: DataFrame, new: DataFrame) -> DataFrame:
    """Inserts, updates and deletes that turn snapshot ``old`` into ``new``.

    Keyed by (tenant, id); a row is updated when any image column differs,
    nulls comparing equal to nulls.
    """
    o = old.select("tenant", "id", image().alias("old"))
    n = new.select("tenant", "id", image().alias("new"))
    j = o.join(n, ["tenant", "id"], "full_outer")
    op = (F.when(F.col("old").isNull(), "I").when(F.col("new").isNull(), "D")
          .when(~F.col("old").eqNullSafe(F.col("new")), "U"))
    return (j.withColumn("operation", op).where(F.col("operation").isNotNull())
            .select("tenant", "id", "operation", "old", "new"))


def merge_delta(base: DataFrame, delta: DataFrame) -> DataFrame:
    """Apply a keyed delta: drop updated and deleted keys, add inserted and
    updated images."""
    touched = delta.where(F.col("operation").isin("U", "D")).select("tenant", "id")
    kept = base.select(*TASK_COLUMNS).join(touched, ["tenant", "id"], "left_anti")
    upserts = delta.where(F.col("operation").isin("I", "U")).select(
        "tenant", *[F.col(f"new.{c}").alias(c) for c in IMAGE_COLUMNS]).select(*TASK_COLUMNS)
    return kept.unionByName(upserts)


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per ``seq``: replays of a change are copies."""
    return changes.dropDuplicates(["seq"])


def change_image() -> Column:
    """The row that a change is about: ``old`` for D, else ``new``."""
    return F.when(F.col("operation") == "D", F.col("old")).otherwise(F.col("new"))


def split_unnamed(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Changes that name a task, and the distinct ones that do not.

    A change whose image is missing or has no id names no task.
    """
    named = change_image()["id"].isNotNull()
    return changes.where(named), distinct_changes(changes.where(~named))


def apply_changes(task: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge a change feed into the task table as upserts and removals.

    A change's key is (tenant, image id, image created_at), from ``new`` for I
    and U and ``old`` for D. Per key only the change with the greatest
    (changed_at, seq) counts, whatever the arrival order: I or U leaves its new
    image, D leaves nothing. Replays of a change are its equals, so they need no
    step of their own. Changes that name no task change nothing. Rows no change
    touches stay as they are.
    """
    img = change_image()
    keyed = changes.where(img["id"].isNotNull()).select(
        "tenant", img["id"].alias("k_id"), img["created_at"].alias("k_created_at"),
        F.struct("changed_at", "seq", "operation", F.col("new").alias("img")).alias("c"))
    latest = (keyed.groupBy("tenant", "k_id", "k_created_at").agg(F.max("c").alias("c"))
              .select("tenant", "k_id", "k_created_at", "c.operation", "c.img"))
    rows = task.select(*TASK_COLUMNS).dropDuplicates()
    cond = [rows["tenant"] == latest["tenant"], rows["id"] == latest["k_id"],
            rows["created_at"].eqNullSafe(latest["k_created_at"])]
    kept = rows.join(latest, cond, "left_anti")
    upserts = latest.where(F.col("operation").isin("I", "U")).select(
        "tenant", *[F.col(f"img.{c}").alias(c) for c in IMAGE_COLUMNS]).select(*TASK_COLUMNS)
    return kept.unionByName(upserts)


def _distinct_keyed(changes: DataFrame) -> DataFrame:
    """Distinct changes that name a task, with their key (tenant, ``k_id``, ``k_created_at``).

    They are sent to their key's task at once, where copies fall away, so what follows
    per key needs no other exchange.
    """
    img = change_image()
    return (changes.where(img["id"].isNotNull())
            .withColumns({"k_id": img["id"], "k_created_at": img["created_at"]})
            .repartition("tenant", "k_id", "k_created_at").dropDuplicates(["tenant", "k_id", "k_created_at", "seq"]))


def task_history(changes: DataFrame) -> DataFrame:
    """Every version of every task that the feed tells of, and when it was valid.

    A version is valid from its change up to the next change of the task, which may be its
    removal; ``valid_to`` is null for the last one. Changes are ordered by (changed_at, seq),
    whatever order they arrive in.
    """
    in_order = Window.partitionBy("tenant", "k_id", "k_created_at").orderBy("changed_at", "seq")
    ended = _distinct_keyed(changes).withColumn("valid_to", F.lead("changed_at").over(in_order))
    return (ended.where(F.col("operation").isin("I", "U"))
            .select("seq", "tenant", "new.*", F.col("changed_at").alias("valid_from"), "valid_to"))


def versions_at(history: DataFrame, at) -> DataFrame:
    """The versions of a ``task_history`` that were valid at an instant, one for each task at most."""
    at = as_of_col(at)
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def reconcile(task: DataFrame, changes: DataFrame) -> DataFrame:
    """Tasks on which the task table and the change feed disagree.

    Rows and changes are folded together, key by key, in one grouping: the last change says
    what the table should hold, and the least and greatest row of a key are both equal to it if
    all rows are. ``problem`` is ``missing``, ``not_removed`` or ``differs``; tasks that the feed
    never names are not judged.
    """
    key = ["tenant", "id", "created_at"]
    row = image()
    img = change_image()
    change = F.struct("changed_at", "seq", "operation", F.struct(*[F.col("new")[c].alias(c) for c in IMAGE_COLUMNS]).alias("due"))
    rows = task.select(*key, row.alias("row"), F.lit(None).alias("change"))
    told = changes.where(img["id"].isNotNull()).select(
        "tenant", img["id"].alias("id"), img["created_at"].alias("created_at"), F.lit(None).alias("row"), change.alias("change"))
    folded = (rows.unionByName(told).repartition(*key).dropDuplicates().groupBy(*key)
              .agg(F.max("change").alias("last"), F.count("row").alias("task_rows"), F.min("row").alias("least"),
                   F.max("row").alias("greatest"))
              .where(F.col("last").isNotNull()))
    due, there = F.col("last.operation") != "D", F.col("task_rows") > 0
    same = F.col("least").eqNullSafe(F.col("last.due")) & F.col("greatest").eqNullSafe(F.col("last.due"))
    problem = F.when(due & ~there, "missing").when(~due & there, "not_removed").when(due & ~same, "differs")
    return (folded.select(*key, problem.alias("problem"), F.col("last.seq").alias("seq"), "task_rows")
            .where(F.col("problem").isNotNull()))


def undo_changes(task: DataFrame, changes: DataFrame, since) -> tuple[DataFrame, DataFrame]:
    """The task table without the changes recorded since a time, and the changes that cannot be undone.

    The earliest of them decides for each task: what it created goes, and what it changed or
    removed comes back as it was, as one row. Changes that name no task, and deciding updates
    that do not say what the task was before, are set aside; the rows of these tasks stay.
    """
    recent = changes.where(F.col("changed_at") >= as_of_col(since))
    named, unnamed = split_unnamed(recent)
    img = change_image()
    first = (named.groupBy("tenant", img["id"].alias("k_id"), img["created_at"].alias("k_created_at"))
             .agg(F.min_by(F.struct(*[F.col(f.name) for f in changes.schema.fields]), F.struct("changed_at", "seq")).alias("c"))
             .select("k_id", "k_created_at", "c.*"))
    lost = (F.col("operation") == "U") & F.col("old.id").isNull()
    undone = first.where(~lost)
    rows = task.select(*TASK_COLUMNS).dropDuplicates()
    same = [rows["tenant"] == undone["tenant"], rows["id"] == undone["k_id"], rows["created_at"].eqNullSafe(undone["k_created_at"])]
    restored = undone.where(F.col("operation") != "I").select("tenant", "old.*").select(*TASK_COLUMNS)
    return (rows.join(undone, same, "left_anti").unionByName(restored),
            unnamed.unionByName(first.where(lost).select(*unnamed.columns)))


def audit_rows(changes: DataFrame, userid: str = "scheduler", app: str | None = None) -> DataFrame:
    """One audit row per change: I and U carry the new image, D the old one.

    A soft delete arrives as an update and stays U. ``data`` is the image as
    JSON with every key present (nulls kept) and UTC microsecond timestamps.
    """
    img = change_image()
    return distinct_changes(changes).select(
        "seq", "tenant", "id", "operation", F.col("changed_at").alias("executed_at"),
        F.lit(userid).cast("string").alias("userid"), F.lit(app).cast("string").alias("app"),
        image_json(F.struct(*[img[c].alias(c) for c in IMAGE_COLUMNS])).alias("data"))


def task_json(tasks: DataFrame) -> DataFrame:
    """Tasks as JSON lines: tenant, id, created_at and the six-key ``json``."""
    return tasks.select("tenant", "id", "created_at", image_json(image()).alias("json"))


def archive_label(closed_col: str = "inactive_since"):
    """``active`` while open, else the calendar quarter it closed in (2026q2)."""
    return F.when(F.col(closed_col).isNull(), F.lit("active")).otherwise(
        quarter_label(F.col(closed_col)))


def backfill_legacy(legacy: DataFrame, as_of) -> DataFrame:
    """First-generation rows in the live task columns.

    Only final states are kept; ``inactive_since`` is ``deleted_at`` if set,
    else ``as_of`` for failed or done, else null.
    """
    s = F.col("state")
    return legacy.select(
        "tenant", "id", "typ", F.when(s.isin(*FINAL_STATES), s).alias("state"), "created_at",
        "not_before",
        F.when(F.col("deleted_at").isNotNull(), F.col("deleted_at"))
        .when(s.isin("failed", "done"), as_of_col(as_of)).alias("inactive_since"))


def remap_states(df: DataFrame, mapping: dict[str, str], domain) -> DataFrame:
    """Rewrite ``state`` through ``mapping`` (unmapped values kept) and flag
    rows whose new value lies outside ``domain`` (compared exactly)."""
    old = F.col("state")
    if mapping:
        pairs = [x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))]
        new = F.coalesce(F.try_element_at(F.create_map(*pairs), old), old)
    else:
        new = old
    return df.select("id", "tenant", old.alias("old_state"), new.alias("state"),
                     F.coalesce(new.isin(*domain), F.lit(False)).alias("in_domain"))
