"""Plan properties that matter at scale."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tasklake.sources import sinks
from tests.rows import plan_text

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def _windows_in_one_partition(plan: str) -> list[str]:
    """Window definitions whose first part is already a sort order or the frame."""
    firsts = [part.split(",")[0] for part in plan.split("windowspecdefinition(")[1:]]
    return [x for x in firsts if " ASC " in x or " DESC " in x or x.startswith("specifiedwindowframe")]


def test_a_window_over_everything_is_noticed(spark):
    df = spark.range(5)
    assert _windows_in_one_partition(plan_text(df.withColumn("n", F.row_number().over(Window.orderBy("id")))))
    assert not _windows_in_one_partition(
        plan_text(df.withColumn("n", F.row_number().over(Window.partitionBy("id").orderBy("id")))))


def test_versions_are_new_folders_and_appends_skip_stored_keys(spark, out_dir):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    first = sinks.write_version(df, f"{out_dir}/t")
    second = sinks.write_version(df, f"{out_dir}/t")
    assert first != second and sinks.latest_version(spark, f"{out_dir}/t") == second
    sinks.append_absent(df, f"{out_dir}/a", ["k"])
    more = spark.createDataFrame([(2, "changed"), (3, "c")], "k int, v string")
    stored = sinks.append_absent(more, f"{out_dir}/a", ["k"])
    assert sorted(map(tuple, stored.collect())) == [(2, "b"), (3, "c")]
    table = sinks.read_back(spark, f"{out_dir}/a", df.schema)
    assert sorted(map(tuple, table.collect())) == [(1, "a"), (2, "b"), (3, "c")]


def test_appends_compare_only_touched_partitions(spark, out_dir):
    df = spark.createDataFrame([(1, "a", "m1"), (2, "b", "m2")], "k int, tenant string, month string")
    sinks.append_absent(df, f"{out_dir}/p", ["k"], ["tenant", "month"])
    batch = spark.createDataFrame([(1, "a", "m1"), (3, "a", "m1")], df.schema)
    stored = sinks.append_absent(batch, f"{out_dir}/p", ["k"], ["tenant", "month"])
    assert sorted(r.k for r in stored.collect()) == [1, 3]
    touched = sinks._touched(sinks.read_back(spark, f"{out_dir}/p", df.schema), batch,
                             ["tenant", "month"])
    assert "PartitionFilters: [isnotnull(tenant" in plan_text(touched) or \
        "tenant IN (a)" in plan_text(touched)
    assert sorted(r.k for r in touched.collect()) == [1, 3]


def test_loaders_shuffle_accepted_rows_once(spark, data_root):
    from tasklake.operators.quality import distinct_by_key
    from tasklake.sources.tables import read_table

    task = read_table(spark, "task", f"{data_root}/sf0.001")
    alone = distinct_by_key(task, ["tenant", "id", "created_at"]).where("NOT repeated_key")
    assert plan_text(alone, "simple").count("Exchange") == 1
