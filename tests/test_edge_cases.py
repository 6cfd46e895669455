"""Cases that earlier versions of the jobs got wrong, on rows made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tasklake.operators.ingest import judge_requests
from tasklake.plans import layout
from tasklake.session import lake_root
from tasklake.sources import sinks


def test_appends_without_a_success_marker_store_nothing_twice(spark, out_dir):
    df = spark.createDataFrame([(1, "a"), (2, None)], "k int, month string")
    for _ in range(2):
        assert sinks.append_absent(df, f"{out_dir}/t", ["k"], ["month"]).count() == 2
        if os.path.exists(f"{out_dir}/t/_SUCCESS"):
            os.rename(f"{out_dir}/t/_SUCCESS", f"{out_dir}/marker")
    assert spark.read.parquet(f"{out_dir}/t").count() == 2


# Deliberately malformed request bodies, made up for the test.
@pytest.mark.parametrize("body", ['{"task_type":"type_a"}}', '{"task_type":"type_a"} {"x":1}', "{'task_type':'type_a'}",
                                  '{"task_type":"type_a"}] }', '{"task_type":"type\n_a"}', "", "[]", None])
def test_only_json_objects_are_accepted(spark, body):
    rows = spark.createDataFrame([(body,)], "body string").withColumn("received_at", F.current_timestamp())
    assert judge_requests(rows).first()["reason"] == "malformed"


# Request bodies with repeated keys, made up for the test.
@pytest.mark.parametrize("body, task_type", [('{"x":1,"x":2,"task_type":"type_a"}', "type_a"), ('{"task_type":"no","task_type":"type_b"}', "type_b"),
                                             ('{"x":{"y":1,"y":2},"task_type":"type_c"}', "type_c")])
def test_objects_may_repeat_keys(spark, body, task_type):
    rows = spark.createDataFrame([(body,)], "body string").withColumn("received_at", F.current_timestamp())
    judged = judge_requests(rows).first()
    assert (judged["reason"], judged["task_type"]) == (None, task_type)


@pytest.mark.parametrize("offset, utc", [("Z", "12:00"), ("+20:00", "16:00"), ("-23:59", "11:59"), ("+23:59", "12:01"), ("+00:30", "11:30")])
def test_every_offset_is_accepted(spark, offset, utc):
    body = f'{{"task_type":"type_a","not_before":"2026-01-02T12:00:00{offset}"}}'
    rows = spark.createDataFrame([(body,)], "body string").withColumn("received_at", F.lit("2026-01-02").cast("timestamp"))
    got = judge_requests(rows).select("reason", F.date_format("not_before", "HH:mm").alias("at")).first()
    assert tuple(got) == (None, utc)


def test_an_empty_tenant_name_is_a_name(spark, data_root):
    assert layout.scope_tenant(spark, f"{data_root}/sf0.001", "").count() == 0


def test_lake_of_a_uri_does_not_depend_on_the_working_directory(spark, monkeypatch, tmp_path):
    one = lake_root(spark, "hdfs://node/exports/")
    monkeypatch.chdir(tmp_path)
    assert lake_root(spark, "hdfs://node/exports") == one


def test_ranges_from_the_monthly_layout_equal_those_of_the_table(spark, data_root, out_dir):
    source = f"{data_root}/sf0.001"
    tasks = layout.read_table_range(spark, source, "2026-01-01T00:00:00Z", "2026-07-01T00:00:00Z")
    sinks.write_monthly(tasks, "created_at", out_dir)
    stored = layout.read_table_range(spark, source, monthly_dir=sinks.latest_version(spark, out_dir))
    direct = layout.read_table_range(spark, source)
    assert stored.count() == direct.count() > 0 and stored.exceptAll(direct).count() == 0
