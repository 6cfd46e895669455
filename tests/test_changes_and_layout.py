"""Change sets, legacy rows and the monthly layout on hand-made rows."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from tasklake.operators import changes as ch
from tasklake.operators import state as st
from tasklake.plans.changes import apply_task_changes
from tasklake.sources import sinks
from tasklake.sources.schemas import LEGACY_TASK, TASK
from tasklake.sources.tables import month_labels_between, read_monthly
from tests.rows import AS_OF, changes, empty_queue, plan_text, t, tasks, tid, utc

C = t("2026-06-01T00:00:00")


def img(i, state=None, closed=None):
    return (tid(i), "type_a", state, C, None, closed)


def test_applying_a_delta_gives_the_new_snapshot(spark):
    old_rows = [("a", tid(i), "type_a", None, C, None, None) for i in range(6)]
    new_rows = [("a", tid(i), "type_a", "done" if i % 2 else None, C, None,
                 C if i % 2 else None) for i in range(1, 8)]
    old = st.snapshot(tasks(spark, old_rows), empty_queue(spark), AS_OF)
    new = st.snapshot(tasks(spark, new_rows), empty_queue(spark), AS_OF)
    delta = ch.snapshot_delta(old, new)
    ops = {r.id: r.operation for r in delta.collect()}
    assert ops == {tid(0): "D", tid(1): "U", tid(3): "U", tid(5): "U", tid(6): "I", tid(7): "I"}
    merged = ch.merge_delta(old, delta)
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, new.select(*merged.columns)
                                                              .collect()))


def test_change_feed_latest_change_wins(spark):
    rows = [("a", tid(1), "type_a", None, C, None, None),
            ("a", tid(2), "type_a", None, C, None, None),
            ("a", tid(3), "type_a", None, C, None, None)]
    feed = changes(spark, [
        (5, "a", tid(1), "U", t("2026-06-03T00:00:00"), img(1), img(1, "done", C)),
        (4, "a", tid(1), "U", t("2026-06-02T00:00:00"), img(1), img(1, "failed", C)),
        (6, "a", tid(2), "D", t("2026-06-02T00:00:00"), img(2), None),
        (6, "a", tid(2), "D", t("2026-06-02T00:00:00"), img(2), None),
        (7, "a", tid(4), "I", t("2026-06-02T00:00:00"), None, img(4))])
    got = {r.id: r.state for r in ch.apply_changes(tasks(spark, rows), feed).collect()}
    assert got == {tid(1): "done", tid(3): None, tid(4): None}


def test_changes_that_name_no_task_are_quarantined_once(spark, data_root, out_dir):
    folder = f"{data_root}/odd"
    for _ in range(2):
        merged = apply_task_changes(spark, folder, out_dir=out_dir)
        assert merged.where("id IS NULL").isEmpty()
    feed = spark.read.parquet(f"{folder}/task_change.parquet").dropDuplicates(["seq"]).collect()
    images = {r.seq: r.old if r.operation == "D" else r.new for r in feed}
    unnamed = sorted(seq for seq, image in images.items() if image is None or image.id is None)
    stored = [r.seq for r in spark.read.parquet(f"{out_dir}/quarantine/task_change").collect()]
    assert unnamed and sorted(stored) == unnamed


def test_audit_rows_carry_the_right_image(spark):
    feed = changes(spark, [
        (1, "a", tid(1), "I", C, None, img(1)),
        (2, "a", tid(1), "U", C, img(1), img(1, "deleted", C)),
        (2, "a", tid(1), "U", C, img(1), img(1, "deleted", C)),
        (3, "a", tid(1), "D", C, img(1, "deleted", C), None)])
    rows = {r.seq: r for r in ch.audit_rows(feed).collect()}
    assert sorted(rows) == [1, 2, 3]
    assert [rows[s].operation for s in (1, 2, 3)] == ["I", "U", "D"]
    data = json.loads(rows[2].data)
    assert list(data) == ["id", "typ", "state", "created_at", "not_before", "inactive_since"]
    assert data["state"] == "deleted" and data["not_before"] is None
    assert data["created_at"] == "2026-06-01T00:00:00.000000Z"
    assert json.loads(rows[3].data)["state"] == "deleted"


def test_json_keeps_nulls_and_microseconds(spark):
    rows = [("a", tid(1), 'type "a"\n', None, t("2026-06-01T12:34:56.000007"), None, None)]
    line = ch.task_json(tasks(spark, rows)).first().json
    assert line == ('{"id":"' + tid(1) + '","typ":"type \\"a\\"\\n","state":null,'
                    '"created_at":"2026-06-01T12:34:56.000007Z","not_before":null,'
                    '"inactive_since":null}')


def test_backfill_and_archive_labels(spark):
    legacy = spark.createDataFrame([
        (tid(1), "a", "type_a", "running", C, None, None),
        (tid(2), "a", "type_a", "done", C, None, None),
        (tid(3), "a", "type_a", "deleted", C, None, None),
        (tid(4), "a", "type_a", "finished", C, t("2025-12-31T23:59:59"), None)], LEGACY_TASK)
    got = {r.id: (r.state, utc(r.inactive_since), r.archive) for r in
           ch.backfill_legacy(legacy, AS_OF).withColumn("archive", ch.archive_label()).collect()}
    assert got == {tid(1): (None, None, "active"), tid(2): ("done", AS_OF, "2026q3"),
                   tid(3): ("deleted", None, "active"),
                   tid(4): (None, t("2025-12-31T23:59:59"), "2025q4")}


def test_remap_flags_states_outside_the_domain(spark):
    legacy = spark.createDataFrame([
        (tid(1), "a", "type_a", "finished", C, None, None),
        (tid(2), "a", "type_a", "runningfinished", C, None, None),
        (tid(3), "a", "type_a", "done", C, None, None)], LEGACY_TASK)
    domain = ("pending", "deleted", "running", "failed", "done")
    plain = {r.id: (r.state, r.in_domain) for r in ch.remap_states(legacy, {}, domain).collect()}
    assert plain == {tid(1): ("finished", False), tid(2): ("runningfinished", False),
                     tid(3): ("done", True)}
    mapped = ch.remap_states(legacy, {"finished": "done", "runningfinished": "done"}, domain)
    assert all(r.in_domain for r in mapped.collect())


def test_month_labels_between():
    assert month_labels_between("2026-03-01T00:00:00Z", "2026-05-01T00:00:00Z") == [
        "y2026m03", "y2026m04"]
    assert month_labels_between("2026-11-15T00:00:00Z", "2027-01-01T00:00:01Z") == [
        "y2026m11", "y2026m12", "y2027m01"]


def test_monthly_layout_round_trip_prunes_months(spark, out_dir):
    rows = [("a", tid(i), "type_a", None, t(f"2026-0{1 + i % 6}-10T00:00:00"), None, None)
            for i in range(60)]
    df = tasks(spark, rows).withColumn("month", F.date_format("created_at", "'y'yyyy'm'MM"))
    path = sinks.write_version(df, f"{out_dir}/task", ["tenant", "month"])
    back = read_monthly(spark, path, TASK, "2026-03-01T00:00:00Z", "2026-05-01T00:00:00Z")
    assert back.count() == 20
    plan = plan_text(back)
    assert "IN (y2026m03,y2026m04)]" in plan.split("PartitionFilters: [")[1].split("\n")[0]
    assert "GreaterThanOrEqual(created_at" in plan
    full = read_monthly(spark, path, TASK, "2026-01-01T00:00:00Z", "2026-07-01T00:00:00Z")
    assert sorted(map(tuple, full.drop("month").select(*TASK.fieldNames()).collect())) == sorted(
        map(tuple, tasks(spark, rows).collect()))
