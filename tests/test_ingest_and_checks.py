"""Request parsing, id assignment and table rules on hand-made rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tasklake.operators import ingest
from tasklake.operators import quality as qa
from tests.rows import create_requests, t, tasks, tid, utc

R = t("2026-01-31T10:00:00")


def _reasons(spark, bodies):
    reqs = create_requests(spark, [(i, "a", R, b) for i, b in enumerate(bodies)])
    judged = ingest.judge_requests(reqs).orderBy("request_id").collect()
    return [(r.reason, r.task_type, utc(r.not_before)) for r in judged]


def test_bodies_and_their_first_failing_reason(spark):
    got = _reasons(spark, [
        '{"task_type":"type_a"}',
        ' \n{ "task_type" : "type_b" ,\t"not_before" : "2026-02-01T02:00:00+02:00" }\n',
        '{"task_type":"\\u0074ype_c","not_before":null}',
        '{"task_type":"type_a","note":"extra fields are ignored","priority":3}',
        '{oops', 'null', '[]', '', '{}', '{"Task_Type":"type_a"}', '{"task_type":"TYPE_A"}',
        '{"task_type":" type_a"}', '{"task_type":5}',
        '{"task_type":"type_a","not_before":5}',
        '{"task_type":"type_a","not_before":"2024-01-02"}',
        '{"task_type":"type_a","not_before":"2026-02-01T02:00:00"}',
        '{"task_type":"type_a","not_before":"2026-02-30T02:00:00Z"}',
        '{"task_type":"type_a","not_before":"2026-02-28T10:00:00Z"}',
        '{"task_type":"type_a","not_before":"2026-02-28T10:00:00.000001Z"}',
        '{"task_type":"type_a"} trailing',
    ])
    assert got[0] == (None, "type_a", None)
    assert got[1] == (None, "type_b", t("2026-02-01T00:00:00"))
    assert got[2] == (None, "type_c", None)
    assert got[3][0] is None
    assert [g[0] for g in got[4:8]] == ["malformed"] * 4
    assert [g[0] for g in got[8:13]] == ["task_type"] * 5
    assert [g[0] for g in got[13:17]] == ["not_before"] * 4
    assert got[17] == (None, "type_a", t("2026-02-28T10:00:00"))
    assert got[18][0] == "horizon"
    assert got[19][0] == "malformed"


def test_microseconds_of_the_due_time_are_kept(spark):
    got = _reasons(spark, ['{"task_type":"type_a","not_before":"2026-02-01T00:00:00.123456-01:00"}'])
    assert got[0][2] == t("2026-02-01T01:00:00.123456")


def test_ids_sort_by_time_and_do_not_depend_on_partitioning(spark):
    base = t("2026-03-01T00:00:00")
    rows = [(i, f"tenant{i % 3}", base + dt.timedelta(microseconds=1500 * i), "{}")
            for i in range(300)]
    reqs = create_requests(spark, rows)
    a = {r.request_id: r.id for r in ingest.assign_ids(reqs).collect()}
    b = {r.request_id: r.id for r in ingest.assign_ids(reqs.repartition(7)).collect()}
    assert a == b
    assert len(set(a.values())) == 300
    ordered = [a[i] for i in range(300)]
    assert ordered == sorted(ordered)
    first = a[1]
    millis = int((base + dt.timedelta(microseconds=1500)).timestamp() * 1000)
    assert first.replace("-", "")[:12] == f"{millis:012x}"
    assert all(x == x.lower() and [len(p) for p in x.split("-")] == [8, 4, 4, 4, 12]
               for x in a.values())


def test_create_tasks_splits_every_request(spark):
    bodies = ['{"task_type":"type_a"}', '{oops', '{"task_type":"type_z"}',
              '{"task_type":"type_b","not_before":"2026-01-01T00:00:00Z"}']
    reqs = create_requests(spark, [(i, "a", R, b) for i, b in enumerate(bodies)])
    made, rejected = ingest.create_tasks(reqs)
    assert made.count() + rejected.count() == 4
    row = made.where("request_id = 0").first()
    assert (row.typ, row.state, utc(row.created_at), row.inactive_since) == ("type_a", None, R, None)


def _broken(spark, rows):
    judged = qa.check_rows(tasks(spark, rows), qa.task_errors(), qa.task_warnings(),
                           only_broken=False)
    return [(r.errors, r.warnings) for r in judged.orderBy(F.col("id").asc_nulls_first()).collect()]


def test_task_rules(spark):
    c = t("2026-01-31T10:00:00")
    got = _broken(spark, [
        ("a", tid(1), "type_a", None, c, t("2026-02-28T10:00:00"), None),
        ("a", tid(2), "type_a", None, c, t("2026-02-28T10:00:00.000001"), None),
        ("a", tid(3), "type_a", None, c, None, None),
        ("a", tid(4), "type_a", None, c, t("2025-01-01T00:00:00"), None),
        ("a", tid(5), "type_z", None, c, None, None),
        ("a", tid(6), "type_a", "bogus", c, None, None),
        ("a", tid(7), None, None, None, None, None),
        ("a", None, "type_a", "done", c, None, c),
    ])
    assert got == [(["id_null"], []), ([], []), (["not_before_check"], []), ([], []), ([], []),
                   (["typ_check"], []), ([], ["state_domain"]),
                   (["typ_null", "created_at_null"], [])]


def test_unique_keys_count_nulls_as_values(spark):
    c = t("2026-01-01T00:00:00")
    rows = [("a", tid(1), "type_a", None, None, None, None)] * 2 + [
        ("a", tid(2), "type_a", None, c, None, None)]
    got = qa.check_unique(tasks(spark, rows), ["tenant", "id", "created_at"]).collect()
    assert [(r.id, r.created_at, r.rows) for r in got] == [(tid(1), None, 2)]


def test_coverage_from_december_runs_into_january(spark):
    assert qa.provisioned_labels("2023-12-15T00:00:00Z") == ["y2023m12", "y2024m01"]
    rows = [("a", tid(1), "type_a", None, t("2023-12-31T23:59:59"), None, None),
            ("a", tid(2), "type_a", None, t("2024-01-31T00:00:00"), None, None),
            ("a", tid(3), "type_a", None, t("2024-02-01T00:00:00"), None, None),
            ("a", tid(4), "type_a", None, None, None, None)]
    got = qa.check_coverage(tasks(spark, rows), "created_at", "2023-12-15T00:00:00Z").collect()
    assert sorted((r.label or "", r.rows) for r in got) == [("", 1), ("y2024m02", 1)]
