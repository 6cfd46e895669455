"""The lifecycle rules on hand-made rows, including their edge cases."""

from __future__ import annotations

import datetime as dt
from tasklake.operators import state as st
from tests.rows import AS_OF, empty_queue, queue, t, tasks, tid, utc

MICRO = dt.timedelta(microseconds=1)
DAY = dt.timedelta(days=1)
C = t("2026-06-01T00:00:00")


def derive(spark, task_rows, queue_rows):
    out = st.task_states(tasks(spark, task_rows), queue(spark, queue_rows) if queue_rows
                         else empty_queue(spark), AS_OF)
    return {r.id: r.state for r in out.collect()}


def test_derived_states(spark):
    rows = [("a", tid(1), "type_a", None, C, None, None),
            ("a", tid(2), "type_a", None, C, AS_OF + DAY, None),
            ("a", tid(3), "type_a", None, C, None, None),
            ("a", tid(4), "type_a", None, C, AS_OF, None),
            ("a", tid(5), "type_a", None, C, AS_OF + MICRO, None),
            ("a", tid(6), "type_a", None, C, C, None),
            ("a", tid(7), "type_a", None, C, AS_OF + DAY, None),
            ("a", tid(8), "type_a", "deleted", C, None, C),
            ("a", tid(9), "type_a", "bogus", C, None, None)]
    q = [("a", tid(3), C, C, C, False, 0),
         ("a", tid(4), C, C, C, False, 0),
         ("a", tid(5), C, C, C, False, 0),
         ("a", tid(6), C, AS_OF + DAY, C, False, 0),
         ("a", tid(7), C, C, C, True, 0),
         ("a", tid(8), C, C, C, True, 0),
         ("b", tid(1), C, C, C, True, 0)]
    got = derive(spark, rows, q)
    assert got == {tid(1): "created", tid(2): "created", tid(3): "pending", tid(4): "pending",
                   tid(5): "deferred", tid(6): "pending", tid(7): "running",
                   tid(8): "deleted", tid(9): "bogus"}


def test_queue_matches_on_id_whatever_its_creation_time(spark):
    rows = [("a", tid(1), "type_a", None, C, None, None)]
    got = derive(spark, rows, [("a", tid(1), C + DAY, C, C, False, 0)])
    assert got == {tid(1): "pending"}


def test_snapshot_keeps_created_and_caps_the_rest(spark):
    rows = [("a", tid(i), "type_a", None, C, None, None) for i in range(1200)]
    rows += [("a", tid(2000 + i), "type_b", "done", C, None, C) for i in range(1200)]
    snap = st.snapshot(tasks(spark, rows), empty_queue(spark), AS_OF, 1000)
    assert snap.count() == 2200
    done = [r.id for r in snap.where("state = 'done'").collect()]
    assert min(done) == tid(2200)


def test_latest_row_wins_per_id(spark):
    rows = [("a", tid(1), "type_a", None, C, None, None),
            ("a", tid(1), "type_b", "done", C + DAY, None, C + DAY),
            ("a", tid(2), "type_c", None, None, None, None),
            ("a", tid(2), "type_a", None, C, None, None)]
    got = {r.id: (r.typ, utc(r.created_at)) for r in st.latest_tasks(tasks(spark, rows)).collect()}
    assert got == {tid(1): ("type_b", C + DAY), tid(2): ("type_a", C)}
