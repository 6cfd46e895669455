"""Reports on attempts, changes and usage, compared with plain loops over the same rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tasklake.operators import attempts as at
from tasklake.sources.schemas import JOB
from tests.rows import  t, tasks, tid, utc

FOLDERS = ["sf0.01", "odd"]
DAY, MICRO = dt.timedelta(days=1), dt.timedelta(microseconds=1)


def _aware(value):
    if isinstance(value, dict):
        return {k: _aware(v) for k, v in value.items()}
    return utc(value)


def rows_of(folder: str, name: str, distinct: bool = True) -> list[dict]:
    rows = [_aware(r) for r in pq.read_table(f"{folder}/{name}.parquet").to_pylist()]
    return list({repr(r): r for r in rows}.values()) if distinct else rows


def result(df) -> list[tuple]:
    return sorted((tuple(map(utc, r)) for r in df.collect()), key=repr)


def _same(df, want) -> None:
    got = result(df)
    assert want and got == sorted(want, key=repr)


def _changes(folder: str) -> dict:
    """Distinct changes per task that they name, in order."""
    keyed = defaultdict(list)
    for c in {c["seq"]: c for c in rows_of(folder, "task_change")}.values():
        image = c["old"] if c["operation"] == "D" else c["new"]
        if image and image["id"] is not None:
            keyed[c["tenant"], image["id"], image["created_at"]].append(c)
    return {key: sorted(found, key=lambda c: (c["changed_at"], c["seq"])) for key, found in keyed.items()}


def _audited(tasks: list[dict], jobs: list[dict]) -> list[tuple]:
    due, tries = {}, defaultdict(list)
    for r in tasks:
        time = r["not_before"] or r["created_at"]
        known = due.get((r["tenant"], r["id"]))
        due[r["tenant"], r["id"]] = min(time, known) if time and known else time or known
    for j in jobs:
        tries[j["tenant"], j["task"]].append(j)
    want = []
    for key in due.keys() & tries.keys():
        found = tries[key]
        early = sum(due[key] is not None and j["started_at"] < due[key] for j in found)
        repeated = max(sum(j["state"] == "done" for j in found) - 1, 0)
        overlapping = sum(any(o is not j and o["started_at"] <= j["started_at"]
                              and (o["finished_at"] is None or j["started_at"] < o["finished_at"]) for o in found) for j in found)
        if early or repeated or overlapping:
            want.append((*key, len(found), early, repeated, overlapping))
    return want


def test_overlaps_with_equal_times_and_attempts_that_never_ran(spark):
    a, b, c, d = (t(f"2026-06-01T0{h}:00:00") for h in range(4))
    spans = [(a, b), (b, c), (b, None), (c, a), (c, c), (d, d), (a, a)]
    jobs = [{"tenant": "x", "task": tid(n % 2), "id": i, "started_at": s, "finished_at": e, "state": "done"}
            for n in range(3) for i, (s, e) in enumerate(spans[n:] + spans[:n], 10 * n)]
    task = tasks(spark, [("x", tid(i), "type_a", None, b, None, None) for i in (0, 1)])
    given = [{"tenant": "x", "id": tid(i), "created_at": b, "not_before": None} for i in (0, 1)]
    rows = spark.createDataFrame([tuple(j[f.name] for f in JOB.fields) for j in jobs], JOB)
    _same(at.audit_executions(task, rows), _audited(given, jobs))


def test_a_task_with_very_many_attempts_is_audited(spark):
    jobs = spark.range(100_000).selectExpr("id", "'x' tenant", f"'{tid(1)}' task", "timestamp_seconds(1780000000 + id) started_at",
                                           "timestamp_seconds(1780000002 + id) finished_at", "'failed' state")
    task = tasks(spark, [("x", tid(1), "type_a", None, None, None, None)])
    assert result(at.audit_executions(task, jobs)) == [("x", tid(1), 100_000, 0, 0, 99_999)]
