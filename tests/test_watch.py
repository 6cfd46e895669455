"""Live states and overdue tasks from streams: compared with plain loops, in pieces, restarted."""

from __future__ import annotations

import datetime as dt
import shutil
from collections import defaultdict

import pytest

from tasklake.sources.schemas import JOB, SCHEMAS
from tasklake.streaming import folds, watch
from tests.rows import AS_OF, changes, queue, t, tasks, tid
from tests.test_reports_by_hand import _changes, _same, result, rows_of

HOUR = dt.timedelta(hours=1)


def _live(folder: str) -> list[tuple]:
    clock = max(c["changed_at"] for c in rows_of(folder, "task_change"))
    queued = defaultdict(list)
    for q in rows_of(folder, "queue"):
        if q["queued_at"] <= clock:
            queued[q["tenant"], q["task_id"]].append(q["is_running"])
    out = []
    for (tenant, _, _), found in _changes(folder).items():
        row = found[-1]["new"]
        if found[-1]["operation"] != "D":
            there, later = queued.get((tenant, row["id"])), row["not_before"] and row["not_before"] > clock
            state = row["state"] or ("created" if there is None else "running" if any(there) else "deferred" if later else "pending")
            out.append((tenant, row["id"], row["typ"], state, row["created_at"], row["not_before"], row["inactive_since"], clock))
    return out


def _pieces(spark, source: str, name: str, folder, count: int) -> list[str]:
    """The rows of a table dealt to several files, out of order."""
    spark.read.schema(SCHEMAS[name]).parquet(f"{source}/{name}.parquet").repartition(count).write.parquet(f"{folder}/{name}_all")
    return sorted(str(p) for p in (folder / f"{name}_all").glob("part*.parquet"))


def test_live_state_in_pieces_and_restarted(spark, data_root, out_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(folds, "WIDTH", 2)
    source, stage = f"{data_root}/sf0.001", tmp_path / "stage"
    stage.mkdir()
    shutil.copyfile(f"{source}/queue.parquet", stage / "queue.parquet")
    files = _pieces(spark, source, "task_change", tmp_path, 5)
    for n, file in enumerate(files):
        shutil.copyfile(file, stage / f"change_{n}.parquet")
        if n in (0, 3, 4):
            got = watch.stream_live_state(spark, str(stage), out_dir, "change_*.parquet", files_per_trigger=1)
    _same(got, _live(source))
    assert result(watch.stream_live_state(spark, str(stage), out_dir, "change_*.parquet")) == result(got)


def test_a_batch_that_only_moves_the_clock_changes_states(spark, out_dir, tmp_path):
    start = t("2026-06-01T00:00:00")

    def image(i, due=None):
        return tid(i), "type_a", None, start, due, None

    def arrive(n, i, hours, due=None):
        changes(spark, [(n, "a", tid(i), "I", start + hours * HOUR, None, image(i, due))]).coalesce(1).write.parquet(str(tmp_path / f"c{n}"))
        shutil.copyfile(next((tmp_path / f"c{n}").glob("part*.parquet")), tmp_path / f"change_{n}.parquet")
        got = watch.stream_live_state(spark, str(tmp_path), out_dir, "change_*.parquet")
        return {r.id: r.state for r in got.collect()}

    def queued(rows):
        queue(spark, rows).write.mode("overwrite").parquet(str(tmp_path / "queue.parquet"))

    queued([("a", tid(1), start, start, start, False, 0)])
    assert arrive(1, 1, 0, start + 2 * HOUR) == {tid(1): "deferred"}
    assert arrive(2, 2, 3) == {tid(1): "pending", tid(2): "created"}
    queued([("a", tid(i), start, start, start + 4 * HOUR * (i == 2), i == 1, 0) for i in (1, 2)])
    assert arrive(3, 3, 3) == {tid(1): "running", tid(2): "created", tid(3): "created"}
    assert arrive(4, 3, 4) == {tid(1): "running", tid(2): "pending", tid(3): "created"}


def _overdue(folder: str, grace=HOUR) -> list[tuple]:
    due, started, closed = defaultdict(list), defaultdict(list), defaultdict(list)
    for q in rows_of(folder, "queue"):
        if q["not_before"]:
            due[q["tenant"], q["task_id"]].append(max(q["not_before"], q["queued_at"]))
    for j in rows_of(folder, "job"):
        started[j["tenant"], j["task"]].append(j["started_at"])
    for r in rows_of(folder, "task"):
        if r["inactive_since"]:
            closed[r["tenant"], r["id"]].append(r["inactive_since"])
    out = []
    for key, times in due.items():
        deadline = min(times) + grace
        if deadline <= AS_OF and not any(x <= deadline for x in started[key] + closed[key]):
            out.append((*key, min(times), min((s for s in started[key] if s <= AS_OF), default=None)))
    return out


def test_a_late_attempt_withdraws_a_report(spark, out_dir, tmp_path):
    due = t("2026-06-01T00:00:00")
    tasks(spark, [("a", tid(1), "type_a", None, due, None, None)]).write.parquet(str(tmp_path / "task.parquet"))

    def arrive(name, df):
        df.coalesce(1).write.parquet(str(tmp_path / name))
        shutil.copyfile(next((tmp_path / name).glob("part*.parquet")), tmp_path / f"{name}_new.parquet")
        return result(watch.stream_overdue_tasks(spark, str(tmp_path), out_dir=out_dir, globs=("queue*_new.parquet", "job*_new.parquet")))

    def attempt(n, start):
        return spark.createDataFrame([(n, "a", tid(1), start, None, None)], JOB)

    assert arrive("queue1", queue(spark, [("a", tid(1), due, due, due, False, 0)])) == [("a", tid(1), due, None)]
    assert arrive("job1", attempt(1, due + 2 * HOUR)) == [("a", tid(1), due, due + 2 * HOUR)]
    assert arrive("job2", attempt(2, due + HOUR)) == []
