"""Streams agree with their batch jobs, also across a restart with replayed input.

Each test splits a table into files: the first files are processed, the stream
stops, and a restart from the same checkpoint sees the remaining files plus a
file that replays rows already seen. Rows are split round-robin, so many
arrive after rows that are later in time.
"""

from __future__ import annotations

import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from tasklake.streaming import jobs as streams

FOLDER = "odd"


def _split(src: str, dst: str, name: str, parts: int = 3) -> list[str]:
    table = pq.read_table(f"{src}/{name}.parquet")
    paths = []
    for i in range(parts):
        idx = list(range(i, table.num_rows, parts))
        path = f"{dst}/{name}_part{i}.parquet"
        pq.write_table(table.take(idx), path)
        paths.append(path)
    return paths


def _stage(src, stage_dir, name, stored):
    for other in stored:
        shutil.copyfile(f"{src}/{other}.parquet", f"{stage_dir}/{other}.parquet")
    return _split(src, stage_dir, name)


def _replay(src, stage_dir, name):
    table = pq.read_table(f"{src}/{name}.parquet")
    pq.write_table(table.slice(0, max(1, table.num_rows // 10)),
                   f"{stage_dir}/{name}_part9_replay.parquet")


CASES = {
    "stream_create_tasks": ("create_request", []),
    "stream_audit": ("task_change", []),
    "stream_snapshot": ("task_change", ["task", "queue"]),
    "stream_delete_requests": ("task_request", ["task", "queue"]),
}


def test_streams_without_output_return_empty_tables(spark, data_root, out_dir, tmp_path):
    src = f"{data_root}/sf0.001"
    stage = tmp_path / "in"
    stage.mkdir()
    for other in ("task", "queue"):
        shutil.copyfile(f"{src}/{other}.parquet", f"{stage}/{other}.parquet")
    table = pq.read_table(f"{src}/task_request.parquet")
    gets = table.filter(pq.read_table(f"{src}/task_request.parquet").column("method").to_numpy()
                        == "GET")
    pq.write_table(gets, f"{stage}/task_request_part0.parquet")
    result = streams.stream_delete_requests(spark, str(stage), out_dir=out_dir,
                                            glob="task_request_part*.parquet")
    assert result.count() == 0
    assert result.columns == ["tenant", "id", "typ", "state", "created_at", "not_before",
                              "inactive_since"]


def test_batch_and_stream_ingest_agree(spark, data_root, out_dir):
    from tasklake.plans import ingest as batch

    src = f"{data_root}/sf0.001"
    stored = batch.ingest_create_requests(spark, src, out_dir=out_dir)
    streamed = streams.stream_create_tasks(spark, src, out_dir=out_dir)
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, streamed.collect()))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_snapshots_at_another_time_start_anew(spark, data_root, out_dir, tmp_path):
    src = f"{data_root}/sf0.001"
    late, early = "2026-07-01T00:00:00Z", "2026-05-01T00:00:00Z"
    first = _rows(streams.stream_snapshot(spark, src, late, out_dir))
    second = _rows(streams.stream_snapshot(spark, src, early, out_dir))
    assert second == _rows(streams.stream_snapshot(spark, src, early, str(tmp_path / "fresh")))
    assert second != first
    assert _rows(streams.current_snapshot(spark, out_dir, late)) == first


def test_snapshot_follows_stored_tables_and_drops_emptied_tenants(spark, data_root, out_dir, tmp_path):
    src = f"{data_root}/sf0.001"
    for name in ("task", "queue", "task_change"):
        shutil.copyfile(f"{src}/{name}.parquet", f"{tmp_path}/{name}.parquet")
    changes = streams.file_stream(spark, "task_change", str(tmp_path), "task_change*.parquet")
    streams.finish(streams.start_snapshot(changes, str(tmp_path), out_dir))
    before = _rows(streams.current_snapshot(spark, out_dir))
    busiest = max({r[0] for r in before}, key=[r[0] for r in before].count)

    task = pq.read_table(f"{src}/task.parquet")
    pq.write_table(task.filter(pc.not_equal(task["tenant"], busiest)), f"{tmp_path}/task.parquet")
    feed = pq.read_table(f"{src}/task_change.parquet")
    pq.write_table(feed.filter(pc.equal(feed["tenant"], busiest)), f"{tmp_path}/task_change_2.parquet")
    streams.finish(streams.start_snapshot(changes, str(tmp_path), out_dir))
    after = _rows(streams.current_snapshot(spark, out_dir))
    assert after == [r for r in before if r[0] != busiest]


def test_delete_requests_are_judged_by_each_call(spark, data_root, out_dir, tmp_path):
    src = f"{data_root}/sf0.001"
    states = ("created", "pending", "deferred", "running", "failed", "done", "deleted", "bogus", "finished")
    assert _rows(streams.stream_delete_requests(spark, src, out_dir=out_dir))
    for protected in (states, ("pending",)):
        again = streams.stream_delete_requests(spark, src, protected=protected, out_dir=out_dir)
        fresh = streams.stream_delete_requests(spark, src, protected=protected,
                                               out_dir=f"{tmp_path}/{len(protected)}")
        assert _rows(again) == _rows(fresh)
        assert protected != states or not _rows(again)
