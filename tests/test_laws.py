"""Jobs without a reference statement, checked against brute force or their laws."""

from __future__ import annotations

import math
from collections import defaultdict

import duckdb
from tasklake.plans import stats
from tests.rows import  queue, t, tid

C = t("2026-06-01T00:00:00")


def _created_rows(n_by_tenant):
    rows = []
    for tenant, n in n_by_tenant.items():
        for i in range(n):
            created = None if i % 37 == 5 else C
            rows.append((tenant, tid(1000 * len(tenant) + i), "type_a", None, created, None, None))
        rows.append((tenant, tid(99999), "type_b", "done", C, None, C))
    return rows


def _naive_pages(listed, reqs):
    """Each request answered by sorting its tenant's filtered rows in Python."""
    out = {}
    for rid, tenant, typ, state, anchor, per_page, _ in reqs:
        bad = (typ not in (None, "type_a", "type_b", "type_c")
               or state not in (None, "created", "pending", "deferred", "deleted", "processing",
                                "failed", "done")
               or (anchor is not None and len(anchor.split("-")) != 5)
               or (per_page is not None and per_page < 0))
        if bad:
            out[rid] = ("rejected", None, None, None)
            continue
        n = min(max(10 if per_page is None else per_page, 1), 100)
        want = sorted((i for (tn, i, ty, s) in listed if tn == tenant
                       and (typ is None or ty == typ) and (state is None or s == state)
                       and (anchor is None or i < anchor.lower())), reverse=True)[:n]
        out[rid] = ("ok", want, want[-1] if len(want) == n else None, n)
    return out


def test_approx_distinct_ids_within_five_percent(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = {(r.tenant, r.label): r.ids for r in stats.approx_distinct_tasks(spark, folder).collect()}
    exact = duckdb.sql(f"""
        SELECT tenant, strftime(timezone('UTC', created_at), 'y%Ym%m') AS label, count(DISTINCT id)
        FROM read_parquet('{folder}/task.parquet') WHERE created_at IS NOT NULL GROUP BY ALL""").fetchall()
    assert len(got) == len(exact)
    for tenant, label, n in exact:
        assert abs(got[(tenant, label)] - n) <= 0.05 * n


def test_wait_quantiles_within_rank_tolerance(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = {r.tenant: r for r in stats.queue_wait_quantiles(spark, folder).collect()}
    waits = defaultdict(list)
    for tenant, w in duckdb.sql(f"""
            SELECT tenant, (epoch_us(queued_at) - epoch_us(task_created_at)) / 1e6
            FROM (SELECT DISTINCT * FROM read_parquet('{folder}/queue.parquet'))""").fetchall():
        waits[tenant].append(w)
    assert set(got) == set(waits)
    for tenant, ws in waits.items():
        ws.sort()
        n = len(ws)
        assert got[tenant].n == n
        for q, v in ((0.5, got[tenant].p50), (0.9, got[tenant].p90), (0.99, got[tenant].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, w in enumerate(ws) if abs(w - v) < 1e-6]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9
