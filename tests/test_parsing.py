"""Due-time parsing and id assignment against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import hashlib
import json

from hypothesis import given, settings
from hypothesis import strategies as hs

from tasklake.operators import ingest
from tests.rows import create_requests, t, utc

R = t("2026-01-15T00:00:00")

times = hs.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2099, 12, 31))
offsets = hs.integers(-14 * 60, 14 * 60)


def _text(value: dt.datetime, offset_minutes: int, fraction: bool) -> str:
    sign = "+" if offset_minutes >= 0 else "-"
    hh, mm = divmod(abs(offset_minutes), 60)
    stamp = value.strftime("%Y-%m-%dT%H:%M:%S") + (f".{value.microsecond:06d}" if fraction else "")
    return stamp + ("Z" if offset_minutes == 0 and fraction else f"{sign}{hh:02d}:{mm:02d}")


@settings(max_examples=5, deadline=None)
@given(hs.lists(hs.tuples(times, offsets, hs.booleans()), min_size=1, max_size=60))
def test_due_times_equal_pythons_reading(spark, cases):
    texts = [_text(v, o, f) for v, o, f in cases]
    bodies = [json.dumps({"task_type": "type_b", "not_before": x}) for x in texts]
    reqs = create_requests(spark, [(i, "a", R, b) for i, b in enumerate(bodies)])
    got = {r.request_id: utc(r.not_before) for r in ingest.judge_requests(reqs).collect()}
    for i, x in enumerate(texts):
        want = dt.datetime.fromisoformat(x.replace("Z", "+00:00")).astimezone(dt.timezone.utc)
        assert got[i] == want, x


def test_ids_equal_a_plain_python_rendering(spark):
    rows = [(7, "alpha", t("2026-03-01T12:00:00.123999"), "{}"),
            (2**40 + 5, "b_2", t("1999-12-31T23:59:59.999999"), "{}"),
            (-3, "c", t("2026-06-30T00:00:00"), "{}")]
    got = {r.request_id: r.id for r in ingest.assign_ids(create_requests(spark, rows)).collect()}
    for rid, tenant, received, _ in rows:
        millis = int((received - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc))
                     // dt.timedelta(milliseconds=1))
        h = f"{millis:012x}" + hashlib.md5(tenant.encode()).hexdigest()[:4] + \
            f"{rid & (2**64 - 1):016x}"
        assert got[rid] == f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"
