"""Property tests: generated inputs checked against plain-Python versions of the rules."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tripflow.functions import number_text
from tripflow.operators.dedup import dedup_by_key
from tripflow.streaming import sessions

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

finite = st.floats(allow_nan=False, allow_infinity=False, min_value=-1e15, max_value=1e15)


@SETTINGS
@given(st.lists(finite, min_size=1, max_size=40))
def test_number_text_reads_back_and_has_no_exponent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for v, (text,) in zip(values, df.select(number_text("x")).collect()):
        assert "E" not in text and "e" not in text
        assert float(text) == v and math.copysign(1, float(text)) == math.copysign(1, v)
        assert not text.endswith(".0")


def brute_sessions(events, gap):
    out = []
    by_route = {}
    for route, t in events:
        by_route.setdefault(route, []).append(t)
    for route, times in by_route.items():
        times.sort()
        start = last = times[0]
        n = 1
        for t in times[1:]:
            if t - last <= gap:
                last, n = t, n + 1
            else:
                out.append((route, start, last + gap, n))
                start = last = t
                n = 1
        out.append((route, start, last + gap, n))
    return sorted(out, key=repr)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from([(1, 2), (3, 4), (None, 5)]),
                          st.integers(min_value=0, max_value=3 * 86400)), min_size=1, max_size=60))
def test_sessions_equal_a_sequential_scan(spark, events):
    base = dt.datetime(2019, 10, 1, tzinfo=dt.timezone.utc)
    rows = [(pu, do, base + dt.timedelta(seconds=s)) for (pu, do), s in events]
    df = spark.createDataFrame(rows, "PULocationID int, DOLocationID int, event_time timestamp")
    got = sorted((((r.pu_location_id, r.do_location_id), r.window_start, r.window_end, r.trip_count)
                  for r in sessions.route_sessions(df, bucket="hour").collect()), key=repr)
    naive = [(route, base.replace(tzinfo=None) + dt.timedelta(seconds=s)) for route, s in events]
    assert got == brute_sessions(naive, dt.timedelta(minutes=5))


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 3), st.integers(0, 9)), min_size=1, max_size=50),
       st.integers(1, 7))
def test_dedup_ignores_order_and_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "a int, b int, c int")
    one = sorted(tuple(r) for r in dedup_by_key(df, ["a", "b"]).collect())
    other = sorted(tuple(r) for r in dedup_by_key(df.repartition(parts), ["a", "b"]).collect())
    expected = sorted((a, b, min(c for x, y, c in rows if (x, y) == (a, b))) for a, b in {(a, b) for a, b, _ in rows})
    assert one == other == expected


@SETTINGS
@given(st.lists(st.integers(min_value=0, max_value=7200), min_size=1, max_size=60), st.integers(1, 10))
def test_late_messages_equal_a_running_maximum(spark, seconds, block):
    base = dt.datetime(2019, 10, 1, tzinfo=dt.timezone.utc)
    rows = [(i * 1000 + 7, base + dt.timedelta(seconds=s)) for i, s in enumerate(seconds)]
    df = spark.createDataFrame(rows, "msg_offset long, event_time timestamp")
    got = sorted(r.msg_offset for r in sessions.late_messages(df, rows_per_block=block).collect())
    expected, top = [], None
    for off, t in rows:
        if top is not None and t + dt.timedelta(minutes=5) <= top - dt.timedelta(seconds=5):
            expected.append(off)
        top = t if top is None else max(top, t)
    assert got == expected
