"""Message encoding and decoding, sessions, lateness and the checkpointed stream."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from tripflow.__main__ import main
from tripflow.session import configure, fresh_path
from tripflow.streaming import messages, sessions
from tripflow.streaming.sink import bases, compact, read_upserted, upsert_writer
from tripflow.streaming.stream import TOPIC_SCHEMA, Topic, close_open_sessions, publish_messages, read_sessions, \
    run_until_drained, start_session_stream


def payload(dropoff, pu=1, do=2, **extra):
    body = {"lpep_pickup_datetime": "2019-10-01 00:00:00", "lpep_dropoff_datetime": dropoff,
            "PULocationID": pu, "DOLocationID": do, "passenger_count": 1.0, "trip_distance": 1.5,
            "tip_amount": None}
    body.update(extra)
    return json.dumps(body)


def topic_rows(spark, payloads):
    now = dt.datetime(2019, 10, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(i, now, p) for i, p in enumerate(payloads)], TOPIC_SCHEMA)


def test_messages_have_seven_keys_explicit_nulls_and_integer_ids(spark):
    trips = spark.createDataFrame(
        [(dt.datetime(2019, 10, 1, 8, 0, tzinfo=dt.timezone.utc), None, "74", "x", 1, float("nan"), None)],
        "lpep_pickup_datetime timestamp, lpep_dropoff_datetime timestamp, PULocationID string, "
        "DOLocationID string, passenger_count int, trip_distance double, tip_amount double")
    msg = json.loads(messages.trips_to_messages(trips).first().message)
    assert msg == {"lpep_pickup_datetime": "2019-10-01 08:00:00", "lpep_dropoff_datetime": None,
                   "PULocationID": 74, "DOLocationID": None, "passenger_count": 1, "trip_distance": None,
                   "tip_amount": None}


def test_decoding_reasons_and_types(spark):
    # Payloads made up for the test, including truncated and malformed ones.
    raw = topic_rows(spark, [
        payload("2019-10-01 00:10:00"), None, '{"lpep_dropoff_datetime": "2019-10-01 00:1', "[1, 2]",
        payload("2019-10-01T00:10:00"), payload(""), payload("2019-10-32 00:00:00"), payload(None),
        payload(20191001), payload("2019-10-01 00:10:00", pu=1.5, passenger_count="2")])
    quarantine = {r.msg_offset: r.reason for r in messages.message_quarantine(raw).collect()}
    assert quarantine == {1: "null_payload", 2: "not_json", 3: "not_json", 4: "bad_event_time",
                          5: "bad_event_time", 6: "bad_event_time", 7: "bad_event_time", 8: "bad_event_time"}
    trips = {r.msg_offset: r for r in messages.messages_to_trips(raw).collect()}
    assert set(trips) == {0, 4, 5, 6, 7, 8, 9}
    assert trips[0].passenger_count == 1 and trips[0].PULocationID == 1 and trips[0].tip_amount is None
    assert trips[0].event_time == dt.datetime(2019, 10, 1, 0, 10)
    assert trips[9].PULocationID is None and trips[9].passenger_count is None
    assert trips[8].lpep_dropoff_datetime is None


def test_values_of_other_json_types_are_null(spark):
    # Made-up values for every field that holds a number, and the whole and plain number read from each.
    kinds = {"7": (7, 7.0), "7.0": (7, 7.0), "7e0": (7, 7.0), "7.5": (None, 7.5), "-3": (-3, -3.0), "3000000000": (None, 3e9), "1e300": (None, 1e300),
             '"7"': (None, None), "true": (None, None), "null": (None, None), "[7]": (None, None), '{"a": 7}': (None, None)}
    texts = ['\t\r\n {"lpep_dropoff_datetime": "2019-10-01 00:10:00", "lpep_pickup_datetime": %s, "PULocationID": %s, "tip_amount": %s}' % (v, v, v) for v in kinds]
    found = sorted(messages.decode_messages(topic_rows(spark, texts)).collect(), key=lambda r: r.msg_offset)
    assert [(r.PULocationID, r.tip_amount) for r in found] == list(kinds.values())
    assert [r.lpep_pickup_datetime for r in found if r.lpep_pickup_datetime is not None] == ["7"]
    assert {(r.reason, r.DOLocationID, r.trip_distance) for r in found} == {(None, None, None)}


def test_decoding_reads_only_the_selected_fields(spark):
    decoded = messages.decode_messages(topic_rows(spark, [payload("2019-10-01 00:10:00")]))
    plan = decoded.where("reason is null").select("event_time", "PULocationID")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson") == 1 and "$[0].PULocationID" in plan
    assert not any(f"$[0].{k}" in plan for k in ("lpep_pickup_datetime", "DOLocationID", "passenger_count", "trip_distance", "tip_amount"))


def _valid(spark, times, route=(1, 2)):
    return messages.valid_trips(topic_rows(spark, [payload(t, *route) for t in times]))


def test_only_whole_objects_are_messages(spark):
    good = payload("2019-10-01 00:10:00")
    # Made-up payloads: trailing text, stray brackets and a second object void a message; a repeated key does not.
    rows = [(1, good + " trailing"), (2, good + "]"), (3, good + "],["), (4, f"{good},{good}"), (5, f"[{good}]"), (6, '"text"'),
            (7, good[:-1] + ', "PULocationID": 9}'), (8, f" {good}\n")]
    configure(spark)
    found = {r.msg_offset: r for r in messages.decode_messages(spark.createDataFrame(rows, "msg_offset long, payload string")).collect()}
    assert {k: r.reason for k, r in found.items()} == {**dict.fromkeys(range(1, 7), "not_json"), 7: None, 8: None}
    assert found[7].PULocationID == 9


def test_a_batch_keeps_the_last_delivered_values(spark):
    path = tempfile.mkdtemp(prefix="sink-") + "/t"
    upsert_writer(path, ["k"])(spark.createDataFrame([(1, 5), (1, 3)], "k long, v long").coalesce(1), 0)
    assert [tuple(r) for r in read_upserted(spark, path, ["k"]).collect()] == [(1, 3)]


def test_sessions_and_longest(spark):
    v = _valid(spark, ["2019-10-01 00:00:00", "2019-10-01 00:05:00", "2019-10-01 00:10:01"])
    got = sorted((r.window_start, r.window_end, r.trip_count) for r in sessions.route_sessions(v).collect())
    d = dt.datetime
    assert got == [(d(2019, 10, 1, 0, 0), d(2019, 10, 1, 0, 10), 2), (d(2019, 10, 1, 0, 10, 1), d(2019, 10, 1, 0, 15, 1), 1)]
    top = sessions.longest_sessions(sessions.route_sessions(v)).collect()
    assert [r.duration_minutes for r in top] == [10.0, 5.0]


@pytest.mark.parametrize("bucket", ["day", "hour", "minute"])
def test_sessions_cut_at_buckets_are_stitched(spark, bucket):
    times = [f"2019-10-01 23:{m:02d}:00" for m in range(50, 60, 2)] + ["2019-10-02 00:01:00", "2019-10-02 00:20:00"]
    v = _valid(spark, times)
    got = sorted((r.trip_count, r.window_start) for r in sessions.route_sessions(v, bucket=bucket).collect())
    assert [n for n, _ in got] == [1, 6]


def test_late_messages(spark):
    v = _valid(spark, ["2019-10-01 01:00:00", "2019-10-01 00:02:00", "2019-10-01 00:58:00"])
    got = sessions.late_messages(v).collect()
    assert [(r.msg_offset, r.event_time) for r in got] == [(1, dt.datetime(2019, 10, 1, 0, 2))]
    assert sessions.late_messages(v, rows_per_block=1).collect() == got


def test_upsert_sink_replaces_redelivered_keys(spark):
    sink = tempfile.mkdtemp(prefix="sink-") + "/s"
    write = upsert_writer(sink, ["k"])
    write(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), 0)
    write(spark.createDataFrame([(1, "c")], "k int, v string"), 1)
    write(spark.createDataFrame([(1, "c")], "k int, v string"), 1)
    assert sorted(tuple(r) for r in read_upserted(spark, sink, ["k"]).collect()) == [(1, "c"), (2, "b")]


def test_stream_equals_batch_and_restart_adds_nothing(spark):
    base = dt.datetime(2019, 10, 1, 8, 0)
    times = [base + dt.timedelta(minutes=m) for m in (0, 3, 7, 20, 24, 60)]
    texts = [t.strftime("%Y-%m-%d %H:%M:%S") for t in times]
    # The last message is a made-up far-future event that closes every open session.
    payloads = [payload(t, *route) for t in texts for route in ((1, 2), (3, 4))] + ["not json"]
    flush = [payload("2999-01-01 00:00:00", -1, -1)]
    root = tempfile.mkdtemp(prefix="stream-")
    topic = Topic(path=f"{root}/topic")
    topic_rows(spark, payloads[:7]).coalesce(1).write.mode("append").parquet(topic.path)
    sink, quarantine, ck = f"{root}/sink", f"{root}/quarantine", f"{root}/ck"
    run_until_drained(start_session_stream(spark, topic, sink, quarantine, ck))
    more = topic_rows(spark, payloads[7:] + flush).withColumn("msg_offset", F.col("msg_offset") + 7)
    more.coalesce(1).write.mode("append").parquet(topic.path)
    run_until_drained(start_session_stream(spark, topic, sink, quarantine, ck))
    run_until_drained(start_session_stream(spark, topic, sink, quarantine, ck))
    got = sorted(tuple(r) for r in read_sessions(spark, sink).collect())
    batch = sorted(tuple(r) for r in sessions.route_sessions(
        messages.valid_trips(topic_rows(spark, payloads))).collect())
    assert got == batch and len(got) == 6
    assert [r.reason for r in spark.read.parquet(quarantine).collect()] == ["not_json"]


def test_an_on_time_message_joins_its_written_session(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    # The second delivery moves the watermark past the session's end; the third message is still on time for it.
    for k, (t, *route) in enumerate([("2019-10-01 08:00:00", 1, 2), ("2019-10-01 08:05:06", 5, 6), ("2019-10-01 08:00:30", 1, 2), ("2999-01-01 00:00:00", -1, -1)]):
        rows = topic_rows(spark, [payload(t, *route)]).withColumn("msg_offset", F.lit(k).cast("long"))
        rows.coalesce(1).write.mode("append").parquet(f"{root}/topic")
        assert main(["sessions", f"{root}/topic", root]) == 0
    found = [tuple(r) for r in read_sessions(spark, f"{root}/sessions").where("pu_location_id = 1").collect()]
    assert found == [(1, 2, 2, dt.datetime(2019, 10, 1, 8, 0), dt.datetime(2019, 10, 1, 8, 5, 30))]
    assert spark.read.parquet(f"{root}/sessions").where("pu_location_id = 1").count() == 2


def test_publish_appends_messages_with_increasing_offsets(spark):
    topic = Topic(path=tempfile.mkdtemp(prefix="topic-") + "/t")
    msgs = spark.createDataFrame([(json.dumps({"a": i}),) for i in range(5)], "message string")
    publish_messages(msgs, topic)
    publish_messages(msgs, topic)
    got = spark.read.parquet(topic.path).collect()
    assert len(got) == 10 and len({r.msg_offset for r in got}) == 10


def test_state_store_choice_is_left_to_an_explicit_setting(spark):
    from tripflow.streaming.stream import ROCKSDB_PROVIDER, use_rocksdb_state

    key = "spark.sql.streaming.stateStore.providerClass"
    chosen = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    before = spark.conf.get(key, None)
    try:
        spark.conf.set(key, chosen)
        use_rocksdb_state(spark)
        assert spark.conf.get(key) == chosen
        spark.conf.unset(key)
        use_rocksdb_state(spark)
        assert spark.conf.get(key) == ROCKSDB_PROVIDER
    finally:
        if before:
            spark.conf.set(key, before)
        else:
            spark.conf.unset(key)


def test_state_rows_are_counted_only_on_request(spark):
    from tripflow.streaming.stream import COUNT_STATE_ROWS, use_rocksdb_state

    spark.conf.unset(COUNT_STATE_ROWS)
    use_rocksdb_state(spark)
    assert spark.conf.get(COUNT_STATE_ROWS) == "false"
    spark.conf.set(COUNT_STATE_ROWS, "true")
    use_rocksdb_state(spark)
    assert spark.conf.get(COUNT_STATE_ROWS) == "true"
    spark.conf.unset(COUNT_STATE_ROWS)


def test_compacted_table_reads_the_same_and_ignores_replays(spark):
    path = fresh_path(spark, "sink")
    write = upsert_writer(path, ["k"])
    batches = [[(1, "a"), (2, "b")], [(1, "c")], [(3, "d")], [(2, "e")]]
    for i, rows in enumerate(batches[:3]):
        write(spark.createDataFrame(rows, "k int, v string"), i)
    compact(spark, path, ["k"])
    compact(spark, path, ["k"])
    assert len(bases(spark, path).entries()) == 1
    write(spark.createDataFrame(batches[2], "k int, v string"), 2)
    assert sorted(tuple(r) for r in read_upserted(spark, path, ["k"]).collect()) == [(1, "c"), (2, "b"), (3, "d")]
    write(spark.createDataFrame(batches[3], "k int, v string"), 3)
    compact(spark, path, ["k"])
    assert sorted(tuple(r) for r in read_upserted(spark, path, ["k"]).collect()) == [(1, "c"), (2, "e"), (3, "d")]


def test_a_job_closes_its_last_sessions_and_may_resume(spark):
    # Made-up trips: a session that goes on after the job had ended once, and a trip without a route.
    root = fresh_path(spark, "ending")
    topic = Topic(path=f"{root}/topic", files_per_batch=None)
    at = "2019-10-01 10:{:02d}:00"

    def run(*minutes):
        rows = [json.dumps({"lpep_dropoff_datetime": at.format(m), "PULocationID": 1, "DOLocationID": 2}) for m in minutes]
        rows.append(json.dumps({"lpep_dropoff_datetime": at.format(minutes[0]), "PULocationID": 1, "DOLocationID": None}))
        publish_messages(spark.createDataFrame([(r,) for r in rows], "message string"), topic)
        run_until_drained(start_session_stream(spark, topic, f"{root}/sessions", f"{root}/bad", f"{root}/state", whole_routes=True))
        close_open_sessions(spark, f"{root}/sessions", f"{root}/state")
        return sorted((r.trip_count, r.window_start.minute, r.window_end.minute) for r in read_sessions(spark, f"{root}/sessions").collect())

    assert run(0, 3) == [(2, 0, 8)]
    assert run(7, 30) == [(1, 30, 35), (3, 0, 12)]
    assert run(33, 34) == [(3, 0, 12), (3, 30, 39)]
    assert [r.reason for r in spark.read.parquet(f"{root}/bad").collect()] == ["no_route"] * 3
