"""Message envelopes: decoding, re-keying, windowed counts, consumer positions."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from rillet import schemas
from rillet.operators import messages, positions, windows
from rillet.plans import batch, streams
from tests import brute

T0 = dt.datetime(2024, 1, 1, 10, 20, 30, 120000)


def _envelope(spark, rows):
    """rows: (value bytes, partition, offset, timestamp)."""
    return spark.createDataFrame(
        [(None, v, "t", p, o, ts, 0) for v, p, o, ts in rows], schemas.ENVELOPE)


def test_decode_golden_cases(spark):
    # Made-up payloads, two of them deliberately not valid UTF-8.
    env = _envelope(spark, [(b"a\xff", 0, 1, T0), (None, 0, 2, T0), (b"", 0, 3, T0),
                            (b" a b\t", 0, 4, T0), (b"\xe2\x82", 0, 5, T0)])
    got = {r.offset: (r.value, r.error) for r in messages.decode_messages(env).collect()}
    assert got == {1: ("a�", "invalid_utf8"), 2: (None, None), 3: ("", None),
                   4: (" a b\t", None), 5: ("�", "invalid_utf8")}


def test_copies_count_once_and_retries_twice(spark):
    env = _envelope(spark, [(b"7", 0, 1, T0), (b"7", 0, 1, T0), (b"7", 0, 2, T0)])
    assert messages.distinct_messages(env).count() == 2


def test_to_messages_key_is_the_utc_second(spark):
    df = spark.createDataFrame([(T0, 7), (T0, None)], "t timestamp, n int")
    got = Counter((bytes(r.key), r.value and bytes(r.value))
                  for r in messages.to_messages(df, "n", "t").collect())
    assert got == Counter([(b"2024-01-01 10:20:30Z", None), (b"2024-01-01 10:20:30Z", b"7")])


def test_decode_matches_plain_python(spark, odd_dir):
    log = brute.distinct_messages(brute.rows(odd_dir, "message_log"))
    expected = {(r["topic"], r["partition"], r["offset"]):
                (brute.decode(r["value"]),
                 None if r["value"] is None or brute.is_valid(r["value"]) else "invalid_utf8")
                for r in log}
    got = {(r.topic, r.partition, r.offset): (r.value, r.error)
           for r in batch.messages_decode(spark, odd_dir).collect()}
    assert got == expected
    # Law: re-encoding gives the payload bytes exactly when there is no error.
    payloads = {(r["topic"], r["partition"], r["offset"]): r["value"] for r in log}
    for k, (value, error) in got.items():
        if error is None and value is not None:
            assert value.encode("utf-8") == payloads[k]


def test_republished_messages(spark, odd_dir):
    log = brute.distinct_messages(brute.rows(odd_dir, "message_log"))
    expected = Counter((brute.second_key(r["timestamp"]),
                        None if r["value"] is None else brute.decode(r["value"]).encode())
                       for r in log)
    got = Counter((bytes(r.key), r.value and bytes(r.value))
                  for r in streams.messages_encode(spark, odd_dir).collect())
    assert got == expected


def _value_windows(odd_dir):
    log = brute.distinct_messages(brute.rows(odd_dir, "message_log"))
    return log, brute.window_counts((brute.decode(r["value"]), r["timestamp"]) for r in log)


def test_value_window_counts(spark, odd_dir):
    log, expected = _value_windows(odd_dir)
    rows = batch.value_window_counts(spark, odd_dir).collect()
    got = Counter({(r.value, brute.utc(r.window_start)): r["count"] for r in rows})
    assert got == expected
    assert all(r.window_end - r.window_start == dt.timedelta(seconds=30) for r in rows)
    assert sum(got.values()) == len(log)
    assert (None, ) in {(k[0],) for k in got}


def test_latest_window_counts_order(spark, odd_dir):
    _, counts = _value_windows(odd_dir)
    ordered = sorted(counts.items(),
                     key=lambda kv: (-kv[0][1].timestamp(), kv[0][0] is not None,
                                     (kv[0][0] or "").encode()))[:20]
    got = [((r.value, brute.utc(r.window_start)), r["count"])
           for r in batch.latest_window_counts(spark, odd_dir).collect()]
    assert got == ordered


def test_null_time_is_in_no_window(spark):
    env = _envelope(spark, [(b"a", 0, 1, None), (b"a", 0, 2, T0)])
    counts = windows.window_counts(messages.decoded_with_time(env), "value").collect()
    assert [(r.value, r["count"]) for r in counts] == [("a", 1)]


def _latest(commits):
    latest = {}
    for c in commits:
        k = (c["group_id"], c["topic"], c["partition"])
        if k not in latest or c["commit_time"] > latest[k]["commit_time"]:
            latest[k] = c
    return latest


def test_group_positions_upsert(spark, odd_dir):
    expected = {k: (c["offset"], brute.utc(c["commit_time"]))
                for k, c in _latest(brute.rows(odd_dir, "consumer_commits")).items()}
    got = {(r.group_id, r.topic, r.partition): (r.offset, brute.utc(r.commit_time))
           for r in streams.group_positions(spark, odd_dir).collect()}
    assert got == expected


def test_upsert_keeps_the_latest_commit_even_after_a_reset(spark):
    t1, t2 = dt.datetime(2026, 3, 2, 1), dt.datetime(2026, 3, 2, 2)
    current = spark.createDataFrame([("g", "t", 0, 100, t1)], schemas.POSITIONS)
    updates = spark.createDataFrame([("g", "t", 0, 5, t2), ("g", "t", 1, 7, t1)],
                                    schemas.POSITIONS)
    got = {(r.partition): r.offset
           for r in positions.upsert_positions(current, updates).collect()}
    assert got == {0: 5, 1: 7}


def test_resume_group(spark, odd_dir):
    group = "ops-board"
    latest = {(k[1], k[2]): c["offset"]
              for k, c in _latest(brute.rows(odd_dir, "consumer_commits")).items()
              if k[0] == group}
    log = brute.distinct_messages(brute.rows(odd_dir, "message_log")
                                  + brute.rows(odd_dir, "telemetry_log"))
    expected = {(r["topic"], r["partition"], r["offset"]): brute.decode(r["value"])
                for r in log
                if (r["topic"], r["partition"]) in latest
                and r["offset"] >= latest[(r["topic"], r["partition"])]}
    got = {(r.topic, r.partition, r.offset): r.value
           for r in streams.messages_resume(spark, odd_dir).collect()}
    assert got == expected


def test_consumer_lag(spark, odd_dir):
    latest = _latest(brute.rows(odd_dir, "consumer_commits"))
    ends = {}
    for r in brute.rows(odd_dir, "message_log") + brute.rows(odd_dir, "telemetry_log"):
        k = (r["topic"], r["partition"])
        ends[k] = max(ends.get(k, -1), r["offset"] + 1)
    expected = {k: (c["offset"], ends.get(k[1:]), ends[k[1:]] - c["offset"]
                    if k[1:] in ends else None) for k, c in latest.items()}
    got = {(r.group_id, r.topic, r.partition): (r.committed_offset, r.log_end_offset, r.lag)
           for r in batch.consumer_lag(spark, odd_dir).collect()}
    assert got == expected


def test_second_key_round_trip(spark):
    from pyspark.sql import functions as F

    from rillet.functions import codec

    df = spark.createDataFrame([(T0,), (dt.datetime(2026, 3, 5, 23, 59, 59, 999999),)],
                               "t timestamp")
    back = df.select(codec.time_of_second_key(codec.second_key_bytes("t")).alias("b"),
                     F.date_trunc("second", "t").alias("cut")).collect()
    assert all(r.b == r.cut for r in back)
    bad = spark.createDataFrame([(b"not a time",), (None,)], "k binary")
    assert [r.b for r in bad.select(codec.time_of_second_key("k").alias("b")).collect()] == \
        [None, None]
