"""Streaming jobs: closed windows, late data, restarts, landing and the gateway."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rillet import schemas
from rillet.plans import batch, streams
from rillet.sources import tables, topics
from rillet.streaming import gateway as gateway_stream
from rillet.streaming import jobs, sinks
from tests import brute


def _work() -> str:
    return tempfile.mkdtemp(prefix="rillet-stream-")


def _counts(df, key="value"):
    return Counter({(r[key], brute.utc(r.window_start)): r["count"] for r in df.collect()})


def _closed_value_windows(log):
    distinct = brute.distinct_messages(log)
    counts = brute.window_counts((brute.decode(r["value"]), r["timestamp"]) for r in distinct)
    return brute.closed(counts, brute.closing_watermark(r["timestamp"] for r in log))


# A made-up late-data sequence: 30 s windows, a 1 minute watermark, one run per step.
STEPS = [
    [("00:00:00", "a"), ("00:00:29.999", "a"), ("00:00:30", "a"), ("00:00:45", "b")],
    [("00:01:20", "b"), ("00:00:10", "a")],
    [("00:00:05", "a"), ("00:01:30", "c")],
    [("00:00:01", "a"), ("00:03:00", "c")],
]
EMITTED = [
    set(),
    set(),
    {("a", "00:00:00", 4)},
    {("a", "00:00:30", 1), ("b", "00:00:30", 1), ("b", "00:01:00", 1), ("c", "00:01:30", 1)},
]


def test_watermark_sequence(spark):
    work = _work()
    inbox, offset, seen = f"{work}/inbox", 0, set()
    dropped = 0
    for step, (rows, emitted) in enumerate(zip(STEPS, EMITTED), 1):
        env = []
        for clock, value in rows:
            offset += 1
            ts = dt.datetime.fromisoformat(f"2024-01-01T{clock}")
            env.append((None, value.encode(), "t", 0, offset, ts, 0))
        # A replayed copy of the step's first row must count once.
        env.append(env[0])
        spark.createDataFrame(env, schemas.ENVELOPE).write.parquet(f"{inbox}/d={step}")
        run = jobs.value_counts_to_csv(topics.read_folder_topic_stream(spark, inbox),
                                       f"{work}/out", f"{work}/checkpoint")
        dropped += run.rows_dropped_by_watermark
        out = sinks.read_csv_output(spark, f"{work}/out", streams.VALUE_COUNTS).collect()
        now = {(r.value, r.window_start.strftime("%H:%M:%S"), r["count"]) for r in out}
        assert now - seen == emitted, f"step {step}"
        seen = now
    # The late row of step 4 and its replayed copy.
    assert dropped == 2
    # A restart with no new input adds nothing.
    jobs.value_counts_to_csv(topics.read_folder_topic_stream(spark, inbox),
                             f"{work}/out", f"{work}/checkpoint")
    assert sinks.read_csv_output(spark, f"{work}/out", streams.VALUE_COUNTS).count() == len(seen)


def test_stream_value_counts_emit_closed_windows(spark, odd_dir):
    expected = _closed_value_windows(brute.rows(odd_dir, "message_log"))
    assert _counts(streams.stream_value_counts(spark, odd_dir)) == expected


def test_csv_sink_keeps_values_exactly(spark):
    work = _work()
    # Made-up payloads with the characters CSV treats specially.
    values = [None, "", " a ", "\tb\t", 'q"u,o\\te', "two\nlines", "é"]
    ts = dt.datetime(2024, 1, 1)
    env = spark.createDataFrame(
        [(None, None if v is None else v.encode(), "t", 0, i, ts, 0)
         for i, v in enumerate(values)]
        + [(None, b"late-closer", "t", 0, 99, dt.datetime(2024, 1, 1, 1), 0)],
        schemas.ENVELOPE)
    env.write.parquet(f"{work}/inbox/d=1")
    jobs.value_counts_to_csv(topics.read_folder_topic_stream(spark, f"{work}/inbox"),
                             f"{work}/out", f"{work}/checkpoint")
    got = {r.value for r in sinks.read_csv_output(spark, f"{work}/out",
                                                  streams.VALUE_COUNTS).collect()}
    assert got == set(values)


def test_stream_torque_counts(spark, odd_dir):
    log = brute.rows(odd_dir, "telemetry_log")
    distinct = brute.distinct_messages(log)
    counts = brute.window_counts(
        (brute.parse_reading(r["value"])[0]["Torque"], r["timestamp"]) for r in distinct)
    expected = brute.closed(counts, brute.closing_watermark(r["timestamp"] for r in log))
    assert _counts(streams.stream_torque_counts(spark, odd_dir), "Torque") == expected


def test_complete_mode_equals_the_batch_count(spark, odd_dir):
    complete = streams.stream_value_counts_complete(spark, odd_dir)
    assert _counts(complete) == _counts(batch.value_window_counts(spark, odd_dir))
    ends = [r.window_end for r in complete.collect()]
    assert ends == sorted(ends, reverse=True)


def _split_deliveries(spark, odd_dir, work, first):
    env = tables.read_topic_log(spark, odd_dir, batch.MESSAGE_LOG)
    env.filter(first).write.parquet(f"{work}/inbox/d=1")
    return env.filter(~first)


def test_restart_gives_the_same_output_as_one_run(spark, odd_dir):
    work = _work()
    first = F.col("timestamp") < F.lit("2026-03-09 00:00:00").cast("timestamp")
    rest = _split_deliveries(spark, odd_dir, work, first)

    def run():
        return jobs.value_counts_to_csv(topics.read_folder_topic_stream(spark, f"{work}/inbox"),
                                        f"{work}/out", f"{work}/checkpoint")
    run()
    rest.write.parquet(f"{work}/inbox/d=2")
    run()
    run()
    got = _counts(sinks.read_csv_output(spark, f"{work}/out", streams.VALUE_COUNTS))
    assert got == _closed_value_windows(brute.rows(odd_dir, "message_log"))


def test_late_rows_count_while_their_window_is_open(spark, odd_dir):
    log = brute.rows(odd_dir, "message_log")
    bounds = {}
    for r in log:
        k = (r["topic"], r["partition"])
        lo, hi = bounds.get(k, (r["offset"], r["offset"]))
        bounds[k] = (min(lo, r["offset"]), max(hi, r["offset"]))
    mid = {k: lo + (hi - lo + 1) // 2 for k, (lo, hi) in bounds.items()}
    d1 = [r for r in log if r["offset"] < mid[(r["topic"], r["partition"])]]
    d2 = [r for r in log if r["offset"] >= mid[(r["topic"], r["partition"])]]
    w1 = brute.closing_watermark(r["timestamp"] for r in d1)
    kept = brute.distinct_messages(d1) + [
        r for r in brute.distinct_messages(d2)
        if brute.window_start(r["timestamp"]) + dt.timedelta(seconds=30) > w1]
    counts = brute.window_counts((brute.decode(r["value"]), r["timestamp"]) for r in kept)
    expected = brute.closed(counts, brute.closing_watermark(r["timestamp"] for r in log))
    late_rows = [r for r in d2
                 if brute.window_start(r["timestamp"]) + dt.timedelta(seconds=30) <= w1]

    work = _work()
    env = tables.read_topic_log(spark, odd_dir, batch.MESSAGE_LOG)
    limits = env.groupBy("topic", "partition").agg(
        (F.min("offset") + F.floor((F.max("offset") - F.min("offset") + 1) / 2)).alias("mid"))
    split = env.join(limits, ["topic", "partition"])
    split.filter("offset < mid").drop("mid").write.parquet(f"{work}/inbox/d=1")
    dropped = 0
    for step in (1, 2):
        if step == 2:
            split.filter("offset >= mid").drop("mid").write.parquet(f"{work}/inbox/d=2")
        run = jobs.value_counts_to_csv(topics.read_folder_topic_stream(spark, f"{work}/inbox"),
                                       f"{work}/out", f"{work}/checkpoint")
        dropped += run.rows_dropped_by_watermark
    got = _counts(sinks.read_csv_output(spark, f"{work}/out", streams.VALUE_COUNTS))
    assert got == expected
    assert dropped == len(late_rows)


def test_topic_archive_lands_every_message_once(spark, odd_dir):
    archived = streams.stream_topic_archive(spark, odd_dir)
    assert Counter(map(tuple, archived.collect())) == \
        Counter(map(tuple, batch.messages_decode(spark, odd_dir).collect()))


def test_archive_restart_adds_nothing_and_replays_land_once(spark, small_dir):
    work = _work()
    env = tables.read_topic_log(spark, small_dir, batch.MESSAGE_LOG)
    env.write.parquet(f"{work}/inbox/d=1")

    def run():
        jobs.archive_topic(topics.read_folder_topic_stream(spark, f"{work}/inbox"),
                           f"{work}/out", f"{work}/checkpoint")
        return sinks.read_landed(spark, f"{work}/out", streams.DECODED).count()
    first = run()
    assert run() == first
    # The same range landed again (a replay) adds no row.
    env.limit(50).write.parquet(f"{work}/inbox/d=2")
    assert run() == first == env.dropDuplicates(schemas.MESSAGE_ID).count()


def test_telemetry_landing_splits_readings_and_quarantine(spark, odd_dir):
    work = _work()
    source = tables.stream_table(spark, odd_dir, batch.TELEMETRY_LOG, schemas.ENVELOPE)
    jobs.land_telemetry(source, f"{work}/readings", f"{work}/quarantine", f"{work}/checkpoint")
    readings = sinks.read_landed(spark, f"{work}/readings", streams.readings_schema())
    quarantine = sinks.read_landed(spark, f"{work}/quarantine", streams.QUARANTINE)
    rejects = batch.telemetry_rejects(spark, odd_dir)
    assert Counter(map(tuple, quarantine.collect())) == Counter(map(tuple, rejects.collect()))
    good = batch.telemetry_parse(spark, odd_dir).join(
        rejects.select("partition", "offset"), ["partition", "offset"], "left_anti"
    ).drop("malformed")
    assert Counter(map(tuple, readings.collect())) == Counter(map(tuple, good.collect()))
    distinct = len(brute.distinct_messages(brute.rows(odd_dir, "telemetry_log")))
    assert readings.count() + quarantine.count() == distinct


def test_stream_word_count(spark, odd_dir):
    files = brute.rows(odd_dir, "text_files")
    items = []
    for f in files:
        second = brute.utc(f["modified"]).replace(microsecond=0)
        items += [(w, second) for w in brute.white_space_tokens(f["content"])]
    counts = brute.window_counts(items)
    expected = brute.closed(counts, brute.closing_watermark(t for _, t in items))
    assert _counts(streams.stream_word_count(spark, odd_dir)) == expected


class _Receiver:
    """A made-up receiver for the test: appends payloads to one file per task."""

    def __init__(self, folder):
        os.makedirs(folder, exist_ok=True)
        self.folder = folder
        self.f = open(os.path.join(folder, f"{os.getpid()}-{id(self)}"), "ab")

    def send(self, payload):
        self.f.write(payload + b"\n")

    def close(self):
        self.f.close()


def _drop(inbox, name, content, when):
    path = os.path.join(inbox, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(content)
    os.utime(path, (when.timestamp(), when.timestamp()))


def test_gateway_folder_delivery(spark):
    work = _work()
    inbox, received = f"{work}/inbox", f"{work}/received"
    t1 = dt.datetime(2026, 3, 2, 10, 0, tzinfo=dt.timezone.utc)
    # Made-up drops: two CSV files, a notes file and a temporary file.
    _drop(inbox, "st1/a.csv", "2026-03-02T09:59:00,1\n2026-03-02T09:59:01,2\n", t1)
    _drop(inbox, "st1/b.csv", "timestamp,value\r\n2026-03-02T09:59:02Z,3", t1)
    _drop(inbox, "st1/notes-1.txt", "2026-03-02,9", t1)
    _drop(inbox, "st2/c.csv.tmp", "2026-03-02,9", t1)
    sender = lambda: _Receiver(received)
    gateway_stream.run_gateway(spark, inbox, f"{work}/gw", sender)
    # The same path dropped again after it was archived is a new file.
    _drop(inbox, "st1/a.csv", "2026-03-02T10:00:00,4", t1 + dt.timedelta(minutes=5))
    gateway_stream.run_gateway(spark, inbox, f"{work}/gw", sender)
    # Names with characters that paths are encoded with.
    _drop(inbox, "st 3/a b%c+d.csv", "2026-03-02T10:00:01,5", t1)
    gateway_stream.run_gateway(spark, inbox, f"{work}/gw", sender)

    sent = gateway_stream.read_sent(spark, f"{work}/gw").collect()
    values = sorted(json.loads(r.payload)["value"] for r in sent)
    assert values == ["1", "2", "3", "4", "5"]
    assert len({(r.source_file, r.arrived, r.record_no) for r in sent}) == 5
    inbox_uri = gateway_stream.qualified(spark, inbox).rstrip("/")
    assert {r.source_file[len(inbox_uri):] for r in sent} == \
        {"/st1/a.csv", "/st1/b.csv", "/st 3/a b%c+d.csv"}
    rejects = gateway_stream.read_rejects(spark, f"{work}/gw").collect()
    assert [(r.record, r.reason) for r in rejects] == [("timestamp,value", "bad_timestamp")]
    delivered = []
    for name in os.listdir(received):
        delivered += open(os.path.join(received, name), "rb").read().splitlines()
    assert sorted(json.loads(p)["value"] for p in delivered) == values
    left = sorted(os.path.relpath(os.path.join(d, f), inbox)
                  for d, _, fs in os.walk(inbox) for f in fs)
    assert left == ["st1/notes-1.txt", "st2/c.csv.tmp"]


def test_old_dated_files_are_sent_and_landed(spark):
    """Made-up drops and messages in files dated a month before the first ones."""
    work = _work()
    now, old = (dt.datetime(2026, m, 20, tzinfo=dt.timezone.utc) for m in (3, 2))
    for name, when in (("first", now), ("old", old), ("new", now)):
        _drop(f"{work}/inbox", f"{name}.csv", f"2026-03-02,{name}", when)
        if name != "old":
            gateway_stream.run_gateway(spark, f"{work}/inbox", f"{work}/gw", lambda: _Receiver(f"{work}/got"))
    sent = gateway_stream.read_sent(spark, f"{work}/gw").collect()
    assert sorted(json.loads(r.payload)["value"] for r in sent) == ["first", "new", "old"]

    for n, when in enumerate((now, old, now)):
        folder = f"{work}/topic/d={n}"
        spark.createDataFrame([(None, b"x", "t", 0, n, now, 0)], schemas.ENVELOPE).coalesce(1).write.parquet(folder)
        for name in os.listdir(folder):
            os.utime(f"{folder}/{name}", (when.timestamp(),) * 2)
        if n != 1:
            jobs.archive_topic(topics.read_folder_topic_stream(spark, f"{work}/topic"), f"{work}/out", f"{work}/checkpoint")
    assert sorted(r.offset for r in sinks.read_landed(spark, f"{work}/out", streams.DECODED).collect()) == [0, 1, 2]


class _Choosy(_Receiver):
    """A made-up receiver that refuses some messages, and is down while a file lies in its folder."""

    def send(self, payload):
        if os.path.exists(f"{self.folder}/down"):
            raise ConnectionError("down")
        if b"bad" in payload:
            raise gateway_stream.Refused("never")
        super().send(payload)


def test_refused_messages_hold_up_nothing_and_an_outage_loses_nothing(spark):
    work = _work()
    inbox, got = f"{work}/inbox", f"{work}/got"
    os.makedirs(got)
    when = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    _drop(inbox, "a.csv", "2026-03-02,1\n2026-03-02,bad\n2026-03-02,2", when)
    _drop(inbox, "b.csv", "2026-03-02,3\n", when)
    open(f"{got}/down", "w").close()

    def run():
        gateway_stream.run_gateway(spark, inbox, f"{work}/gw", lambda: _Choosy(got))
    with pytest.raises(Exception):
        run()
    os.rename(f"{got}/down", f"{got}/up")
    run()
    run()
    outcomes = {(json.loads(r.payload)["value"], r.outcome) for r in gateway_stream.read_outcomes(spark, f"{work}/gw").collect()}
    assert outcomes == {("1", "delivered"), ("2", "delivered"), ("3", "delivered"), ("bad", "refused")}
    assert gateway_stream.read_refused(spark, f"{work}/gw").count() == 1
    assert not [f for _, _, files in os.walk(f"{work}/gw/spool") for f in files]


def test_a_large_inbox_is_claimed_by_tasks(spark):
    work = _work()
    for n in range(3000):
        os.makedirs(f"{work}/inbox/s{n % 7}", exist_ok=True)
        with open(f"{work}/inbox/s{n % 7}/{n} +.csv", "w") as f:
            f.write("2026-03-02,1")
    assert gateway_stream.claim_files(spark, f"{work}/inbox", f"{work}/spool") == 3000
    assert gateway_stream.claim_files(spark, f"{work}/inbox", f"{work}/spool") == 0
    assert sum(len(files) for _, _, files in os.walk(f"{work}/spool")) == 3000


@pytest.mark.parametrize("name", ["stream_value_counts", "stream_torque_counts"])
def test_stream_plans_keep_state_bounded(spark, odd_dir, name):
    """The window counts carry a watermark, so their state is evicted."""
    source = tables.stream_table(spark, odd_dir, batch.MESSAGE_LOG, schemas.ENVELOPE)
    counts = (jobs.value_count_stream(source) if name == "stream_value_counts"
              else jobs.reading_count_stream(source))
    plan = counts._jdf.queryExecution().logical().toString()
    assert "EventTimeWatermark" in plan
    assert "Deduplicate" in plan


def test_restarts_of_word_stream_and_landing_add_nothing(spark, small_dir):
    work = _work()

    def words_run():
        texts = tables.stream_table(spark, small_dir, "text_files", schemas.TEXT_FILES)
        jobs.words_to_topic(texts, f"{work}/topic", f"{work}/publish-ck")
        jobs.word_counts_to_csv(topics.read_folder_topic_stream(spark, f"{work}/topic"),
                                f"{work}/counts", f"{work}/count-ck")
        return Counter(map(tuple, sinks.read_csv_output(
            spark, f"{work}/counts", streams.VALUE_COUNTS).collect()))

    def landing_run():
        source = tables.stream_table(spark, small_dir, batch.TELEMETRY_LOG, schemas.ENVELOPE)
        jobs.land_telemetry(source, f"{work}/readings", f"{work}/quarantine", f"{work}/land-ck")
        return (sinks.read_landed(spark, f"{work}/readings", streams.readings_schema()).count(),
                sinks.read_landed(spark, f"{work}/quarantine", streams.QUARANTINE).count())

    first_words, first_landing = words_run(), landing_run()
    assert words_run() == first_words
    assert landing_run() == first_landing
    assert sum(first_landing) == len(brute.distinct_messages(
        brute.rows(small_dir, "telemetry_log")))


def test_gateway_serves_continuously(spark):
    import time

    work = _work()
    inbox, received = f"{work}/inbox", f"{work}/received"
    os.makedirs(inbox)
    t1 = dt.datetime(2026, 3, 2, 10, 0, tzinfo=dt.timezone.utc)
    _drop(inbox, "st1/a.csv", "2026-03-02T09:59:00,1", t1)
    query = gateway_stream.serve_gateway(spark, inbox, f"{work}/gw",
                                         lambda: _Receiver(received), interval="1 second")
    try:
        def sent():
            if not os.path.exists(f"{work}/gw/sent"):
                return []
            return sorted(json.loads(r.payload)["value"]
                          for r in gateway_stream.read_sent(spark, f"{work}/gw").collect())
        _drop(inbox, "st2/b.csv", "2026-03-02T10:00:00,2", t1)
        deadline = time.time() + 90
        while sent() != ["1", "2"] and time.time() < deadline:
            time.sleep(1)
        assert sent() == ["1", "2"]
        # The inbox cannot be listed for a while; claiming goes on afterwards.
        os.rename(inbox, inbox + "-away")
        open(inbox, "w").close()
        time.sleep(3)
        os.rename(inbox, inbox + "-file")
        os.rename(inbox + "-away", inbox)
        _drop(inbox, "st2/c.csv", "2026-03-02T10:00:00,3", t1)
        while sent() != ["1", "2", "3"] and time.time() < deadline:
            time.sleep(1)
        assert sent() == ["1", "2", "3"]
    finally:
        query.stop()
