"""Values, payloads and files at the edges of what the sinks and parsers accept.

All payloads, values and files are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rillet import schemas
from rillet.functions import gateway as gateway_fn
from rillet.functions import telemetry as telemetry_fn
from rillet.operators import positions, telemetry
from rillet.plans import batch, streams
from rillet.sources import files, tables, topics
from rillet.streaming import gateway, jobs, sinks

TS = dt.datetime(2026, 3, 5, 8)


def envelopes(spark, payloads, start=0):
    return spark.createDataFrame(
        [(None, p.encode() if isinstance(p, str) else p, "t", 0, start + i, TS, 0) for i, p in enumerate(payloads)],
        schemas.ENVELOPE)


@pytest.mark.parametrize("value", ["x\ry", "x\r\ny", "x\ny", "﻿start", "\u0000", "", None, " a ", '"q",\\'])
def test_csv_sink_round_trip(spark, value):
    work = tempfile.mkdtemp(prefix="rillet-csv-")
    rows = [(None if v is None else v.encode(), TS) for v in (value, "b", "c")] + [(b"late", TS + dt.timedelta(hours=1))]
    spark.createDataFrame([(None, v, "t", 0, i, t, 0) for i, (v, t) in enumerate(rows)], schemas.ENVELOPE).coalesce(
        1).write.parquet(f"{work}/in/d=1")
    jobs.value_counts_to_csv(topics.read_folder_topic_stream(spark, f"{work}/in"), f"{work}/out", f"{work}/ck",
                             state_partitions=1)
    found = sinks.read_csv_output(spark, f"{work}/out", streams.VALUE_COUNTS).collect()
    assert {(r["value"], r["count"]) for r in found} == {(value, 1), ("b", 1), ("c", 1)}


@pytest.mark.parametrize("payload, reason", [
    ('{"Torque": 1.5}', None), ("{'Torque': 1.5}", "not_json_object"), ('{"a":1},0],[{"b":2}', "not_json_object"),
    ('{"Torque":"x","a":1,"a":2}', "bad_field"), ('{"LocalStamp":"2026-03-05\\n"}', "bad_field"),
    ('{"LocalStamp":"2026-03-05T99:99:99"}', "bad_field"), ('{"LocalStamp":"2026-03-05T23:59:59Z"}', None),
    ('{"Torque": 1.5} x}', "not_json_object"), ("[1]", "not_json_object")])
def test_telemetry_payloads(spark, payload, reason):
    assert telemetry.classify_readings(envelopes(spark, [payload])).first()["reason"] == reason


def test_stamps_end_where_the_text_ends(spark):
    text = spark.createDataFrame([("2026-03-05\n",), ("2026-03-05",)], "s string")
    assert [r[0] for r in text.select(telemetry_fn.stamp_date(F.col("s"))).collect()] == [None, dt.date(2026, 3, 5)]
    times = spark.createDataFrame([("2026-03-05T01:02:03\u0085",), ("2026-03-05T01:02:03",)], "s string")
    assert [r[0] is None for r in times.select(gateway_fn.parse_record_time(F.col("s"))).collect()] == [True, False]


def test_only_overlapping_batches_are_read(spark):
    work = tempfile.mkdtemp(prefix="rillet-land-")
    rows = "topic string, partition int, offset long, value string"
    for number, (low, high) in enumerate([(0, 10), (10, 20), (5, 15), (30, 40)]):
        frame = spark.createDataFrame([("t", 0, i, str(i)) for i in range(low, high)], rows)
        sinks.land_new_rows(frame, number, f"{work}/out", schemas.MESSAGE_ID)
    landed = sinks.read_landed(spark, f"{work}/out", frame.schema)
    assert sorted(r["offset"] for r in landed.collect()) == [*range(20), *range(30, 40)]
    ranges = spark.createDataFrame([("t", 0, 12, 14)], "topic string, partition int, low long, high long")
    assert sinks.overlapping_batches(spark, ranges, 9, f"{work}/out", ["topic", "partition"]) == [1, 2]


def test_the_log_of_ranges_is_merged(spark, monkeypatch):
    monkeypatch.setattr(sinks, "MERGE_BATCHES", 3)
    monkeypatch.setattr(sinks, "RANGE_OFFSETS", 10)
    output = tempfile.mkdtemp(prefix="rillet-land-") + "/out"
    rows = "topic string, partition int, offset long, value string"
    for number in range(7):  # the fifth batch brings the first message again
        offsets = [*range(10 * number, 10 * number + 4), *([0] if number == 4 else [])]
        frame = spark.createDataFrame([("t", 0, i, str(i)) for i in offsets], rows)
        sinks.land_new_rows(frame, number, output, schemas.MESSAGE_ID)
    landed = sinks.read_landed(spark, output, frame.schema)
    assert sorted(r["offset"] for r in landed.collect()) == [10 * n + i for n in range(7) for i in range(4)]
    ranges = spark.createDataFrame([("t", 0, 21, 22), ("t", 0, 3, 3)], "topic string, partition int, low long, high long")
    assert sinks.overlapping_batches(spark, ranges, 7, output, ["topic", "partition"]) == [0, 2]
    assert sorted(os.listdir(f"{output}/_merged")) == ["before=3", "before=6"]
    log = sinks.range_log(spark, output, ranges.schema, 7)
    assert log.count() == 8
    assert {f.split("/")[-2] for f in log.inputFiles()} == {"before=6", "batch=6"}
    os.remove(f"{output}/_merged/before=6/_SUCCESS")  # as if the merge had been cut short
    assert sinks.range_log(spark, output, ranges.schema, 7).count() == 8


def test_a_group_reads_on(spark, small_dir):
    work = tempfile.mkdtemp(prefix="rillet-group-")
    source = tables.read_consumer_commits(spark, small_dir), batch.both_topics(spark, small_dir), batch.RESUME_GROUP
    first = streams.continue_group(*source, f"{work}/1", f"{work}/positions")
    again = streams.continue_group(*source, f"{work}/2", f"{work}/positions")
    assert first.count() > 0 and again.count() == 0
    reset = spark.createDataFrame([(batch.RESUME_GROUP, batch.MESSAGE_LOG, 0, 1, dt.datetime(2100, 1, 1), None, None)],
                                  tables.read_consumer_commits(spark, small_dir).schema)
    latest = positions.latest_commits(positions.with_positions(spark, reset, f"{work}/positions"))
    assert latest.where(F.col("topic") == batch.MESSAGE_LOG).first()["offset"] == 1


def test_newest_windows_are_filtered_in_the_scan(spark, small_dir):
    found = batch.latest_window_counts(spark, small_dir)
    assert "GreaterThanOrEqual(timestamp" in found._jdf.queryExecution().toString()
    whole = batch.value_window_counts(spark, small_dir).orderBy(F.desc("window_end"), F.asc_nulls_first("value"))
    assert found.collect() == whole.limit(20).collect()


def test_complete_mode_without_copies_keeps_only_counts(spark):
    work = tempfile.mkdtemp(prefix="rillet-complete-")
    for n in range(3):
        envelopes(spark, ["a", "b"], 10 * n).write.parquet(f"{work}/in/d={n}")
    source = (spark.readStream.schema(schemas.ENVELOPE).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(f"{work}/in"))
    run = jobs.value_counts_complete(source, f"{work}/out", f"{work}/ck", dedupe=False, keep=2)
    assert all(len(p["stateOperators"]) == 1 for p in run.progress if p["stateOperators"])
    assert len([n for n in os.listdir(f"{work}/out") if n.startswith("emission=")]) == 2
    assert {r["count"] for r in sinks.last_emission(spark, f"{work}/out").collect()} == {3}


def test_live_job_over_a_folder_topic(spark):
    work = tempfile.mkdtemp(prefix="rillet-live-")
    envelopes(spark, ["a", "a"]).write.parquet(f"{work}/in/d=1")
    query = jobs.live_value_counts(topics.read_folder_topic_stream(spark, f"{work}/in"), f"{work}/out", f"{work}/ck",
                                   state_partitions=1)
    try:
        query.processAllAvailable()
        assert sum(p["numInputRows"] for p in query.recentProgress) == 2
    finally:
        query.stop()


class _Silent:
    """A receiver that keeps nothing."""

    def send(self, payload: bytes) -> None:
        pass

    def close(self) -> None:
        pass


def test_one_pass_archives_every_file(spark):
    work = tempfile.mkdtemp(prefix="rillet-inbox-")
    os.makedirs(f"{work}/inbox/a")
    for n in range(3):
        with open(f"{work}/inbox/a/{n}.csv", "w", encoding="utf-8") as f:
            f.write("2026-03-05T01:02:03,1")
    for _ in range(2):
        gateway.run_gateway(spark, f"{work}/inbox", f"{work}/gw", _Silent)
    left = [f for _, _, names in os.walk(f"{work}/gw/spool") for f in names if f.endswith(".csv")]
    kept = [f for _, _, names in os.walk(f"{work}/gw/archive") for f in names if f.endswith(".csv")]
    assert not left and sorted(kept) == ["0.csv", "1.csv", "2.csv"]
    assert gateway.read_sent(spark, f"{work}/gw").count() == 3


def test_text_lines_split_large_files(spark):
    folder = tempfile.mkdtemp(prefix="rillet-lines-")
    with open(f"{folder}/a.txt", "wb") as f:
        f.write("﻿one two\r\nthree\rfour\n\nlast".encode() + b"\n" + b"x y\n" * 1_000_000)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    try:
        lines = files.read_text_lines(spark, folder)
        assert lines.rdd.getNumPartitions() > 1
        assert [r[0] for r in lines.limit(5).collect()] == ["one two", "three", "four", "", "last"]
        assert lines.count() == 1_000_005
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
