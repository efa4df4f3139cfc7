"""Tables in parts: upserts, appends, compaction and what readers see meanwhile."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rillet import schemas
from rillet.operators import positions, reports
from rillet.sources import parts, topics
from rillet.streaming import jobs, sinks

ROWS = schemas.T.StructType([schemas.T.StructField("k", schemas.T.StringType()), schemas.T.StructField("n", schemas.T.LongType())])
NOON = dt.datetime(2024, 1, 1, 12)


def _rows(spark, *rows):
    return spark.createDataFrame(rows, ROWS)


def _newer(known, new):
    return known.unionByName(new).groupBy("k").agg(F.max("n").alias("n"))


def _envelope(offset, value=b"x", seconds=0, partition=0, topic="t"):
    return None, value, topic, partition, offset, NOON + dt.timedelta(seconds=seconds), 0


def _work():
    return tempfile.mkdtemp(prefix="rillet-parts-")


def test_an_upsert_rewrites_only_the_parts_of_its_keys(spark):
    table = parts.keyed_table(spark, _work(), ROWS, ["k"], 8)
    keys = [chr(97 + i) for i in range(20)]
    parts.upsert(table, _rows(spark, *((k, 1) for k in keys)), _newer)
    before = table.manifest().parts
    assert len(parts.upsert(table, _rows(spark, ("a", 5), ("a", 3)), _newer)) == 1
    after = table.manifest().parts
    assert sum(before[p] != after[p] for p in before) == 1
    assert {r["k"]: r["n"] for r in table.read().collect()} == {k: 5 if k == "a" else 1 for k in keys}
    assert parts.upsert(table, _rows(spark), _newer) == []


def test_a_change_by_another_writer_is_not_lost(spark):
    path = _work()
    table = parts.keyed_table(spark, path, ROWS, ["k"], 1)
    calls = []

    def merge(known, new):
        calls.append(1)
        if len(calls) == 1:  # another writer comes first
            parts.upsert(parts.keyed_table(spark, path, ROWS, ["k"], 1), _rows(spark, ("b", 2)), _newer)
        return _newer(known, new)

    parts.upsert(table, _rows(spark, ("a", 1)), merge)
    assert {tuple(r) for r in table.read().collect()} == {("a", 1), ("b", 2)} and len(calls) == 2


def test_compaction_leaves_few_files_and_a_failed_one_changes_nothing(spark, monkeypatch):
    path = _work()
    table = parts.PartTable(spark, path, ROWS, F.col("k"))
    for n in range(30):
        parts.append(table, _rows(spark, ("a/b c", n), ("é%", n)).coalesce(1), "stream", n)
    assert table.seen("stream", 29) and not table.seen("stream", 30) and not table.seen("other", 0)
    rows, early = sorted(map(tuple, table.read().collect())), table.read()

    with monkeypatch.context() as patch:
        patch.setattr(parts.PartTable, "_put", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            parts.compact(table, ["n"])
    assert len(table.read().inputFiles()) == 60 and sorted(map(tuple, table.read().collect())) == rows

    assert sorted(parts.compact(table, ["n"])) == ["a/b c", "é%"]
    assert len(table.read().inputFiles()) == 2
    assert sorted(map(tuple, table.read().collect())) == rows == sorted(map(tuple, early.collect()))
    assert parts.compact(table, ["n"]) == []
    for n in range(30, 35):
        parts.append(table, _rows(spark, ("é%", n)))
    assert table.read().count() == 65
    # Versions that this run has replaced long ago are gone, and so are their folders.
    assert len([n for n in os.listdir(f"{path}/_manifest") if n.endswith(".json")]) <= parts.KEEP_VERSIONS + 1


def test_compaction_rewrites_large_parts_side_by_side(spark, monkeypatch):
    monkeypatch.setattr(parts, "TASK_BYTES", 1, raising=False)
    table = parts.PartTable(spark, _work(), ROWS, F.col("k"))
    rows = [(k, n) for k in "abcd" for n in range(50)]
    for half in (rows[1::2], rows[::2]):
        parts.append(table, _rows(spark, *half))
    tasks, write = [], table.write
    monkeypatch.setattr(table, "write", lambda df: tasks.append(df.rdd.getNumPartitions()) or write(df))
    parts.compact(table, ["n"])
    assert tasks == [4]
    assert sorted(map(tuple, table.read().collect())) == rows
    for folders in table.manifest().parts.values():
        for name in os.listdir(f"{table.path}/{folders[0]}"):
            if name.endswith(".parquet"):
                found = [r["n"] for r in spark.read.parquet(f"{table.path}/{folders[0]}/{name}").collect()]
                assert found == sorted(found)


def test_rows_are_appended_once(spark):
    table = jobs.day_archive(spark, _work())
    rows = spark.createDataFrame([_envelope(n, seconds=20_000 * n) for n in range(6)], schemas.ENVELOPE)
    parts.append_new(table, rows.where("offset < 4"), schemas.MESSAGE_ID, "offset")
    parts.append_new(table, rows.where("offset > 1"), schemas.MESSAGE_ID, "offset")
    parts.append_new(table, rows.limit(0), schemas.MESSAGE_ID, "offset")
    assert sorted(r["offset"] for r in table.read().collect()) == [*range(6)]
    assert set(table.manifest().parts) == {"t/2024-01-01", "t/2024-01-02"}


def test_archive_by_day_goes_on_after_compaction(spark):
    work = _work()
    for n in range(9):
        rows = [_envelope(n, bytes([n, 255])), _envelope(n, bytes([n, 255])), _envelope(n, None, -100_000 * (n % 2), 1), _envelope(0, b"\x00\xff")]
        spark.createDataFrame(rows, schemas.ENVELOPE).coalesce(1).write.parquet(f"{work}/in/d={n}")
        if n % 4 == 0:
            source = topics.read_folder_topic_stream(spark, f"{work}/in", max_files_per_trigger=1)
            jobs.archive_by_day(source, f"{work}/out", f"{work}/checkpoint", compact_after=2)
    table = jobs.day_archive(spark, f"{work}/out")
    found = [(r["partition"], r["offset"], r["value"] and bytes(r["value"])) for r in table.read().collect()]
    assert sorted(found, key=str) == sorted([(0, n, bytes([n, 255])) for n in range(9)] + [(1, n, None) for n in range(9)], key=str)
    assert max(map(len, table.manifest().parts.values())) <= 3


def test_a_consumer_goes_on_at_the_positions_of_one_that_died(spark):
    """Made-up messages in two partitions, one of them without a position, and a third that comes later."""
    work = _work()
    commits = spark.createDataFrame([("g", "t", 0, 2, NOON, None, None), ("other", "t", 0, 9, NOON, None, None)], schemas.CONSUMER_COMMITS)
    positions.commit_positions(positions.latest_commits(commits), f"{work}/positions")

    def deliver(n, *rows):
        spark.createDataFrame(rows, schemas.ENVELOPE).coalesce(1).write.parquet(f"{work}/in/d={n}")

    def consume(checkpoint):
        known = positions.read_positions(spark, f"{work}/positions")
        starts = positions.group_starts(known, topics.read_folder_topic(spark, f"{work}/in"), "g")
        jobs.consume_group(topics.read_folder_topic_stream(spark, f"{work}/in"), starts, "g", f"{work}/out",
                           f"{work}/positions", f"{work}/{checkpoint}", {"availableNow": True}, wait=True)

    def state():
        known = positions.read_positions(spark, f"{work}/positions").collect()
        return {(r["group_id"], r["partition"]): r["offset"] for r in known}

    deliver(1, *(_envelope(n) for n in range(4)), *(_envelope(n, partition=1) for n in range(3)))
    consume("first")
    assert state() == {("g", 0): 4, ("g", 1): 3, ("other", 0): 9}
    deliver(2, _envelope(4), _envelope(1), _envelope(3, partition=1), _envelope(7, partition=2))
    consume("second")  # the first one's checkpoint is lost
    assert state() == {("g", 0): 5, ("g", 1): 4, ("g", 2): 8, ("other", 0): 9}
    read = jobs.group_table(spark, f"{work}/out").read().collect()
    assert sorted((r["partition"], r["offset"]) for r in read) == [(0, 2), (0, 3), (0, 4), (1, 3)]


def test_kafka_starts_every_partition_at_its_own_offset(spark):
    starts = spark.createDataFrame([("a", 0, 5), ("a", 2, 0), ("b", 0, 7)], "topic string, partition int, offset long")
    text = topics.starting_offsets(starts, {"a": 3, "b": 1, "c": 1})
    assert text == '{"a": {"0": 5, "1": -1, "2": 0}, "b": {"0": 7}, "c": {"0": -1}}'
    assert topics.kafka_options("h:1", "a", text)["startingOffsets"] == text


def test_late_messages_and_totals(spark):
    work = _work()
    steps = [[_envelope(1, b'{"Torque": 1}'), _envelope(2, b'{"Torque": 2}', 200)],
             [_envelope(3, b'{"Torque": 1}', 5), _envelope(3, b'{"Torque": 1}', 5), _envelope(4, b"", 10), _envelope(5, b'{"Torque": 2}', 190)],
             [_envelope(6, b'{"Torque": 9}', 1000)]]
    for n, rows in enumerate(steps):
        spark.createDataFrame(rows, schemas.ENVELOPE).coalesce(1).write.parquet(f"{work}/in/d={n}")
        jobs.torque_counts_with_late(topics.read_folder_topic_stream(spark, f"{work}/in"), f"{work}/runs")
    late = jobs.late_messages(spark, f"{work}/runs").collect()
    assert sorted((r["offset"], r["run"]) for r in late) == [(3, 2), (4, 2)]
    totals = [tuple(r)[:4] for r in jobs.run_totals(spark, f"{work}/runs").orderBy("run").collect()]
    assert totals == [(1, 2, 0, 1), (2, 3, 2, 0), (3, 1, 0, 1)]
    counts = sinks.read_csv_output(spark, f"{work}/runs/counts", schemas.window_counts_schema("Torque", schemas.T.DoubleType()))
    assert sorted((r["Torque"], r["count"]) for r in counts.collect()) == [(1.0, 1), (2.0, 2)]


def test_totals_cover_more_batches_than_spark_keeps(spark):
    work = _work()
    limit = spark.conf.get("spark.sql.streaming.numRecentProgressUpdates")
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "3")
    try:
        spark.createDataFrame([_envelope(n) for n in range(40)], schemas.ENVELOPE).repartition(10).write.parquet(f"{work}/in")
        source = topics.read_folder_topic_stream(spark, f"{work}/in", max_files_per_trigger=1)
        run = jobs._finish(sinks.for_each_batch(source, lambda batch, _: batch.count(), f"{work}/checkpoint"), work, "", True)
    finally:
        spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", limit)
    assert len(run.progress) <= 3 and run.input_rows == 40 and run.totals.batches >= 10


def test_looking_at_open_windows_changes_nothing(spark):
    work = _work()

    def run(n, *rows):
        spark.createDataFrame(rows, schemas.ENVELOPE).coalesce(1).write.parquet(f"{work}/in/d={n}")
        jobs.value_counts_to_csv(topics.read_folder_topic_stream(spark, f"{work}/in"), f"{work}/out", f"{work}/checkpoint")
        return {(r["value"], r["window_start"].second, r["count"]) for r in jobs.open_windows(spark, f"{work}/checkpoint").collect()}

    assert run(1, _envelope(1, b"a"), _envelope(2, b"a", 1), _envelope(3, None, 31)) == {("a", 0, 2), (None, 30, 1)}
    assert run(2, _envelope(4, b"a", 2), _envelope(5, b"b", 600)) == {("b", 0, 1)}
    counts = sinks.read_csv_output(spark, f"{work}/out", schemas.window_counts_schema("value", schemas.T.StringType()))
    assert {(r["value"], r["count"]) for r in counts.collect()} == {("a", 3), (None, 1)}


def test_running_periods(spark):
    minutes = [0, 0, 30, 59, 60, 91, 92, 200]  # a step of exactly 30 minutes goes on, one of 31 does not
    rows = [("d", NOON + dt.timedelta(minutes=m)) for m in minutes] + [("D", NOON), (None, NOON)]
    found = reports.running_periods(spark.createDataFrame(rows, "DeviceId string, timestamp timestamp").repartition(3)).collect()

    def minute(time):
        return None if time is None else int((time - NOON).total_seconds() // 60)
    assert sorted((r["DeviceId"], minute(r["period_start"]), minute(r["period_end"]), r["readings"], minute(r["previous_end"]))
                  for r in found) == [("D", 0, 0, 1, None), ("d", 0, 60, 5, None), ("d", 91, 92, 2, 60), ("d", 200, 200, 1, 92)]
