"""Sources and sinks: text folders, the console, Kafka wiring, sender retries."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rillet import schemas
from rillet.operators import words
from rillet.session import ROCKSDB_STATE, new_scratch_dir, scratch_root
from rillet.sources import files, topics
from rillet.streaming import gateway as gateway_stream
from rillet.streaming import sinks


def test_text_folder_reads_whole_files(spark):
    folder = tempfile.mkdtemp(prefix="rillet-texts-")
    # Made-up file contents with each line-break style and a byte-order mark.
    contents = {"a.txt": "one two\r\nthree\n", "sub/b.txt": "﻿four\rfive  six",
                "c.log": "skipped"}
    for name, text in contents.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write(text)
    df = files.read_text_folder(spark, folder, "*.txt")
    rows = df.collect()
    assert sorted(os.path.basename(r.path) for r in rows) == ["a.txt", "b.txt"]
    assert all(isinstance(r.modified, dt.datetime) for r in rows)
    counts = Counter({r.word: r["count"] for r in words.word_count(words.file_lines(df)).collect()})
    assert counts == Counter({"one": 1, "two": 1, "three": 1, "four": 1, "five": 1, "": 1,
                              "six": 1})


def test_console_sink_prints_a_stream(spark):
    folder = tempfile.mkdtemp(prefix="rillet-console-")
    with open(os.path.join(folder, "x.txt"), "w") as f:
        f.write("hello console")
    stream = files.stream_text_folder(spark, folder)
    progress = sinks.run_to_end(sinks.console(stream.select("content")))
    assert sum(p["numInputRows"] for p in progress) == 1
    assert "Console" in progress[0]["sink"]["description"]


def test_kafka_options_and_missing_connector(spark):
    options = topics.kafka_options("broker:9092", "feed01", "earliest",
                                   {"kafka.security.protocol": "SASL_SSL"})
    assert options == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "feed01",
                       "startingOffsets": "earliest", "kafka.security.protocol": "SASL_SSL"}
    if topics.kafka_available(spark):
        pytest.skip("the Kafka connector is on the classpath")
    with pytest.raises(RuntimeError, match="spark-sql-kafka"):
        topics.read_kafka_stream(spark, "broker:9092", "feed01")
    messages = spark.createDataFrame([(b"k", b"v")], "key binary, value binary")
    with pytest.raises(RuntimeError, match="spark-sql-kafka"):
        topics.publish_kafka(messages, "broker:9092", "feed01")
    with pytest.raises(RuntimeError, match="spark-sql-kafka"):
        topics.publish_kafka_stream(messages, "broker:9092", "feed01", "/tmp/unused-ck")


def test_folder_topic_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="rillet-topic-")
    messages = spark.createDataFrame([(b"k1", b"v1"), (b"k2", None)], "key binary, value binary")
    topics.publish_folder(messages, folder, "t", partitions=4)
    back = topics.read_folder_topic(spark, folder)
    assert back.schema == schemas.ENVELOPE
    got = [(bytes(r.key), r.value and bytes(r.value), r.topic) for r in back.collect()]
    assert sorted(got, key=str) == sorted([(b"k1", b"v1", "t"), (b"k2", None, "t")], key=str)


class _FlakySender:
    """A made-up sender for the test: the first send of each connection fails once."""

    failed = set()

    def __init__(self, log):
        self.log = log

    def send(self, payload):
        if payload not in _FlakySender.failed:
            _FlakySender.failed.add(payload)
            raise ConnectionError("dropped")
        self.log.append(payload)

    def close(self):
        pass


def test_a_failing_send_is_retried_without_loss():
    log = []
    assert list(gateway_stream.send_messages([b"a", b"b"], lambda: _FlakySender(log))) == ["delivered"] * 2
    assert log == [b"a", b"b"]


def test_scratch_folders_live_under_the_checkpoint_dir(spark):
    root = scratch_root(spark)
    assert root == spark.sparkContext.getCheckpointDir()
    a, b = new_scratch_dir(spark, "job"), new_scratch_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_rocksdb_state_setting_names_the_provider():
    assert ROCKSDB_STATE["spark.sql.streaming.stateStore.providerClass"].endswith(
        "RocksDBStateStoreProvider")


def test_routed_jobs_keep_every_row_and_split_bad_ones(spark, odd_dir):
    from rillet.plans import batch, streams

    for routed, plain in [(streams.messages_decode, batch.messages_decode),
                          (streams.telemetry_rejects, batch.telemetry_rejects),
                          (streams.gateway_rejects, batch.gateway_rejects)]:
        got = routed(spark, odd_dir)
        want = plain(spark, odd_dir)
        assert got.columns == want.columns
        assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))


def test_command_line_runs_a_pipeline(spark, odd_dir):
    from rillet import cli

    work = tempfile.mkdtemp(prefix="rillet-cli-")
    landed = f"{work}/landed"
    spark.read.parquet(f"{odd_dir}/message_log.parquet").write.parquet(landed)
    cli.main(["value-counts", "--landed", landed, "--output", f"{work}/out",
              "--checkpoint", f"{work}/ck"])
    from rillet.plans import streams

    got = sinks.read_csv_output(spark, f"{work}/out", streams.VALUE_COUNTS)
    assert Counter(map(tuple, got.collect())) == \
        Counter(map(tuple, streams.stream_value_counts(spark, odd_dir).collect()))
    with pytest.raises(SystemExit):
        cli.main(["value-counts", "--output", "x", "--checkpoint", "y"])


def test_live_subscription_needs_the_kafka_connector(spark):
    if topics.kafka_available(spark):
        pytest.skip("the Kafka connector is on the classpath")
    with pytest.raises(RuntimeError, match="spark-sql-kafka"):
        topics.read_kafka_stream(spark, "broker:9092", "feed01", "latest")


def test_reading_back_a_sink_that_never_wrote(spark):
    from rillet.plans import streams

    missing = tempfile.mkdtemp(prefix="rillet-empty-") + "/never"
    assert sinks.read_csv_output(spark, missing, streams.VALUE_COUNTS).count() == 0
    assert sinks.read_landed(spark, missing, streams.DECODED).columns == \
        [f.name for f in streams.DECODED.fields]


def test_command_line_subcommands(spark, small_dir):
    from rillet import cli
    from rillet.operators import positions
    from rillet.plans import batch, streams

    work = tempfile.mkdtemp(prefix="rillet-cli-")
    texts = f"{work}/texts"
    os.makedirs(texts)
    with open(f"{texts}/a.txt", "w") as f:
        f.write("b a b\n")
    cli.main(["word-count", "--folder", texts, "--output", f"{work}/wc"])
    assert {(r.word, r["count"]) for r in spark.read.parquet(f"{work}/wc").collect()} == \
        {("a", 1), ("b", 2)}

    for name in ("message_log", "telemetry_log"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{work}/{name}")
    cli.main(["archive", "--landed", f"{work}/message_log", "--output", f"{work}/archive",
              "--checkpoint", f"{work}/archive-ck"])
    archived = sinks.read_landed(spark, f"{work}/archive", streams.DECODED)
    assert Counter(map(tuple, archived.collect())) == \
        Counter(map(tuple, batch.messages_decode(spark, small_dir).collect()))

    cli.main(["telemetry-landing", "--landed", f"{work}/telemetry_log",
              "--readings", f"{work}/readings", "--quarantine", f"{work}/quarantine",
              "--checkpoint", f"{work}/landing-ck"])
    quarantine = sinks.read_landed(spark, f"{work}/quarantine", streams.QUARANTINE)
    assert Counter(map(tuple, quarantine.collect())) == \
        Counter(map(tuple, batch.telemetry_rejects(spark, small_dir).collect()))

    cli.main(["resume", "--tables", small_dir, "--group", "ops-board",
              "--output", f"{work}/resumed", "--positions", f"{work}/positions"])
    resumed = spark.read.parquet(f"{work}/resumed")
    assert resumed.count() == batch.messages_resume(spark, small_dir).count()
    committed = {(r.topic, r.partition): r.offset
                 for r in positions.read_positions(spark, f"{work}/positions").collect()}
    ends = {(r.topic, r.partition): r.offset
            for r in resumed.groupBy("topic", "partition").agg(
                (F.max("offset") + 1).alias("offset")).collect()}
    assert committed.items() >= ends.items()
    assert len(committed) == batch.both_topics(spark, small_dir).select("topic", "partition").distinct().count()
    cli.main(["resume", "--tables", small_dir, "--group", "ops-board",
              "--output", f"{work}/resumed", "--positions", f"{work}/positions"])
    assert spark.read.parquet(f"{work}/resumed").count() == batch.messages_resume(spark, small_dir).count()


def test_state_partitions_are_chosen_at_start_only(spark):
    from rillet.plans import streams

    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")  # more than the cores
    assert sinks.state_partitions_for(spark) == 64
    spark.conf.set("spark.sql.shuffle.partitions", before)
    work = tempfile.mkdtemp(prefix="rillet-state-")
    ts = dt.datetime(2024, 1, 1)
    env = spark.createDataFrame([(None, b"a", "t", 0, 1, ts, 0),
                                 (None, b"b", "t", 0, 2, ts + dt.timedelta(hours=1), 0)],
                                schemas.ENVELOPE)
    env.write.parquet(f"{work}/in/d=1")
    from rillet.streaming import jobs
    run = jobs.value_counts_to_csv(topics.read_folder_topic_stream(spark, f"{work}/in"),
                                   f"{work}/out", f"{work}/ck", state_partitions=3)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    ops = run.progress[0]["stateOperators"]
    assert all(op["numShufflePartitions"] == 3 for op in ops)
    got = sinks.read_csv_output(spark, f"{work}/out", streams.VALUE_COUNTS).collect()
    assert [(r.value, r["count"]) for r in got] == [("a", 1)]
