"""Streaming jobs: a source stream, a transform and a sink, wired together.

Every job takes its input as a streaming DataFrame and its output and
checkpoint folders as paths, so the same job runs over a live Kafka topic, a
folder that files are dropped into, or a landed table replayed with
``availableNow``. Output and checkpoint must be separate folders, one pair per
job. Restarting a job on its checkpoint resumes it without losing or
repeating output.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillet import schemas
from rillet.operators import gateway, messages, positions, reports, telemetry, words
from rillet.operators.windows import WATERMARK, WINDOW
from rillet.sources import parts, topics
from rillet.sources.files import path_exists
from rillet.streaming import sinks
from rillet.streaming.windowed import (count_in_windows, in_windows, newest_window_first,
                                      windowed_count_stream)

log = logging.getLogger(__name__)

LIVE_TRIGGER = {"processingTime": "30 seconds"}


@dataclass
class StreamRun:
    """Where a run wrote, the progress of its last batches and the totals of all of them."""
    output: str
    checkpoint: str
    progress: list[dict] = field(default_factory=list)
    query: StreamingQuery | None = None
    totals: sinks.Totals = field(default_factory=sinks.Totals)

    @property
    def rows_dropped_by_watermark(self) -> int:
        return self.totals.dropped

    @property
    def input_rows(self) -> int:
        return self.totals.input_rows


def _check_paths(output: str, checkpoint: str) -> None:
    out, ck = output.rstrip("/"), checkpoint.rstrip("/")
    if out == ck or ck.startswith(out + "/") or out.startswith(ck + "/"):
        raise ValueError("output and checkpoint must be separate folders")


def _finish(query: StreamingQuery, output: str, checkpoint: str,
            wait: bool) -> StreamRun:
    run = StreamRun(output, checkpoint, query=query)
    if wait:
        run.progress = sinks.run_to_end(query)
        run.totals = sinks.RunTotals.of(SparkSession.active()).total(query)
        log.info("stream %s: %d input rows, %d dropped as late", output,
                 run.input_rows, run.rows_dropped_by_watermark)
    return run


# Windowed counts --------------------------------------------------------------

def value_count_stream(envelopes: DataFrame, window: str = WINDOW,
                       watermark: str | None = WATERMARK,
                       dedupe: bool = True) -> DataFrame:
    """Identical payloads per window of record time, from an envelope stream."""
    decoded = messages.decoded_with_time(envelopes)
    return windowed_count_stream(decoded, "value", window=window, watermark=watermark,
                                 dedupe_on=schemas.MESSAGE_ID if dedupe else None)


def reading_count_stream(envelopes: DataFrame, key: str = "Torque",
                         window: str = WINDOW, watermark: str | None = WATERMARK,
                         dedupe: bool = True) -> DataFrame:
    """Telemetry readings per value of one reading field and window.

    Copies are dropped before the JSON parse, so the parse runs after the
    de-duplication shuffle, spread over all its partitions.
    """
    windowed = in_windows(envelopes, window=window, watermark=watermark,
                          dedupe_on=schemas.MESSAGE_ID if dedupe else None)
    readings = telemetry.reading_field(windowed, key, dedupe=False, keep=["window"])
    return count_in_windows(readings, key)


def counts_to_csv(counts: DataFrame, output: str, checkpoint: str,
                  trigger: dict | None = None, wait: bool = True,
                  state_partitions: int | None = None) -> StreamRun:
    """Appends closed windows of a windowed count to headerless CSV files.

    ``state_partitions`` fixes the number of state partitions at the first
    start (default: the session's shuffle partitions).
    """
    _check_paths(output, checkpoint)
    query = sinks.csv_append(counts, output, checkpoint, trigger,
                             state_partitions=state_partitions)
    return _finish(query, output, checkpoint, wait)


def value_counts_to_csv(envelopes: DataFrame, output: str, checkpoint: str,
                        trigger: dict | None = None, dedupe: bool = True,
                        wait: bool = True, state_partitions: int | None = None) -> StreamRun:
    """The windowed payload count: closed 30-second windows appended to CSV."""
    return counts_to_csv(value_count_stream(envelopes, dedupe=dedupe),
                         output, checkpoint, trigger, wait, state_partitions)


def torque_counts_to_csv(envelopes: DataFrame, output: str, checkpoint: str,
                         trigger: dict | None = None, dedupe: bool = True,
                         wait: bool = True, state_partitions: int | None = None) -> StreamRun:
    """The telemetry count: readings per exact Torque and closed window, to CSV."""
    return counts_to_csv(reading_count_stream(envelopes, "Torque", dedupe=dedupe),
                         output, checkpoint, trigger, wait, state_partitions)


def value_counts_complete(envelopes: DataFrame, output: str, checkpoint: str,
                          trigger: dict | None = None, wait: bool = True,
                          state_partitions: int | None = None, dedupe: bool = True,
                          keep: int | None = None) -> StreamRun:
    """Payload counts per window re-emitted in full after every batch.

    Without a watermark no window state is ever evicted, so late rows keep
    counting, and the de-duplication of copies keeps one key per message.
    Pass ``dedupe=False`` for a source without copies, such as a Kafka topic:
    then only the counts are kept. ``keep`` bounds the emissions that stay.
    Each emission is ordered newest window first.
    """
    _check_paths(output, checkpoint)
    counts = newest_window_first(
        value_count_stream(envelopes, watermark=None, dedupe=dedupe), "value")
    query = sinks.complete_emissions(counts, output, checkpoint, trigger, state_partitions, keep)
    return _finish(query, output, checkpoint, wait)


def live_value_counts(envelopes: DataFrame, output: str, checkpoint: str,
                      state_partitions: int | None = None) -> StreamingQuery:
    """The deployed payload count: a batch every 30 seconds of processing time,
    closed windows to CSV.

    ``envelopes`` is usually a Kafka subscription from the newest offset
    (``topics.read_kafka_stream``). Its offsets are unique, so no
    de-duplication state is kept. Returns the running query; stop it with
    ``query.stop()``.
    """
    _check_paths(output, checkpoint)
    counts = value_count_stream(envelopes, dedupe=False)
    return sinks.csv_append(counts, output, checkpoint, LIVE_TRIGGER,
                            state_partitions=state_partitions)


# Landing ------------------------------------------------------------------------

def archive_topic(envelopes: DataFrame, output: str, checkpoint: str,
                  trigger: dict | None = None, wait: bool = True) -> StreamRun:
    """Lands a topic's decoded messages in a table, each message exactly once."""
    _check_paths(output, checkpoint)

    def land(batch: DataFrame, batch_id: int) -> None:
        decoded = messages.decode_messages(
            messages.distinct_messages(batch, ["value"])).persist()
        try:
            sinks.land_new_rows(decoded, batch_id, output, schemas.MESSAGE_ID, distinct=True)
        finally:
            decoded.unpersist()

    query = sinks.for_each_batch(envelopes, land, checkpoint, trigger)
    return _finish(query, output, checkpoint, wait)


def land_telemetry(envelopes: DataFrame, readings_output: str, quarantine_output: str,
                   checkpoint: str, trigger: dict | None = None,
                   wait: bool = True) -> StreamRun:
    """Parses telemetry into a readings table and a quarantine of rejects.

    One parse per batch feeds both tables; every message lands exactly once in
    one of them.
    """
    _check_paths(readings_output, checkpoint)
    _check_paths(quarantine_output, checkpoint)
    key = ["partition", "offset"]

    def land(batch: DataFrame, batch_id: int) -> None:
        classified = telemetry.classify_readings(batch).persist()
        try:
            sinks.land_new_rows(telemetry.good_readings(classified), batch_id,
                                readings_output, key, ["partition"], distinct=True)
            sinks.land_new_rows(telemetry.rejected_readings(classified), batch_id,
                                quarantine_output, key, ["partition"], distinct=True)
        finally:
            classified.unpersist()

    query = sinks.for_each_batch(envelopes, land, checkpoint, trigger)
    return _finish(query, readings_output, checkpoint, wait)


def day_archive(spark: SparkSession, path: str) -> parts.PartTable:
    """An archive of messages as they were stored, with a part for each topic and UTC day of record time."""
    day = F.concat_ws("/", "topic", F.date_format("timestamp", "yyyy-MM-dd"))
    return parts.PartTable(spark, path, schemas.ENVELOPE, day)


def archive_by_day(envelopes: DataFrame, output: str, checkpoint: str, name: str = "archive",
                   compact_after: int = 20, trigger: dict | None = None, wait: bool = True) -> StreamRun:
    """Lands messages by topic and day, each exactly once, and keeps the files few and large.

    Once a day lies in more than ``compact_after`` folders, it is rewritten as few large
    files. Several streams may write to one archive, each with a ``name`` and a
    checkpoint of its own.
    """
    _check_paths(output, checkpoint)
    table = day_archive(envelopes.sparkSession, output)

    def land(batch: DataFrame, batch_id: int) -> None:
        if table.seen(name, batch_id):
            return
        fresh = messages.distinct_messages(batch).select(*schemas.ENVELOPE.names).persist()
        try:
            parts.append_new(table, fresh, schemas.MESSAGE_ID, "offset", name, batch_id)
        finally:
            fresh.unpersist()
        try:
            parts.compact(table, ["partition", "offset"], compact_after)
        except parts.Conflict:
            log.info("another stream has compacted %s", output)

    query = sinks.for_each_batch(envelopes, land, checkpoint, trigger)
    return _finish(query, output, checkpoint, wait)


# State --------------------------------------------------------------------------

def device_table(spark: SparkSession, path: str) -> parts.PartTable:
    """The table of last known measures: 256 parts by device."""
    return parts.keyed_table(spark, path, schemas.DEVICE_STATE, ["DeviceId"], 256)


def device_state(envelopes: DataFrame, output: str, checkpoint: str,
                 trigger: dict | None = None, wait: bool = True,
                 state_partitions: int | None = None) -> StreamRun:
    """Keeps a table of every device's last known measures up to date (``device_table``).

    The state holds one row per device. A batch emits only the devices it has heard from
    and rewrites only the parts of the table that they lie in. Copies need no
    de-duplication, as they change nothing.
    """
    _check_paths(output, checkpoint)
    table = device_table(envelopes.sparkSession, output)

    def replace(known: DataFrame, new: DataFrame) -> DataFrame:
        return known.join(new.select("DeviceId").distinct(), "DeviceId", "left_anti").unionByName(new)

    def store(batch: DataFrame, batch_id: int) -> None:
        changed = batch.persist()
        try:
            if not changed.isEmpty():
                parts.upsert(table, changed, replace)
        finally:
            changed.unpersist()

    readings = telemetry.good_readings(telemetry.classify_readings(envelopes, dedupe=False))
    writer = (reports.latest_measures(readings).writeStream.outputMode("update").foreachBatch(store)
              .option("checkpointLocation", checkpoint))
    return _finish(sinks.start(writer, envelopes, trigger, state_partitions), output, checkpoint, wait)


def history_table(spark: SparkSession, path: str) -> parts.PartTable:
    """The table of gateway records: 256 parts by file. Record 0 stands for the file itself."""
    return parts.keyed_table(spark, path, schemas.FILE_RECORDS, ["source_file"], 256)


def gateway_history(files: DataFrame, output: str, checkpoint: str, record_sep: str = gateway.WHITE_SPACE,
                    trigger: dict | None = None, wait: bool = True) -> StreamRun:
    """Keeps the accepted records of the newest version of every dropped file (``history_table``).

    ``files`` are ``path, arrived, content``. A newer version replaces all records of an
    older one in one step, also if it has none itself; an older one that is read late
    changes nothing. :func:`current_records` reads the records.
    """
    _check_paths(output, checkpoint)
    table = history_table(files.sparkSession, output)
    version = Window.partitionBy("source_file")

    def newest(known: DataFrame, new: DataFrame) -> DataFrame:
        both = known.unionByName(new).withColumn("_newest", F.max("arrived").over(version))
        return both.where(F.col("arrived") == F.col("_newest")).drop("_newest").dropDuplicates(["source_file", "record_no"])

    def store(batch: DataFrame, batch_id: int) -> None:
        dropped = gateway.csv_files(batch).select(F.col("path").alias("source_file"), F.lit(0).alias("record_no"), "arrived",
                                                  F.lit(None).cast("timestamp").alias("timestamp"), F.lit(None).cast("string").alias("value"))
        records = gateway.gateway_messages(batch, record_sep).select(*schemas.FILE_RECORDS.names)
        rows = dropped.unionByName(records).persist()
        try:
            if not rows.isEmpty():
                parts.upsert(table, rows, newest)
        finally:
            rows.unpersist()

    return _finish(sinks.for_each_batch(files, store, checkpoint, trigger), output, checkpoint, wait)


def current_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of the newest version of every file."""
    return history_table(spark, path).read().where(F.col("record_no") > 0)


# Late messages --------------------------------------------------------------------

def split_late(envelopes: DataFrame, on_time: str, late: str, checkpoint: str, window: str = WINDOW,
               watermark: str = WATERMARK, trigger: dict | None = None, wait: bool = True) -> StreamRun:
    """Parts a topic into messages that a windowed count still takes and those it would drop.

    A message is late if its window ended before the watermark that the batches before it have
    set: the newest record time, cut to milliseconds, less ``watermark``. Both folders hold
    envelope rows, once each; count the first with :func:`torque_counts_to_csv` or the like, and
    no message is lost unnoticed. ``<late>/_batches`` keeps the figures of every batch.
    """
    for output in (on_time, late, f"{late}/_batches"):
        _check_paths(output, checkpoint)

    def split(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = messages.distinct_messages(batch).select(*schemas.ENVELOPE.names).persist()
        try:
            mark = batch_figures(spark, late).where(F.col("batch") < batch_id).agg(F.max("watermark")).first()[0]
            end = F.window("timestamp", window)["end"]
            dropped = F.lit(False) if mark is None else F.unix_micros(end) <= mark
            newest = F.unix_micros(F.date_trunc("millisecond", F.max("timestamp")) - F.expr(f"INTERVAL {watermark}"))
            rows.where(dropped).write.mode("overwrite").parquet(f"{late}/batch={batch_id}")
            rows.where(~dropped).write.mode("overwrite").parquet(f"{on_time}/batch={batch_id}")
            rows.agg(F.count("*").alias("messages"), F.count_if(dropped).alias("dropped"),
                     F.greatest(newest, F.lit(mark).cast("long")).alias("watermark")).coalesce(1).write.mode(
                "overwrite").parquet(f"{late}/_batches/batch={batch_id}")
        finally:
            rows.unpersist()

    return _finish(sinks.for_each_batch(envelopes, split, checkpoint, trigger), on_time, checkpoint, wait)


def torque_counts_with_late(envelopes: DataFrame, work: str) -> StreamRun:
    """One run of the torque count that keeps late messages, and stores its totals as it ends.

    Below ``work`` are ``counts`` (CSV), ``late`` (messages) and ``runs``, which
    :func:`run_totals` reads. Call it again to go on with what has arrived since.
    """
    spark = envelopes.sparkSession
    split_late(envelopes, f"{work}/on-time", f"{work}/late", f"{work}/split-checkpoint")
    run = torque_counts_to_csv(topics.read_folder_topic_stream(spark, f"{work}/on-time"), f"{work}/counts",
                               f"{work}/count-checkpoint")
    stored = run_totals(spark, work)
    last = stored.agg(F.coalesce(F.max("run"), F.lit(0)).alias("run"), F.coalesce(F.max("last_batch"), F.lit(-1)).alias("past"))
    new = batch_figures(spark, f"{work}/late").join(F.broadcast(last), F.col("batch") > F.col("past"))  # one row
    totals = new.groupBy("run").agg(
        F.sum("messages").alias("messages"), F.sum("dropped").alias("dropped"), F.lit(run.totals.emitted).cast("long").alias("emitted"),
        F.timestamp_micros(F.max("watermark")).alias("watermark"), F.max("batch").alias("last_batch"))
    totals.select((F.col("run") + 1).alias("run"), *totals.columns[1:]).coalesce(1).write.mode("append").parquet(f"{work}/runs")
    return run


RUN_TOTALS = "run int, messages long, dropped long, emitted long, watermark timestamp, last_batch long"


def run_totals(spark: SparkSession, work: str) -> DataFrame:
    """What every run of :func:`torque_counts_with_late` read, dropped as late and emitted."""
    return (spark.read.schema(RUN_TOTALS).parquet(f"{work}/runs") if path_exists(spark, f"{work}/runs")
            else spark.createDataFrame([], RUN_TOTALS))


def late_messages(spark: SparkSession, work: str) -> DataFrame:
    """The late messages of all runs, as they were stored, with their ``run``."""
    late = sinks.read_landed(spark, f"{work}/late", schemas.T.StructType([*schemas.ENVELOPE.fields, schemas.T.StructField(
        "batch", schemas.T.LongType())]))
    ends = Window.orderBy("run")  # one row for each run
    runs = run_totals(spark, work).select("run", "last_batch", F.lag("last_batch", 1, -1).over(ends).alias("past"))
    return late.join(F.broadcast(runs), F.col("batch").between(F.col("past") + 1, F.col("last_batch"))).select(
        *schemas.ENVELOPE.names, "run")


def batch_figures(spark: SparkSession, late: str) -> DataFrame:
    """``batch, messages, dropped, watermark`` of :func:`split_late`; the watermark in microseconds since 1970."""
    schema = "messages long, dropped long, watermark long, batch long"
    return (spark.read.schema(schema).parquet(f"{late}/_batches") if path_exists(spark, f"{late}/_batches")
            else spark.createDataFrame([], schema))


def open_windows(spark: SparkSession, checkpoint: str, key: str = "value") -> DataFrame:
    """Running counts of the windows that a stopped count has not closed: ``key, window_start, window_end, count``.

    They are read from the state in its checkpoint, which stays as it is.
    """
    operators = spark.read.format("state-metadata").load(checkpoint)
    number = operators.where(F.col("operatorName") == "stateStoreSave").agg(F.max("operatorId")).first()[0]
    state = spark.read.format("statestore").option("operatorId", number).load(checkpoint)
    return state.select(F.col(f"key.{key}").alias(key), F.col("key.window.start").alias("window_start"),
                        F.col("key.window.end").alias("window_end"), F.col("value.count").alias("count"))


# Consumer groups --------------------------------------------------------------------

def group_table(spark: SparkSession, path: str) -> parts.PartTable:
    """The messages that a group has read, with a part for each topic and partition."""
    return parts.PartTable(spark, path, schemas.ENVELOPE, F.concat_ws("/", "topic", "partition"))


def consume_group(envelopes: DataFrame, starts: DataFrame, group_id: str, output: str, positions_path: str,
                  checkpoint: str, trigger: dict | None = None, wait: bool = False) -> StreamRun:
    """Reads on for a consumer group, and commits how far it got after every batch (every 5 seconds).

    ``starts`` (``topic, partition, offset``) says where to begin, usually
    ``positions.group_starts``; it is committed at once. A partition that appears later
    is read from its first message. Messages land in ``output`` before their position is
    committed, and each only once. So another consumer can take over from the
    positions alone, without this one's checkpoint.
    """
    _check_paths(output, checkpoint)
    spark = envelopes.sparkSession
    table = group_table(spark, output)
    begin = {(r["topic"], r["partition"]): r["offset"] for r in starts.collect()}  # one row for each partition
    known = spark.createDataFrame([(*p, o) for p, o in begin.items()], "topic string, partition int, start long")
    positions.advance(known.withColumnRenamed("start", "offset"), group_id, positions_path)

    def read(batch: DataFrame, batch_id: int) -> None:
        rows = messages.distinct_messages(batch).select(*schemas.ENVELOPE.names).persist()
        try:
            new = rows.join(F.broadcast(known), ["topic", "partition"], "left").where(
                F.col("start").isNull() | (F.col("offset") >= F.col("start"))).select(*schemas.ENVELOPE.names)
            parts.append_new(table, new, schemas.MESSAGE_ID, "offset")
            parts.compact(table, ["offset"], 20)
            reached = positions.log_end_offsets(rows).withColumnRenamed("log_end_offset", "offset")
            positions.advance(reached, group_id, positions_path)
        finally:
            rows.unpersist()

    query = sinks.for_each_batch(envelopes, read, checkpoint, trigger or {"processingTime": "5 seconds"})
    return _finish(query, output, checkpoint, wait)


# Words --------------------------------------------------------------------------

def words_to_topic(text_files: DataFrame, folder: str, checkpoint: str,
                   topic: str = "words", trigger: dict | None = None,
                   wait: bool = True) -> StreamRun:
    """Publishes every non-blank word of arriving text files as a message.

    The record time is the second in the message key (the file's
    modification time), as a producer that stamps its own create time would.
    """
    _check_paths(folder, checkpoint)
    msgs = words.text_to_messages(text_files, with_time=True)
    query = topics.publish_folder_stream(msgs, folder, checkpoint, topic,
                                         time=F.col("time"), trigger=trigger)
    return _finish(query, folder, checkpoint, wait)


def word_counts_to_csv(word_messages: DataFrame, output: str, checkpoint: str,
                       trigger: dict | None = None, wait: bool = True,
                       state_partitions: int | None = None) -> StreamRun:
    """Counts word messages per 30-second window of their time, closed windows to CSV.

    The word topic is written exactly once, so no de-duplication is needed.
    """
    return counts_to_csv(value_count_stream(word_messages, dedupe=False),
                         output, checkpoint, trigger, wait, state_partitions)
