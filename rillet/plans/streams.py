"""Jobs that write to a sink, over a folder of tables.

Each job replays a table as a stream (or publishes a batch), writes to
folders under the session's scratch root, and returns what the sink holds as
a DataFrame read back through Spark. A replay uses the ``availableNow``
trigger: the table arrives as one delivery and the query stops once it has
processed it, emitting every window the watermark has closed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet import schemas
from rillet.operators import messages, positions
from rillet.plans import batch
from rillet.session import new_scratch_dir, use_utc
from rillet.sources import tables, topics
from rillet.streaming import jobs, sinks

VALUE_COUNTS = schemas.window_counts_schema("value", schemas.T.StringType())
TORQUE_COUNTS = schemas.window_counts_schema("Torque", schemas.T.DoubleType())

DECODED = schemas.T.StructType([
    schemas.T.StructField("topic", schemas.T.StringType()),
    schemas.T.StructField("partition", schemas.T.IntegerType()),
    schemas.T.StructField("offset", schemas.T.LongType()),
    schemas.T.StructField("value", schemas.T.StringType()),
    schemas.T.StructField("error", schemas.T.StringType()),
])


def _topic_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return tables.stream_table(spark, tables_dir, name, schemas.ENVELOPE)


# Routing bad rows aside -----------------------------------------------------------

def _routed(spark: SparkSession, df: DataFrame, name: str, flag: str,
            flagged_only: bool = False) -> DataFrame:
    folder = new_scratch_dir(spark, name)
    order = [c for c in df.columns if c != flag] + [flag]
    sinks.route_aside(df.select(*order), folder, flag)
    back = sinks.read_routed(spark, folder, df.select(*order).schema, flagged_only)
    return back.select(*df.columns)


def messages_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message topic decoded and landed; payloads that are not UTF-8 go to
    a folder of their own (``error=invalid_utf8``)."""
    return _routed(spark, batch.messages_decode(spark, tables_dir), "decoded", "error")


def telemetry_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unreadable telemetry written to a quarantine, one folder per reason."""
    return _routed(spark, batch.telemetry_rejects(spark, tables_dir), "quarantine", "reason")


def gateway_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected gateway records written aside, one folder per reason."""
    return _routed(spark, batch.gateway_rejects(spark, tables_dir), "rejects", "reason")


# Publishing and commits ---------------------------------------------------------

def _published(spark: SparkSession, msgs: DataFrame, topic: str) -> DataFrame:
    folder = new_scratch_dir(spark, f"topic-{topic}")
    topics.publish_folder(msgs, folder, topic)
    return topics.read_folder_topic(spark, folder).select("key", "value")


def messages_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message topic republished to another topic, keyed by UTC second."""
    return _published(spark, batch.messages_encode(spark, tables_dir), "feed01-keyed")


def text_to_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-blank word of the text files published as one message."""
    return _published(spark, batch.text_to_messages(spark, tables_dir), "words")


def gateway_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gateway messages published to a topic, keyed by the record's UTC second."""
    return _published(spark, batch.gateway_to_topic(spark, tables_dir), "gateway")


def messages_without_retries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message topic republished without the copies of producer retries."""
    folder = new_scratch_dir(spark, "topic-without-retries")
    log = messages.without_retries(tables.read_topic_log(spark, tables_dir, batch.MESSAGE_LOG))
    topics.publish_folder(log, folder, F.col("topic"), F.col("timestamp"))
    return topics.read_folder_topic(spark, folder).select("topic", "key", "value", "timestamp")


def group_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions upserted from the commit log into a positions table."""
    table = new_scratch_dir(spark, "positions")
    commits = tables.read_consumer_commits(spark, tables_dir)
    positions.commit_positions(positions.latest_commits(commits), table)
    return positions.read_positions(spark, table)


def messages_resume(spark: SparkSession, tables_dir: str,
                    group_id: str = batch.RESUME_GROUP) -> DataFrame:
    """Resumes a group: reads from its positions, lands the rows, commits."""
    work = new_scratch_dir(spark, "resume")
    return continue_group(tables.read_consumer_commits(spark, tables_dir),
                          batch.both_topics(spark, tables_dir), group_id,
                          f"{work}/messages", f"{work}/positions")


def continue_group(commits: DataFrame, log: DataFrame, group_id: str, output: str,
                   positions_path: str) -> DataFrame:
    """Reads on for a group, lands what it read in ``output`` and commits.

    Positions committed to ``positions_path`` by earlier calls count together
    with the commit log, so a call without new messages reads nothing.
    """
    spark = log.sparkSession
    known = positions.with_positions(spark, commits, positions_path)
    read = positions.resume_group(known, log, group_id)
    read.write.parquet(output)
    positions.commit_positions(positions.positions_after(known, log, group_id), positions_path)
    return spark.read.schema(read.schema).parquet(output)


# Windowed counts --------------------------------------------------------------

def stream_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed 30-second windows of payload counts, appended to CSV."""
    use_utc(spark)
    work = new_scratch_dir(spark, "value-counts")
    run = jobs.value_counts_to_csv(_topic_stream(spark, tables_dir, batch.MESSAGE_LOG),
                                   f"{work}/out", f"{work}/checkpoint")
    return sinks.read_csv_output(spark, run.output, VALUE_COUNTS)


def stream_torque_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed 30-second windows of readings per exact Torque, appended to CSV."""
    use_utc(spark)
    work = new_scratch_dir(spark, "torque-counts")
    run = jobs.torque_counts_to_csv(_topic_stream(spark, tables_dir, batch.TELEMETRY_LOG),
                                    f"{work}/out", f"{work}/checkpoint")
    return sinks.read_csv_output(spark, run.output, TORQUE_COUNTS)


def stream_value_counts_complete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last full emission of the complete-mode payload counts."""
    use_utc(spark)
    work = new_scratch_dir(spark, "value-counts-complete")
    run = jobs.value_counts_complete(_topic_stream(spark, tables_dir, batch.MESSAGE_LOG),
                                     f"{work}/out", f"{work}/checkpoint")
    last = sinks.last_emission(spark, run.output)
    if last is None:
        return spark.createDataFrame([], VALUE_COUNTS)
    return last.orderBy(F.desc("window_end"), F.asc_nulls_first("value"))


# Landing ------------------------------------------------------------------------

def stream_topic_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message topic landed as decoded rows, each message once."""
    work = new_scratch_dir(spark, "topic-archive")
    run = jobs.archive_topic(_topic_stream(spark, tables_dir, batch.MESSAGE_LOG),
                             f"{work}/out", f"{work}/checkpoint")
    return sinks.read_landed(spark, run.output, DECODED)


def readings_schema() -> schemas.T.StructType:
    return schemas.T.StructType(
        [schemas.T.StructField("partition", schemas.T.IntegerType()),
         schemas.T.StructField("offset", schemas.T.LongType()),
         schemas.T.StructField("timestamp", schemas.T.TimestampType())]
        + list(schemas.READING.fields))


QUARANTINE = schemas.T.StructType([
    schemas.T.StructField("partition", schemas.T.IntegerType()),
    schemas.T.StructField("offset", schemas.T.LongType()),
    schemas.T.StructField("timestamp", schemas.T.TimestampType()),
    schemas.T.StructField("reason", schemas.T.StringType()),
    schemas.T.StructField("payload", schemas.T.StringType()),
])


def stream_telemetry_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The telemetry topic parsed into a readings table (rejects quarantined)."""
    work = new_scratch_dir(spark, "telemetry-landing")
    run = jobs.land_telemetry(_topic_stream(spark, tables_dir, batch.TELEMETRY_LOG),
                              f"{work}/readings", f"{work}/quarantine",
                              f"{work}/checkpoint")
    return sinks.read_landed(spark, run.output, readings_schema())


# State --------------------------------------------------------------------------

def stream_device_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every device's last known measures, kept up to date from the telemetry topic."""
    work = new_scratch_dir(spark, "device-state")
    run = jobs.device_state(_topic_stream(spark, tables_dir, batch.TELEMETRY_LOG),
                            f"{work}/out", f"{work}/checkpoint")
    return jobs.device_table(spark, run.output).read()


def gateway_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records of every dropped file, a file dropped again in place of its earlier version."""
    work = new_scratch_dir(spark, "gateway-history")
    files = tables.stream_table(spark, tables_dir, "drop_files", schemas.DROP_FILES)
    run = jobs.gateway_history(files, f"{work}/out", f"{work}/checkpoint")
    return jobs.current_records(spark, run.output)


def stream_open_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload counts of the windows that the stopped stream has not closed yet, from its state."""
    use_utc(spark)
    work = new_scratch_dir(spark, "open-windows")
    run = jobs.value_counts_to_csv(_topic_stream(spark, tables_dir, batch.MESSAGE_LOG),
                                   f"{work}/out", f"{work}/checkpoint")
    return jobs.open_windows(spark, run.checkpoint)


# Words --------------------------------------------------------------------------

def stream_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words published from the text files, counted per closed 30-second window."""
    use_utc(spark)
    work = new_scratch_dir(spark, "word-stream")
    texts = tables.stream_table(spark, tables_dir, "text_files", schemas.TEXT_FILES)
    jobs.words_to_topic(texts, f"{work}/topic", f"{work}/publish-checkpoint")
    word_messages = topics.read_folder_topic_stream(spark, f"{work}/topic")
    run = jobs.word_counts_to_csv(word_messages, f"{work}/out",
                                  f"{work}/count-checkpoint")
    return sinks.read_csv_output(spark, run.output, VALUE_COUNTS)


# Reference SQL (DuckDB) of the replays: the table arrives as one delivery, so
# the emitted windows are those closed by the final watermark, the greatest
# record time cut to milliseconds minus one minute.
STREAM_VALUE_COUNTS_SQL = r"""
SELECT * FROM (""" + batch.VALUE_WINDOW_COUNTS_SQL + r""")
WHERE window_end <= (SELECT date_trunc('millisecond', max("timestamp" AT TIME ZONE 'UTC'))
                            - INTERVAL 1 MINUTE FROM message_log)
"""

STREAM_VALUE_COUNTS_COMPLETE_SQL = batch.VALUE_WINDOW_COUNTS_SQL

STREAM_TOPIC_ARCHIVE_SQL = batch.MESSAGES_DECODE_SQL

# Words published with the file's modification second as their time; the
# windows closed by the final watermark of the word stream are emitted.
STREAM_WORD_COUNT_SQL = r"""
WITH words AS (
  SELECT date_trunc('second', modified AT TIME ZONE 'UTC') AS ts,
         unnest(list_filter(
           regexp_split_to_array(
             CASE WHEN starts_with(content, chr(65279)) THEN substr(content, 2)
                  ELSE content END,
             '[\t-\r\x{85}\p{Z}]+'),
           lambda t: t <> '')) AS word
  FROM text_files
)
SELECT word AS value,
       time_bucket(INTERVAL 30 SECOND, ts, TIMESTAMP '1970-01-01') AS window_start,
       time_bucket(INTERVAL 30 SECOND, ts, TIMESTAMP '1970-01-01') + INTERVAL 30 SECOND
         AS window_end,
       count(*) AS "count"
FROM words
GROUP BY word, window_start, window_end
HAVING window_end <= (SELECT date_trunc('millisecond', max(ts)) - INTERVAL 1 MINUTE FROM words)
"""

STREAM_TORQUE_COUNTS_SQL = r"""
SELECT * FROM (""" + batch.TORQUE_WINDOW_COUNTS_SQL + r""")
WHERE window_end <= (SELECT date_trunc('millisecond', max("timestamp" AT TIME ZONE 'UTC'))
                            - INTERVAL 1 MINUTE FROM telemetry_log)
"""

# The readings table: every message that is not quarantined, once.
STREAM_TELEMETRY_LANDING_SQL = ("SELECT " + batch._READING_COLUMNS + " FROM ("
                                + batch.READINGS_SQL + ") WHERE reason IS NULL")

MESSAGES_WITHOUT_RETRIES_SQL = 'SELECT DISTINCT topic, key, value, "timestamp" FROM message_log'

STREAM_OPEN_WINDOWS_SQL = r"""
SELECT * FROM (""" + batch.VALUE_WINDOW_COUNTS_SQL + r""")
WHERE window_end > (SELECT date_trunc('millisecond', max("timestamp" AT TIME ZONE 'UTC'))
                           - INTERVAL 1 MINUTE FROM message_log)
"""

# The accepted records of each path's newest version.
GATEWAY_HISTORY_SQL = r"""
SELECT source_file, record_no, arrived, "timestamp", value FROM (""" + batch.GATEWAY_MESSAGES_SQL + r""") m
WHERE arrived = (SELECT max(d.arrived) FROM drop_files d WHERE d.path = m.source_file)
"""

# The newest reading that has the measure, per device.
STREAM_DEVICE_STATE_SQL = " UNION ALL ".join(
    f"""SELECT DeviceId, '{m}' AS measure, {m} AS value, "timestamp"
        FROM ({STREAM_TELEMETRY_LANDING_SQL}) WHERE DeviceId IS NOT NULL AND {m} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY DeviceId
                                   ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1"""
    for m in schemas.MEASURES)
