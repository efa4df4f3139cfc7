"""Batch jobs over a folder of tables.

Each job takes a session and the folder holding the tables as
``<name>.parquet`` and returns its result as a DataFrame; nothing is
collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators import gateway, messages, positions, telemetry, windows, words
from rillet.session import use_utc
from rillet.sources import tables


def _text_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_text_files(spark, tables_dir)


def _drop_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_drop_files(spark, tables_dir)


MESSAGE_LOG = "message_log"
TELEMETRY_LOG = "telemetry_log"
RESUME_GROUP = "ops-board"


# Text --------------------------------------------------------------------

def text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every text file with its path and line number."""
    return words.text_lines(_text_files(spark, tables_dir))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word frequencies of the text files split on single spaces, highest first."""
    files = _text_files(spark, tables_dir)
    return words.word_count(words.file_lines(files))


def word_count_top20(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most frequent single-space words of the text files."""
    files = _text_files(spark, tables_dir)
    tokens = words.space_tokens(words.file_lines(files))
    return words.top_words(words.count_words(tokens), 20)


def word_count_any_space(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word frequencies of the text files split on any white space."""
    return words.word_count_any_space(_text_files(spark, tables_dir))


def text_to_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One message per non-blank word, keyed by the file's modification second."""
    use_utc(spark)
    return words.text_to_messages(_text_files(spark, tables_dir))


# Messages ----------------------------------------------------------------

def messages_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message topic decoded to text, one row per message."""
    env = tables.read_topic_log(spark, tables_dir, MESSAGE_LOG)
    return messages.decode_messages(messages.distinct_messages(env, ["value"]))


def messages_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message topic re-keyed by the UTC second of each record time."""
    use_utc(spark)
    return messages.republish(tables.read_topic_log(spark, tables_dir, MESSAGE_LOG))


def value_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identical payloads per 30-second window of record time."""
    return _value_window_counts(tables.read_topic_log(spark, tables_dir, MESSAGE_LOG))


def _value_window_counts(env: DataFrame) -> DataFrame:
    decoded = messages.decoded_with_time(
        messages.distinct_messages(env, ["timestamp", "value"]))
    return windows.window_counts(decoded, "value")


def latest_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty newest windowed payload counts, newest window first.

    Every window has a row at least, so only messages of the twenty newest
    windows are read in full; their start is found from the record times alone.
    """
    env = tables.read_topic_log(spark, tables_dir, MESSAGE_LOG)
    start = windows.newest_windows_start(env, 20)
    if start is not None:
        env = env.where(F.col("timestamp") >= F.timestamp_micros(F.lit(start)))
    return windows.newest_first(_value_window_counts(env), "value", 20)


def group_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current committed position of every group on every partition."""
    commits = tables.read_consumer_commits(spark, tables_dir)
    return positions.latest_commits(commits)


def both_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message and telemetry topics as one envelope DataFrame."""
    return (tables.read_topic_log(spark, tables_dir, MESSAGE_LOG)
            .unionByName(tables.read_topic_log(spark, tables_dir, TELEMETRY_LOG)))


def messages_resume(spark: SparkSession, tables_dir: str,
                    group_id: str = RESUME_GROUP) -> DataFrame:
    """Every message at or after the group's committed position."""
    commits = tables.read_consumer_commits(spark, tables_dir)
    return positions.resume_group(commits, both_topics(spark, tables_dir), group_id)


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Committed position, log end and lag of every group on every partition."""
    commits = tables.read_consumer_commits(spark, tables_dir)
    return positions.consumer_lag(commits, both_topics(spark, tables_dir))


# Telemetry ---------------------------------------------------------------

def telemetry_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Telemetry readings with their record time and a malformed flag."""
    return telemetry.parse_readings(tables.read_topic_log(spark, tables_dir, TELEMETRY_LOG))


def telemetry_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Telemetry messages that cannot be read, with the reason."""
    return telemetry.reading_rejects(tables.read_topic_log(spark, tables_dir, TELEMETRY_LOG))


def torque_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per exact Torque value and 30-second window."""
    env = tables.read_topic_log(spark, tables_dir, TELEMETRY_LOG)
    return windows.window_counts(telemetry.reading_field(env, "Torque"), "Torque")


def device_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per DeviceId and 30-second window."""
    env = tables.read_topic_log(spark, tables_dir, TELEMETRY_LOG)
    return windows.window_counts(telemetry.reading_field(env, "DeviceId"), "DeviceId")


# Gateway -----------------------------------------------------------------

def gateway_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON messages of the records of dropped CSV files."""
    use_utc(spark)
    return gateway.gateway_messages(_drop_files(spark, tables_dir))


def gateway_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of dropped CSV files that cannot become messages."""
    use_utc(spark)
    return gateway.gateway_rejects(_drop_files(spark, tables_dir))


def gateway_messages_by_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gateway with records separated by line breaks only."""
    use_utc(spark)
    return gateway.gateway_messages(_drop_files(spark, tables_dir),
                                    gateway.LINE)


def gateway_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gateway messages per value and 30-second window of the record time."""
    return windows.window_counts(gateway_messages(spark, tables_dir), "value")


def gateway_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gateway messages keyed by the UTC second of their record time."""
    return gateway.outbound(gateway_messages(spark, tables_dir))


# Reference SQL (DuckDB) for the queries whose result SQL can state exactly.
# The tables are registered as views under their names.

WORD_COUNT_SQL = r"""
WITH files AS (
  SELECT CASE WHEN starts_with(content, chr(65279)) THEN substr(content, 2)
              ELSE content END AS body
  FROM text_files
), lines AS (
  SELECT unnest(string_split_regex(regexp_replace(body, '(\r\n|\r|\n)$', ''),
                                   '\r\n|\r|\n')) AS line
  FROM files WHERE body <> ''
)
SELECT word, count(*) AS "count"
FROM (SELECT unnest(string_split(line, ' ')) AS word FROM lines)
GROUP BY word
ORDER BY "count" DESC, word
"""

WORD_COUNT_TOP20_SQL = r"""
SELECT word, "count" FROM (""" + WORD_COUNT_SQL + r""")
ORDER BY "count" DESC, word
LIMIT 20
"""

TEXT_LINES_SQL = r"""
WITH files AS (
  SELECT path,
         CASE WHEN starts_with(content, chr(65279)) THEN substr(content, 2)
              ELSE content END AS body
  FROM text_files
), split AS (
  SELECT path, string_split_regex(regexp_replace(body, '(\r\n|\r|\n)$', ''),
                                  '\r\n|\r|\n') AS lines
  FROM files WHERE body <> ''
)
SELECT path, CAST(generate_subscripts(lines, 1) AS BIGINT) AS line_no,
       unnest(lines) AS value
FROM split
"""

WORD_COUNT_ANY_SPACE_SQL = r"""
WITH tokens AS (
  SELECT unnest(list_filter(
           regexp_split_to_array(
             CASE WHEN starts_with(content, chr(65279)) THEN substr(content, 2)
                  ELSE content END,
             '[\t-\r\x{85}\p{Z}]+'),
           lambda t: t <> '')) AS word
  FROM text_files
)
SELECT word, count(*) AS "count" FROM tokens GROUP BY word
"""

TEXT_TO_MESSAGES_SQL = r"""
WITH tokens AS (
  SELECT modified,
         unnest(list_filter(
           regexp_split_to_array(
             CASE WHEN starts_with(content, chr(65279)) THEN substr(content, 2)
                  ELSE content END,
             '[\t-\r\x{85}\p{Z}]+'),
           lambda t: t <> '')) AS word
  FROM text_files
)
SELECT encode(strftime(modified AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || 'Z') AS key,
       encode(word) AS value
FROM tokens
"""

GROUP_POSITIONS_SQL = r"""
SELECT group_id, topic, "partition",
       arg_max("offset", commit_time) AS "offset",
       max(commit_time) AS commit_time
FROM consumer_commits
GROUP BY group_id, topic, "partition"
"""

CONSUMER_LAG_SQL = r"""
WITH current AS (
  SELECT group_id, topic, "partition",
         arg_max("offset", commit_time) AS committed_offset,
         max(commit_time) AS commit_time
  FROM consumer_commits
  GROUP BY group_id, topic, "partition"
), logs AS (
  SELECT topic, "partition", "offset" FROM message_log
  UNION ALL
  SELECT topic, "partition", "offset" FROM telemetry_log
), ends AS (
  SELECT topic, "partition", max("offset") + 1 AS log_end_offset
  FROM logs GROUP BY topic, "partition"
)
SELECT c.group_id, c.topic, c."partition", c.committed_offset, c.commit_time,
       e.log_end_offset, e.log_end_offset - c.committed_offset AS lag
FROM current c
LEFT JOIN ends e ON c.topic = e.topic AND c."partition" = e."partition"
"""

# The records of the dropped .csv files with their parsed time: the first
# field must be an ISO date, optionally with THH:mm:ss, 1 to 6 fraction digits
# and Z or an offset of at most 18:00; the time is converted to UTC.
GATEWAY_RECORDS_SQL = r"""
WITH files AS (
  SELECT path, arrived,
         CASE WHEN starts_with(content, chr(65279)) THEN substr(content, 2)
              ELSE content END AS body
  FROM drop_files WHERE ends_with(path, '.csv')
), cut AS (
  SELECT path, arrived,
         list_filter(regexp_split_to_array(body, '[\t-\r\x{85}\p{Z}]+'), lambda r: r <> '') AS rs
  FROM files
), numbered AS (
  SELECT path AS source_file, arrived,
         CAST(generate_subscripts(rs, 1) AS INTEGER) AS record_no, unnest(rs) AS record
  FROM cut
), fields AS (
  SELECT *, contains(record, ',') AS has_comma,
         split_part(record, ',', 1) AS time_text,
         split_part(record, ',', 2) AS value,
         regexp_extract(split_part(record, ',', 1),
           '^(\d{4})-(\d{2})-(\d{2})(?:T([01]\d|2[0-3]):([0-5]\d):([0-5]\d)(?:\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?)?$',
           ['y', 'mo', 'd', 'h', 'mi', 's', 'f', 'z']) AS g,
         regexp_full_match(split_part(record, ',', 1),
           '^(\d{4})-(\d{2})-(\d{2})(?:T([01]\d|2[0-3]):([0-5]\d):([0-5]\d)(?:\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?)?$') AS matches
  FROM numbered
), timed AS (
  SELECT *,
         CASE WHEN g.z IN ('', 'Z') THEN 0
              ELSE TRY_CAST(substr(g.z, 2, 2) AS INTEGER) * 60 + TRY_CAST(substr(g.z, 5, 2) AS INTEGER)
         END AS offset_minutes,
         CASE WHEN g.z <> '' AND g.z <> 'Z' AND substr(g.z, 1, 1) = '-' THEN -1 ELSE 1 END AS sign,
         try_strptime(g.y || '-' || g.mo || '-' || g.d, '%Y-%m-%d') AS day
  FROM fields
), checked AS (
  SELECT *,
         matches AND day IS NOT NULL
           AND (g.z IN ('', 'Z') OR (TRY_CAST(substr(g.z, 5, 2) AS INTEGER) <= 59 AND offset_minutes <= 1080))
           AS valid_time
  FROM timed
)
SELECT source_file, arrived, record_no, record, value, has_comma, valid_time,
       CASE WHEN valid_time THEN
         CAST(day AS TIMESTAMP)
         + to_hours(TRY_CAST(coalesce(nullif(g.h, ''), '0') AS BIGINT))
         + to_minutes(CAST(coalesce(nullif(g.mi, ''), '0') AS BIGINT))
         + to_seconds(CAST(coalesce(nullif(g.s, ''), '0') AS BIGINT))
         + to_microseconds(TRY_CAST(rpad(g.f, 6, '0') AS BIGINT) * CASE WHEN g.f = '' THEN 0 ELSE 1 END)
         - to_minutes(sign * offset_minutes)
       END AS ts
FROM checked
"""

GATEWAY_REJECTS_SQL = r"""
SELECT source_file, arrived, record_no, record,
       CASE WHEN NOT has_comma THEN 'missing_value' ELSE 'bad_timestamp' END AS reason
FROM (""" + GATEWAY_RECORDS_SQL + r""")
WHERE NOT has_comma OR NOT valid_time
"""

GATEWAY_VALUE_COUNTS_SQL = r"""
SELECT value,
       time_bucket(INTERVAL 30 SECOND, ts, TIMESTAMP '1970-01-01') AS window_start,
       time_bucket(INTERVAL 30 SECOND, ts, TIMESTAMP '1970-01-01') + INTERVAL 30 SECOND
         AS window_end,
       count(*) AS "count"
FROM (""" + GATEWAY_RECORDS_SQL + r""")
WHERE has_comma AND valid_time
GROUP BY value, window_start, window_end
"""

# The same records when only line breaks separate them: lines lose
# surrounding white space, blank lines are skipped and the time may use a
# space instead of T.
GATEWAY_LINE_RECORDS_SQL = GATEWAY_RECORDS_SQL.replace(
    r"""list_filter(regexp_split_to_array(body, '[\t-\r\x{85}\p{Z}]+'), lambda r: r <> '') AS rs""",
    r"""list_filter(
           list_transform(
             CASE WHEN body = '' THEN []
                  ELSE string_split_regex(regexp_replace(body, '(\r\n|\r|\n)$', ''),
                                          '\r\n|\r|\n') END,
             lambda l: regexp_replace(l, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')),
           lambda r: r <> '') AS rs""").replace("(?:T([01]", "(?:[T ]([01]")


def _gateway_messages_sql(records_sql: str) -> str:
    return r"""
SELECT source_file, arrived, record_no, ts AS "timestamp", value,
       '{"timestamp":' || to_json(strftime(ts, '%Y-%m-%dT%H:%M:%S')
              || CASE WHEN microsecond(ts) % 1000000 = 0 THEN ''
                      ELSE '.' || rtrim(lpad(CAST(microsecond(ts) % 1000000 AS VARCHAR), 6, '0'),
                                        '0') END)
       || ',"value":' || to_json(value) || '}' AS payload
FROM (""" + records_sql + r""")
WHERE has_comma AND valid_time
"""


GATEWAY_MESSAGES_SQL = _gateway_messages_sql(GATEWAY_RECORDS_SQL)
GATEWAY_MESSAGES_BY_LINE_SQL = _gateway_messages_sql(GATEWAY_LINE_RECORDS_SQL)

GATEWAY_TO_TOPIC_SQL = r"""
SELECT encode(strftime("timestamp", '%Y-%m-%d %H:%M:%S') || 'Z') AS key,
       encode(payload) AS value
FROM (""" + GATEWAY_MESSAGES_SQL + r""")
"""


# UTF-8 decoding in SQL, with each maximal ill-formed subsequence shown as one
# U+FFFD: the payload's hex is cut into well-formed sequences, truncated
# prefixes of well-formed sequences and single bytes, and every piece that is
# not well formed becomes EFBFBD (the UTF-8 of U+FFFD).
_CONT = "[89AB][0-9A-F]"
_HEX = "[0-9A-F]"
_UTF8_SEQUENCE = "|".join([
    f"F0[9AB]{_HEX}{_CONT}{_CONT}", f"F[1-3]{_CONT}{_CONT}{_CONT}", f"F48{_HEX}{_CONT}{_CONT}",
    f"E0[AB]{_HEX}{_CONT}", f"E[1-9A-CEF]{_CONT}{_CONT}", f"ED[89]{_HEX}{_CONT}",
    f"(?:C[2-9A-F]|D{_HEX}){_CONT}", f"[0-7]{_HEX}"])
_UTF8_PIECE = "(?:" + "|".join([
    _UTF8_SEQUENCE,
    f"F0[9AB]{_HEX}{_CONT}", f"F[1-3]{_CONT}{_CONT}", f"F48{_HEX}{_CONT}",
    f"F0[9AB]{_HEX}", f"F[1-3]{_CONT}", f"F48{_HEX}",
    f"E0[AB]{_HEX}", f"E[1-9A-CEF]{_CONT}", f"ED[89]{_HEX}",
    f"C[2-9A-F]|D{_HEX}|E{_HEX}|F[0-4]", f"{_HEX}{_HEX}"]) + ")"


def _utf8_text_sql(column: str) -> str:
    return (f"decode(unhex(array_to_string(list_transform("
            f"regexp_extract_all(hex({column}), '{_UTF8_PIECE}'), "
            f"lambda p: CASE WHEN regexp_full_match(p, '(?:{_UTF8_SEQUENCE})') THEN p "
            f"ELSE 'EFBFBD' END), '')))")


# Distinct messages of the message topic with their decoded text.
DECODED_MESSAGES_SQL = r"""
SELECT topic, "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS ts, value AS payload,
       """ + _utf8_text_sql("value") + r""" AS text
FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM message_log)
"""

MESSAGES_DECODE_SQL = r"""
SELECT topic, "partition", "offset", text AS value,
       CASE WHEN payload IS NOT NULL AND encode(text) <> payload THEN 'invalid_utf8' END AS error
FROM (""" + DECODED_MESSAGES_SQL + r""")
"""

MESSAGES_ENCODE_SQL = r"""
SELECT encode(strftime(ts, '%Y-%m-%d %H:%M:%S') || 'Z') AS key, encode(text) AS value
FROM (""" + DECODED_MESSAGES_SQL + r""")
"""

VALUE_WINDOW_COUNTS_SQL = r"""
SELECT text AS value,
       time_bucket(INTERVAL 30 SECOND, ts, TIMESTAMP '1970-01-01') AS window_start,
       time_bucket(INTERVAL 30 SECOND, ts, TIMESTAMP '1970-01-01') + INTERVAL 30 SECOND
         AS window_end,
       count(*) AS "count"
FROM (""" + DECODED_MESSAGES_SQL + r""")
GROUP BY text, window_start, window_end
"""

LATEST_WINDOW_COUNTS_SQL = r"""
SELECT * FROM (""" + VALUE_WINDOW_COUNTS_SQL + r""")
ORDER BY window_end DESC, value ASC NULLS FIRST
LIMIT 20
"""

MESSAGES_RESUME_SQL = r"""
WITH positions AS (
  SELECT topic, "partition", arg_max("offset", commit_time) AS position
  FROM consumer_commits WHERE group_id = 'ops-board'
  GROUP BY topic, "partition"
), logs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM (
    SELECT topic, "partition", "offset", "timestamp", value FROM message_log
    UNION ALL
    SELECT topic, "partition", "offset", "timestamp", value FROM telemetry_log)
)
SELECT l.topic, l."partition", l."offset", l."timestamp",
       """ + _utf8_text_sql("l.value") + r""" AS value
FROM logs l JOIN positions p ON l.topic = p.topic AND l."partition" = p."partition"
WHERE l."offset" >= p.position
"""


# Telemetry readings in SQL. A payload is read when its decoded text is one
# valid JSON object; DeviceId and LocalStamp must be JSON strings (LocalStamp
# a valid date, alone or followed by T and a time), the measures JSON numbers.
_MEASURES = ["Torque", "Power", "Pressure", "Temperature", "Velocity"]
_JSON_NUMBER_KINDS = "('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')"
_LOCAL_STAMP = r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?)?$"


def _member(name: str) -> str:
    return f"""'$."{name}"'"""


READINGS_SQL = r"""
WITH decoded AS (
  SELECT "partition", "offset", "timestamp", value AS payload_bytes,
         """ + _utf8_text_sql("value") + r""" AS text
  FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM telemetry_log)
), objects AS (
  SELECT *, coalesce(text <> '', false) AS has_text,
         coalesce(json_type(CASE WHEN json_valid(text) THEN text END) = 'OBJECT', false)
           AS is_object
  FROM decoded
), kinds AS (
  SELECT *, CASE WHEN is_object THEN text END AS j,
         json_type(CASE WHEN is_object THEN text END, """ + _member("DeviceId") + r""") AS k_device,
         json_type(CASE WHEN is_object THEN text END, """ + _member("LocalStamp") + r""") AS k_stamp,
         """ + ",\n         ".join(
    f"json_type(CASE WHEN is_object THEN text END, {_member(m)}) AS k_{m}" for m in _MEASURES) + r"""
  FROM objects
), typed AS (
  SELECT *,
         CASE WHEN k_device = 'VARCHAR'
              THEN json_extract_string(j, """ + _member("DeviceId") + r""") END AS device,
         CASE WHEN k_stamp = 'VARCHAR'
              THEN json_extract_string(j, """ + _member("LocalStamp") + r""") END AS stamp_text,
         """ + ",\n         ".join(
    f"CASE WHEN k_{m} IN {_JSON_NUMBER_KINDS} THEN CAST(json_extract(j, {_member(m)}) AS DOUBLE) "
    f"END AS v_{m}" for m in _MEASURES) + r"""
  FROM kinds
), dated AS (
  SELECT *, CASE WHEN regexp_full_match(stamp_text, '""" + _LOCAL_STAMP + r"""')
                 THEN CAST(try_strptime(substr(stamp_text, 1, 10), '%Y-%m-%d') AS DATE)
            END AS stamp
  FROM typed
), flagged AS (
  SELECT *,
         is_object AND (
           coalesce(k_device NOT IN ('NULL', 'VARCHAR'), false)
           OR coalesce(k_stamp NOT IN ('NULL', 'VARCHAR'), false)
           OR (stamp_text IS NOT NULL AND stamp IS NULL)
           """ + "\n           ".join(
    f"OR coalesce(k_{m} NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false)"
    for m in _MEASURES) + r"""
         ) AS bad_field
  FROM dated
)
SELECT "partition", "offset", "timestamp", device AS "DeviceId", stamp AS "LocalStamp",
       """ + ", ".join(f'v_{m} AS "{m}"' for m in _MEASURES) + r""",
       (has_text AND NOT is_object) OR bad_field AS malformed,
       CASE WHEN payload_bytes IS NULL THEN 'null_payload'
            WHEN octet_length(payload_bytes) = 0 THEN 'empty_payload'
            WHEN encode(text) <> payload_bytes THEN 'invalid_utf8'
            WHEN has_text AND NOT is_object THEN 'not_json_object'
            WHEN bad_field THEN 'bad_field' END AS reason,
       text AS payload
FROM flagged
"""

_READING_COLUMNS = ('"partition", "offset", "timestamp", "DeviceId", "LocalStamp", '
                    + ", ".join(f'"{m}"' for m in _MEASURES))

TELEMETRY_PARSE_SQL = ("SELECT " + _READING_COLUMNS + ", malformed FROM (" + READINGS_SQL + ")")

TELEMETRY_REJECTS_SQL = ('SELECT "partition", "offset", "timestamp", reason, payload FROM ('
                         + READINGS_SQL + ") WHERE reason IS NOT NULL")


def _reading_window_counts_sql(key: str) -> str:
    return (f'SELECT "{key}", '
            "time_bucket(INTERVAL 30 SECOND, \"timestamp\" AT TIME ZONE 'UTC', "
            "TIMESTAMP '1970-01-01') AS window_start, "
            "time_bucket(INTERVAL 30 SECOND, \"timestamp\" AT TIME ZONE 'UTC', "
            "TIMESTAMP '1970-01-01') + INTERVAL 30 SECOND AS window_end, "
            'count(*) AS "count" FROM (' + READINGS_SQL + f') GROUP BY "{key}", '
            "window_start, window_end")


TORQUE_WINDOW_COUNTS_SQL = _reading_window_counts_sql("Torque")
DEVICE_WINDOW_COUNTS_SQL = _reading_window_counts_sql("DeviceId")
