"""Jobs against their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import duckdb
import pytest

from rillet.plans import batch, reports, streams
from tests import brute

SQL_CHECKS = [
    ("word_count", batch.word_count, batch.WORD_COUNT_SQL),
    ("word_count_top20", batch.word_count_top20, batch.WORD_COUNT_TOP20_SQL),
    ("text_lines", batch.text_lines, batch.TEXT_LINES_SQL),
    ("word_count_any_space", batch.word_count_any_space, batch.WORD_COUNT_ANY_SPACE_SQL),
    ("text_to_messages", batch.text_to_messages, batch.TEXT_TO_MESSAGES_SQL),
    ("group_positions", batch.group_positions, batch.GROUP_POSITIONS_SQL),
    ("consumer_lag", batch.consumer_lag, batch.CONSUMER_LAG_SQL),
    ("gateway_messages", batch.gateway_messages, batch.GATEWAY_MESSAGES_SQL),
    ("gateway_messages_by_line", batch.gateway_messages_by_line,
     batch.GATEWAY_MESSAGES_BY_LINE_SQL),
    ("gateway_to_topic", batch.gateway_to_topic, batch.GATEWAY_TO_TOPIC_SQL),
    ("gateway_rejects", streams.gateway_rejects, batch.GATEWAY_REJECTS_SQL),
    ("messages_decode", streams.messages_decode, batch.MESSAGES_DECODE_SQL),
    ("messages_encode", streams.messages_encode, batch.MESSAGES_ENCODE_SQL),
    ("value_window_counts", batch.value_window_counts, batch.VALUE_WINDOW_COUNTS_SQL),
    ("latest_window_counts", batch.latest_window_counts, batch.LATEST_WINDOW_COUNTS_SQL),
    ("messages_resume", streams.messages_resume, batch.MESSAGES_RESUME_SQL),
    ("stream_value_counts", streams.stream_value_counts, streams.STREAM_VALUE_COUNTS_SQL),
    ("stream_value_counts_complete", streams.stream_value_counts_complete,
     streams.STREAM_VALUE_COUNTS_COMPLETE_SQL),
    ("stream_topic_archive", streams.stream_topic_archive, streams.STREAM_TOPIC_ARCHIVE_SQL),
    ("stream_word_count", streams.stream_word_count, streams.STREAM_WORD_COUNT_SQL),
    ("telemetry_parse", batch.telemetry_parse, batch.TELEMETRY_PARSE_SQL),
    ("telemetry_rejects", streams.telemetry_rejects, batch.TELEMETRY_REJECTS_SQL),
    ("torque_window_counts", batch.torque_window_counts, batch.TORQUE_WINDOW_COUNTS_SQL),
    ("device_window_counts", batch.device_window_counts, batch.DEVICE_WINDOW_COUNTS_SQL),
    ("stream_torque_counts", streams.stream_torque_counts, streams.STREAM_TORQUE_COUNTS_SQL),
    ("stream_telemetry_landing", streams.stream_telemetry_landing,
     streams.STREAM_TELEMETRY_LANDING_SQL),
    ("stream_device_state", streams.stream_device_state, streams.STREAM_DEVICE_STATE_SQL),
    ("messages_without_retries", streams.messages_without_retries, streams.MESSAGES_WITHOUT_RETRIES_SQL),
    ("device_running_periods", reports.device_running_periods, reports.DEVICE_RUNNING_PERIODS_SQL),
    ("gateway_history", streams.gateway_history, streams.GATEWAY_HISTORY_SQL),
    ("stream_open_windows", streams.stream_open_windows, streams.STREAM_OPEN_WINDOWS_SQL),
    ("gateway_value_counts", batch.gateway_value_counts, batch.GATEWAY_VALUE_COUNTS_SQL),
]


def _normalize(value):
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, dt.datetime):
        return brute.utc(value)
    if isinstance(value, float) and value == 0:
        return 0.0
    return value


@pytest.mark.parametrize("name,job,sql", SQL_CHECKS, ids=[c[0] for c in SQL_CHECKS])
def test_jobs_match_reference_sql(spark, odd_dir, name, job, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in ("text_files", "consumer_commits", "message_log", "telemetry_log",
                  "drop_files"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{odd_dir}/{table}.parquet'")
    expected = [tuple(_normalize(v) for v in row) for row in con.execute(sql).fetchall()]
    got = [tuple(_normalize(v) for v in row) for row in job(spark, odd_dir).collect()]
    if name == "latest_window_counts":
        assert got == expected
    assert Counter(got) == Counter(expected)
