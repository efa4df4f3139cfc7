"""The CSV gateway: records, UTC times, JSON payloads and rejects."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from rillet import schemas
from rillet.operators import gateway
from rillet.plans import batch, streams
from tests import brute

ARRIVED = dt.datetime(2024, 1, 1, 12, 0, 0)

# Made-up records and what the gateway makes of them.
RECORD_CASES = [
    ("2024-01-01T10:20:30,5", {"timestamp": "2024-01-01T10:20:30", "value": "5"}),
    ("2024-01-01T10:20:30.120,05.0,x", {"timestamp": "2024-01-01T10:20:30.12",
                                        "value": "05.0"}),
    ("2024-01-01T10:20:30+02:00,5", {"timestamp": "2024-01-01T08:20:30", "value": "5"}),
    ("2024-01-01T23:30:00.5-05:00,5", {"timestamp": "2024-01-02T04:30:00.5",
                                       "value": "5"}),
    ("2024-01-01,", {"timestamp": "2024-01-01T00:00:00", "value": ""}),
    ('2024-01-01T00:00:00Z,"q\\é', {"timestamp": "2024-01-01T00:00:00",
                                    "value": '"q\\é'}),
    ("timestamp,value", "bad_timestamp"),
    ("10:20:30,5", "bad_timestamp"),
    ("2026-02-30,5", "bad_timestamp"),
    ("2024-01-01T24:00:00,5", "bad_timestamp"),
    ("2024-01-01T10:20:60,5", "bad_timestamp"),
    ("2024-01-01T10:20:30", "missing_value"),
    ("2024-01-01T10:20:30+05:75,5", "bad_timestamp"),
    ("2024-01-01T10:20:30+18:30,5", "bad_timestamp"),
    ("2024-01-01T10:20:30-18:00,5", {"timestamp": "2024-01-02T04:20:30", "value": "5"}),
]


def _files(spark, contents, path="/mnt/inbox/st1/a.csv"):
    return spark.createDataFrame([(path, ARRIVED, c) for c in contents], schemas.DROP_FILES)


@pytest.mark.parametrize("record,expected", RECORD_CASES, ids=[c[0] for c in RECORD_CASES])
def test_record_cases(spark, record, expected):
    files = _files(spark, [record])
    msgs = gateway.gateway_messages(files).collect()
    rejects = gateway.gateway_rejects(files).collect()
    if isinstance(expected, dict):
        assert len(msgs) == 1 and not rejects
        assert json.loads(msgs[0].payload) == expected
    else:
        assert not msgs and [(r.record, r.reason) for r in rejects] == [(record, expected)]


def test_records_split_on_any_white_space(spark):
    content = "﻿2024-01-01,1 2024-01-02,2\r\n\r\n\t2024-01-01 10:20:30,5\n"
    files = _files(spark, [content])
    msgs = {r.record_no: r.value for r in gateway.gateway_messages(files).collect()}
    rejects = {r.record_no: r.reason for r in gateway.gateway_rejects(files).collect()}
    assert msgs == {1: "1", 2: "2"}
    assert rejects == {3: "missing_value", 4: "bad_timestamp"}


def test_line_records_allow_a_space_in_the_time(spark):
    content = "  2024-01-01 10:20:30,5  \r\n\n2024-01-01,1 2024-01-02,2\rbad\n"
    files = _files(spark, [content])
    msgs = {r.record_no: r.value
            for r in gateway.gateway_messages(files, gateway.LINE).collect()}
    rejects = {r.record_no: r.reason
               for r in gateway.gateway_rejects(files, gateway.LINE).collect()}
    assert msgs == {1: "5", 2: "1 2024-01-02"}
    assert rejects == {3: "missing_value"}


def test_only_csv_paths_are_read(spark):
    rows = [(p, ARRIVED, "2024-01-01,1") for p in
            ["/i/a.csv", "/i/b.CSV", "/i/c.csv.tmp", "/i/notes-1.txt", "/i/d.csv.bak"]]
    files = spark.createDataFrame(rows, schemas.DROP_FILES)
    assert [r.source_file for r in gateway.gateway_messages(files).collect()] == ["/i/a.csv"]


@pytest.mark.parametrize("by_line", [False, True])
def test_gateway_matches_plain_python(spark, odd_dir, by_line):
    files = brute.rows(odd_dir, "drop_files")
    exp_msgs, exp_rej = brute.gateway(files, by_line)
    sep = gateway.LINE if by_line else gateway.WHITE_SPACE
    df = batch.tables.read_drop_files(spark, odd_dir)
    got_msgs = {(r.source_file, brute.utc(r.arrived), r.record_no):
                (brute.utc(r.timestamp), r.value, json.loads(r.payload))
                for r in gateway.gateway_messages(df, sep).collect()}
    got_rej = {(r.source_file, brute.utc(r.arrived), r.record_no): (r.record, r.reason)
               for r in gateway.gateway_rejects(df, sep).collect()}
    assert got_msgs == exp_msgs
    assert got_rej == exp_rej
    # Law: every record of every .csv file is in exactly one of the outputs.
    assert not set(got_msgs) & set(got_rej)


def test_gateway_value_counts_and_topic(spark, odd_dir):
    exp_msgs, _ = brute.gateway(brute.rows(odd_dir, "drop_files"))
    expected = brute.window_counts((v, t) for t, v, _ in exp_msgs.values())
    got = {(r.value, brute.utc(r.window_start)): r["count"]
           for r in batch.gateway_value_counts(spark, odd_dir).collect()}
    assert got == dict(expected)
    published = streams.gateway_to_topic(spark, odd_dir).collect()
    assert sorted((bytes(r.key), json.loads(bytes(r.value))["value"]) for r in published) == \
        sorted((brute.second_key(t), v) for t, v, _ in exp_msgs.values())
