"""Telemetry: JSON readings, rejects and windowed counts per reading field."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from rillet import schemas
from rillet.operators import telemetry
from rillet.plans import batch
from tests import brute

T0 = dt.datetime(2026, 3, 2, 10, 20, 30)

# Made-up payloads: (bytes, expected fields, malformed, reject reason).
CASES = [
    (b'{"DeviceId":"r1","LocalStamp":"2024-01-01T10:20:30Z","Torque":1.5}',
     {"DeviceId": "r1", "LocalStamp": dt.date(2024, 1, 1), "Torque": 1.5}, False, None),
    (b'{"DeviceId":"r1","LocalStamp":"2024-01-01","Torque":2,"X":1}',
     {"DeviceId": "r1", "LocalStamp": dt.date(2024, 1, 1), "Torque": 2.0}, False, None),
    (b'{"deviceid":"r1","torque":1.5}', {}, False, None),
    (b'{"DeviceId":"r1","Torque":"1.5","Power":3}',
     {"DeviceId": "r1", "Power": 3.0}, True, "bad_field"),
    (b'{"DeviceId":7,"Torque":"NaN"}', {}, True, "bad_field"),
    (b'{"Torque":-0.0,"Power":-0}', {"Torque": 0.0, "Power": 0.0}, False, None),
    (b'{"Torque":1e2,"Velocity":-1.5E-3}', {"Torque": 100.0, "Velocity": -0.0015},
     False, None),
    (b'{"LocalStamp":"unknown"}', {}, True, "bad_field"),
    (b'{"LocalStamp":"2024-02-30"}', {}, True, "bad_field"),
    (b'{"DeviceId":"R\\u00e9","Torque":null}', {"DeviceId": "Ré"}, False, None),
    (b' \n{"Torque": 4.5}\n ', {"Torque": 4.5}, False, None),
    (b"7", {}, True, "not_json_object"),
    (b"{bad", {}, True, "not_json_object"),
    (b'[{"Torque":1}]', {}, True, "not_json_object"),
    (b'{"Torque":1} x', {}, True, "not_json_object"),
    (b'{"Torque":1} x}', {}, True, "not_json_object"),
    (b'{"Torque":1}}', {}, True, "not_json_object"),
    (b'{"Torque":"1"} {"a":1}', {}, True, "not_json_object"),
    (b'{"Diag":{"x":[1,{}]},"Torque":1}', {"Torque": 1.0}, False, None),
    (b'{"Torque":{"x":1},"Power":2}', {"Power": 2.0}, True, "bad_field"),
    (b'{"DeviceId":"RL\xff01","Torque":3}', {"DeviceId": "RL�01", "Torque": 3.0},
     False, "invalid_utf8"),
    (b"", {}, False, "empty_payload"),
    (None, {}, False, "null_payload"),
]


@pytest.fixture(scope="module")
def parsed(spark):
    env = spark.createDataFrame(
        [(None, v, "telemetry01", 0, i, T0, 0) for i, (v, *_rest) in enumerate(CASES)],
        schemas.ENVELOPE)
    readings = {r.offset: r for r in telemetry.parse_readings(env).collect()}
    rejects = {r.offset: r for r in telemetry.reading_rejects(env).collect()}
    return readings, rejects


@pytest.mark.parametrize("i", range(len(CASES)), ids=[repr(c[0])[:40] for c in CASES])
def test_reading_cases(parsed, i):
    readings, rejects = parsed
    payload, fields, malformed, reason = CASES[i]
    row = readings[i]
    expected = {f: fields.get(f) for f in schemas.READING_FIELDS}
    assert {f: row[f] for f in schemas.READING_FIELDS} == expected
    assert row.malformed is malformed
    assert (rejects[i].reason if i in rejects else None) == reason
    if i in rejects:
        assert rejects[i].payload == brute.decode(payload)


def test_parse_and_rejects_match_plain_python(spark, odd_dir):
    log = brute.distinct_messages(brute.rows(odd_dir, "telemetry_log"))
    expected = {(r["partition"], r["offset"]): brute.parse_reading(r["value"]) for r in log}
    readings = batch.telemetry_parse(spark, odd_dir).collect()
    rejects = {(r.partition, r.offset): r.reason
               for r in batch.telemetry_rejects(spark, odd_dir).collect()}
    assert len(readings) == len(expected)
    for r in readings:
        fields, malformed, reason = expected[(r.partition, r.offset)]
        assert {f: r[f] for f in schemas.READING_FIELDS} == fields
        assert r.malformed is malformed
        assert rejects.get((r.partition, r.offset)) == reason
        # Law: every malformed reading is rejected.
        if r.malformed:
            assert (r.partition, r.offset) in rejects


@pytest.mark.parametrize("field,job", [("Torque", batch.torque_window_counts),
                                       ("DeviceId", batch.device_window_counts)])
def test_window_counts_per_reading_field(spark, odd_dir, field, job):
    log = brute.distinct_messages(brute.rows(odd_dir, "telemetry_log"))
    expected = brute.window_counts(
        (brute.parse_reading(r["value"])[0][field], r["timestamp"]) for r in log)
    got = Counter({(r[field], brute.utc(r.window_start)): r["count"]
                   for r in job(spark, odd_dir).collect()})
    assert got == expected
    assert sum(got.values()) == len(log)


def test_torque_groups_zero_and_negative_zero(spark):
    env = spark.createDataFrame(
        [(None, b'{"Torque":-0.0}', "t", 0, 1, T0, 0),
         (None, b'{"Torque":0}', "t", 0, 2, T0, 0)], schemas.ENVELOPE)
    from rillet.operators import windows
    rows = windows.window_counts(telemetry.reading_field(env, "Torque"), "Torque").collect()
    assert [(abs(r.Torque), r["count"]) for r in rows] == [(0.0, 2)]
