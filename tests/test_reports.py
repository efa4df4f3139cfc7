"""Reports against their reference SQL."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from rillet import schemas
from rillet.operators import reports as operators
from rillet.operators import windows
from rillet.plans import batch, reports
from rillet.sources import topics
from rillet.streaming import jobs


def _reference(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in ("message_log", "telemetry_log"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    return con.execute(sql).fetchall()


def test_device_daily_report(spark, odd_dir):
    want = {row[:3]: row[3:] for row in _reference(odd_dir, reports.DEVICE_DAILY_REPORT_SQL)}
    found = {tuple(row)[:3]: tuple(row)[3:] for row in reports.device_daily_report(spark, odd_dir).collect()}
    assert found.keys() == want.keys() and len(found) > 0
    for key, figures in found.items():
        assert figures == pytest.approx(want[key], rel=1e-9)


@pytest.mark.parametrize("block", [operators.OFFSET_BLOCK, 7])
def test_topic_lateness(spark, odd_dir, block):
    found = operators.lateness_by_minute(batch.both_topics(spark, odd_dir), block)
    assert sorted(map(tuple, found.collect())) == sorted(_reference(odd_dir, reports.TOPIC_LATENESS_SQL))


def test_device_state_over_deliveries_and_restarts(spark):
    """Made-up readings: a late one, one without the measure, equal times and a rejected one."""
    def row(offset, minute, payload, partition=0):
        return (None, payload if payload is None else json.dumps(payload).encode(), "t", partition, offset,
                dt.datetime(2024, 1, 1, 0, minute), 0)

    deliveries = [
        [row(1, 5, {"DeviceId": "a", "Torque": 1.5, "Power": 2.0}), row(2, 1, {"DeviceId": "A", "Torque": 9.0})],
        [row(3, 2, {"DeviceId": "a", "Torque": 7.0, "Velocity": 3.0}), row(4, 6, {"DeviceId": "a", "Power": None}),
         row(5, 9, {"DeviceId": "a", "Torque": "x"}), row(6, 9, {"Torque": 4.0}), row(7, 9, None)],
        [row(8, 5, {"DeviceId": "a", "Torque": 2.5}), row(1, 5, {"DeviceId": "a", "Torque": 3.5}, partition=1)],
        [],
    ]
    work, seen = tempfile.mkdtemp(prefix="rillet-state-"), []
    for n, rows in enumerate(deliveries):
        if rows:
            spark.createDataFrame(rows, schemas.ENVELOPE).write.parquet(f"{work}/in/delivery={n}")
        run = jobs.device_state(topics.read_folder_topic_stream(spark, f"{work}/in"), f"{work}/out", f"{work}/checkpoint")
        seen.append({(r["DeviceId"], r["measure"]): (r["value"], r["timestamp"].minute)
                     for r in jobs.device_table(spark, run.output).read().collect()})
    assert seen[0] == {("a", "Torque"): (1.5, 5), ("a", "Power"): (2.0, 5), ("A", "Torque"): (9.0, 1)}
    assert seen[1] == {**seen[0], ("a", "Velocity"): (3.0, 2)}
    assert seen[2] == seen[3] == {**seen[1], ("a", "Torque"): (3.5, 5)}


def test_count_corrections(spark):
    def counts(rows):
        start = dt.datetime(2024, 1, 1)
        return spark.createDataFrame(
            [(k, start + dt.timedelta(seconds=30 * w), start + dt.timedelta(seconds=30 * (w + 1)), n)
             for k, w, n in rows], schemas.window_counts_schema("k", schemas.T.DoubleType()))

    full = counts([(1.0, 0, 5), (None, 0, 3), (2.0, 0, 1), (1.0, 1, 4), (1.0, 2, 9)])
    streamed = counts([(1.0, 0, 5), (None, 0, 2), (1.0, 1, 1)])
    last = full.select(F.expr("timestamp'2024-01-01 00:02:00.0009'").alias("timestamp"))
    found = windows.count_corrections(streamed, full, "k", windows.closed_until(last)).collect()
    assert {(r["k"], r["window_start"].second, r["streamed_count"], r["count"]) for r in found} == {
        (None, 0, 2, 3), (2.0, 0, 0, 1), (1.0, 30, 1, 4)}
    nothing = windows.count_corrections(streamed, full, "k", windows.closed_until(last.limit(0)))
    assert nothing.count() == 0
