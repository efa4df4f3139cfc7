"""Reports over a folder of tables, with their results as DuckDB SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillet.operators import reports, telemetry
from rillet.plans import batch, streams
from rillet.schemas import MEASURES
from rillet.sources import tables


def device_daily_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every measure of the production line per device and local day."""
    log = tables.read_topic_log(spark, tables_dir, batch.TELEMETRY_LOG)
    return reports.daily_measures(telemetry.good_readings(telemetry.classify_readings(log)))


def device_running_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each device of the line was running, and when it had stopped before."""
    log = tables.read_topic_log(spark, tables_dir, batch.TELEMETRY_LOG)
    return reports.running_periods(telemetry.good_readings(telemetry.classify_readings(log)))


def topic_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many messages of each topic are late, by the minute."""
    return reports.lateness_by_minute(batch.both_topics(spark, tables_dir))


DEVICE_DAILY_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT DeviceId, LocalStamp, '{m}' AS measure, count({m}) AS readings, avg({m}) AS mean,
               min({m}) AS min, max({m}) AS max
        FROM ({streams.STREAM_TELEMETRY_LANDING_SQL}) GROUP BY ALL HAVING count({m}) > 0"""
    for m in MEASURES)

DEVICE_RUNNING_PERIODS_SQL = f"""
WITH steps AS (
  SELECT DeviceId, "timestamp" AS ts,
         CASE WHEN ts - lag(ts) OVER device <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins
  FROM ({streams.STREAM_TELEMETRY_LANDING_SQL}) WHERE DeviceId IS NOT NULL
  WINDOW device AS (PARTITION BY DeviceId ORDER BY ts)
),
periods AS (
  SELECT DeviceId, min(ts) AS period_start, max(ts) AS period_end, count(*) AS readings
  FROM (SELECT *, sum(begins) OVER (PARTITION BY DeviceId ORDER BY ts) AS period FROM steps)
  GROUP BY DeviceId, period
)
SELECT *, lag(period_end) OVER (PARTITION BY DeviceId ORDER BY period_start) AS previous_end FROM periods
"""

TOPIC_LATENESS_SQL = """
SELECT topic, CAST(floor(epoch_us(newest - ts) / 60000000) AS BIGINT) AS minutes_late, count(*) AS "count"
FROM (
  SELECT topic, ts, max(ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                  ROWS UNBOUNDED PRECEDING) AS newest
  FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp" AS ts FROM message_log
        UNION ALL
        SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM telemetry_log)
)
GROUP BY ALL
"""
