"""Reports over topics: measures per device, by day and the latest, and lateness of messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.operators.messages import distinct_messages
from rillet.schemas import MEASURES

# Offsets of a partition whose running maximum is found in one task.
OFFSET_BLOCK = 100_000


def daily_measures(readings: DataFrame) -> DataFrame:
    """Number, mean, minimum and maximum of every measure per device and local day.

    Returns ``DeviceId, LocalStamp, measure, readings, mean, min, max``, a row for
    each measure with a value that is not null. A null device and a null day are
    groups of their own. All measures are aggregated together, before the
    shuffle too, so a device that sends most readings is no hot spot.
    """
    figures = [F.struct(F.lit(m).alias("measure"), F.count(m).alias("readings"), F.avg(m).alias("mean"),
                        F.min(m).alias("min"), F.max(m).alias("max")).alias(m) for m in MEASURES]
    days = readings.groupBy("DeviceId", "LocalStamp").agg(*figures)
    return days.select("DeviceId", "LocalStamp", F.inline(F.array(*MEASURES))).where("readings > 0")


def latest_measures(readings: DataFrame) -> DataFrame:
    """The last known value of every measure of every device, from a table or a stream.

    Returns ``DeviceId, measure, value, timestamp``. The reading with the greatest
    record time counts, then the greater partition and offset; a reading without
    the measure leaves the older value. Late messages, copies and the order of
    arrival so change nothing. Readings without a device are left out.
    """
    newest = [F.max(F.when(F.col(m).isNotNull(), F.struct("timestamp", "partition", "offset", F.col(m).alias("value"))))
              .alias(m) for m in MEASURES]
    devices = readings.where(F.col("DeviceId").isNotNull()).groupBy("DeviceId").agg(*newest)
    rows = [F.struct(F.lit(m).alias("measure"), F.col(m)["value"].alias("value"), F.col(m)["timestamp"].alias("timestamp"))
            for m in MEASURES]
    return devices.select("DeviceId", F.inline(F.array(*rows))).where(F.col("value").isNotNull())


def running_periods(readings: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """When each device was running: ``DeviceId, period_start, period_end, readings, previous_end``.

    A period ends where the next reading comes more than ``gap_minutes`` later. Readings
    in one span of that length always belong together, so each device's readings are first
    combined by span, in every task; only these few rows are put in order. Readings without
    a device are left out.
    """
    gap = gap_minutes * 60_000_000
    at = F.unix_micros("timestamp")
    spans = readings.where(F.col("DeviceId").isNotNull()).groupBy("DeviceId", F.floor(at / gap).alias("span")).agg(
        F.min(at).alias("first"), F.max(at).alias("last"), F.count("*").alias("n"))
    device = Window.partitionBy("DeviceId").orderBy("span")
    begins = F.coalesce(F.col("first") - F.lag("last").over(device) > gap, F.lit(True))
    periods = spans.withColumn("begins", begins.cast("int")).withColumn("period", F.sum("begins").over(device)).groupBy(
        "DeviceId", "period").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("readings"))
    before = F.lag("last").over(Window.partitionBy("DeviceId").orderBy("period"))
    return periods.select("DeviceId", F.timestamp_micros("first").alias("period_start"), F.timestamp_micros("last").alias(
        "period_end"), "readings", F.timestamp_micros(before).alias("previous_end"))


def lateness_by_minute(envelopes: DataFrame, offset_block: int = OFFSET_BLOCK) -> DataFrame:
    """Messages per topic and whole minute of lateness: ``topic, minutes_late, count``.

    A message is late by the time between it and the newest message of its
    partition so far, in the order of offsets. Partitions are cut into blocks of
    offsets: the newest time before a block comes from one row per block, so a
    large partition is spread over many tasks.
    """
    block = F.floor(F.col("offset") / offset_block).alias("block")
    messages = distinct_messages(envelopes, ["timestamp"]).select("*", block)
    before = Window.partitionBy("topic", "partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    newest = messages.groupBy("topic", "partition", "block").agg(F.max("timestamp").alias("top")).select(
        "topic", "partition", "block", F.max("top").over(before).alias("earlier"))
    within = Window.partitionBy("topic", "partition", "block").orderBy("offset").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    running = messages.withColumn("top", F.max("timestamp").over(within)).join(newest, ["topic", "partition", "block"])
    late = F.unix_micros(F.greatest("top", "earlier")) - F.unix_micros("timestamp")
    return running.groupBy("topic", F.floor(late / 60_000_000).alias("minutes_late")).agg(F.count("*").alias("count"))
