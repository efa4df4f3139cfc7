"""Windowed counts over streams, with a watermark bounding the state.

With a watermark, a window's count is emitted once, when the watermark
passes its end (append mode), and its state is dropped then. Rows that
arrive after their window closed are dropped and reported in the query
progress as ``numRowsDroppedByWatermark``.

A landed topic log may hold copies of the same message. The stream removes
them before counting, keyed by message id and window: copies share their
record time and so their window, and the de-duplication state of a window is
evicted together with its count, so state stays bounded by the watermark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.operators.windows import WATERMARK, WINDOW, flatten_window


def in_windows(events: DataFrame, time_col: str = "timestamp", window: str = WINDOW,
               watermark: str | None = WATERMARK,
               dedupe_on: Sequence[str] | None = None) -> DataFrame:
    """Adds the ``window`` column under a watermark and drops copies.

    Copies share their record time and so their window; keying the
    de-duplication on the window lets its state expire with the window.
    """
    stream = events
    if watermark:
        stream = stream.withWatermark(time_col, watermark)
    stream = stream.withColumn("window", F.window(time_col, window))
    if dedupe_on:
        stream = stream.dropDuplicates(list(dedupe_on) + ["window"])
    return stream


def count_in_windows(stream: DataFrame, key: str | Column,
                     key_name: str | None = None) -> DataFrame:
    """Rows per key and ``window`` column, flattened to window_start/window_end."""
    key_col = F.col(key) if isinstance(key, str) else key
    name = key_name or (key if isinstance(key, str) else None)
    if name:
        key_col = key_col.alias(name)
    counted = stream.groupBy(key_col, "window").agg(F.count(F.lit(1)).alias("count"))
    return flatten_window(counted)


def windowed_count_stream(events: DataFrame, key: str | Column,
                          time_col: str = "timestamp", window: str = WINDOW,
                          watermark: str | None = WATERMARK,
                          dedupe_on: Sequence[str] | None = None,
                          key_name: str | None = None) -> DataFrame:
    """Streaming count per key and tumbling window.

    ``watermark=None`` keeps every window's state forever, for complete mode.
    ``dedupe_on`` names the columns that identify one input row (for a topic
    log: topic, partition, offset); copies are counted once.
    """
    stream = in_windows(events, time_col, window, watermark, dedupe_on)
    return count_in_windows(stream, key, key_name)


def newest_window_first(counts: DataFrame, key: str) -> DataFrame:
    """Orders a complete-mode result newest window first, then by key."""
    return counts.orderBy(F.desc("window_end"), F.asc_nulls_first(key))
