"""Counts per key and tumbling event-time window.

The same function serves batch tables and streams. Windows are epoch-aligned
``[start, start + length)``; Spark rewrites ``window()`` into integer
arithmetic on the timestamp, and the count runs as a partial aggregate before
the shuffle, so a hot key (one payload or one device sending a third of all
rows) is combined inside each task and never lands whole on one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = "30 seconds"
WATERMARK = "1 minute"


def flatten_window(df: DataFrame, window_col: str = "window") -> DataFrame:
    """Replaces a window struct by ``window_start`` and ``window_end`` columns."""
    others = [c for c in df.columns if c != window_col]
    keys = [c for c in others if c != "count"]
    rest = [c for c in others if c == "count"]
    return df.select(*keys,
                     F.col(f"{window_col}.start").alias("window_start"),
                     F.col(f"{window_col}.end").alias("window_end"),
                     *rest)


def window_counts(events: DataFrame, key: str | Column, time_col: str = "timestamp",
                  window: str = WINDOW, key_name: str | None = None) -> DataFrame:
    """Rows per key and window: ``key, window_start, window_end, count``.

    Null keys form one group; ``-0.0`` groups with ``0.0``. Rows with a null
    time fall in no window.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    name = key_name or (key if isinstance(key, str) else None)
    if name:
        key_col = key_col.alias(name)
    counted = (events
               .groupBy(key_col, F.window(time_col, window).alias("window"))
               .agg(F.count(F.lit(1)).alias("count")))
    return flatten_window(counted)


def newest_first(counts: DataFrame, key: str, n: int | None = None) -> DataFrame:
    """Windowed counts ordered newest window first, then key (nulls first)."""
    ordered = counts.orderBy(F.desc("window_end"), F.asc_nulls_first(key))
    return ordered.limit(n) if n is not None else ordered


def newest_windows_start(events: DataFrame, n: int, time_col: str = "timestamp",
                         window: str = WINDOW) -> int | None:
    """When the n newest windows that hold events begin, in microseconds since 1970;
    None without events."""
    starts = events.select(F.window(time_col, window).start.alias("start")).distinct()
    newest = starts.orderBy(F.desc("start")).limit(n)
    return newest.agg(F.unix_micros(F.min("start"))).first()[0]


def closed_until(events: DataFrame, time_col: str = "timestamp", watermark: str = WATERMARK) -> Column:
    """The watermark once all events have arrived: windows that end by then are closed.

    Like a stream's, it lies ``watermark`` before the newest time, cut to milliseconds.
    """
    newest = events.agg(F.unix_micros(F.date_trunc("millisecond", F.max(time_col)))).first()[0]
    return F.timestamp_micros(F.lit(newest).cast("long")) - F.expr(f"INTERVAL {watermark}")


def count_corrections(streamed: DataFrame, full: DataFrame, key: str, until: Column) -> DataFrame:
    """Closed windows whose streamed count lacks late rows, with their full count.

    ``streamed`` and ``full`` are windowed counts by ``key``; null keys match each
    other. Returns ``key, window_start, window_end, streamed_count, count``;
    ``streamed_count`` is 0 for a window that the stream never emitted.
    """
    known = streamed.select(F.col(key).alias("_key"), F.col("window_start").alias("_start"),
                            F.col("count").alias("streamed_count"))
    same = F.col(key).eqNullSafe(F.col("_key")) & (F.col("window_start") == F.col("_start"))
    return (full.where(F.col("window_end") <= until).join(known, same, "left")
            .select(key, "window_start", "window_end",
                    F.coalesce("streamed_count", F.lit(0).cast("long")).alias("streamed_count"), "count")
            .where(F.col("count") > F.col("streamed_count")))
