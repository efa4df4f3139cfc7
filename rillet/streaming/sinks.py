"""Sinks of the streaming jobs and how to read their output back.

* CSV append sink: closed windows appended as headerless CSV files. Values
  are written untrimmed. The file sink records committed files in
  ``_spark_metadata``, so reading the folder through Spark sees each window
  exactly once, even after a failure and restart.
* Complete-mode sink: each batch's full result table is written to its own
  ``emission=<batch id>`` folder, so a retried batch overwrites itself.
* Exactly-once landing: new rows of each batch are appended to a table in a
  ``batch=<batch id>`` folder after an anti-join against what earlier batches
  already landed, so replayed input and restarts neither lose nor repeat rows.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.types import StructType

from rillet.sources.files import path_exists

# Timestamps with microseconds and the offset, so they read back exactly.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CSV_OPTIONS = {
    "header": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
    # Without it the reader guesses the line break from the data.
    "lineSep": "\n",
}


def _csv_columns(schema: StructType) -> list[str]:
    """Column order in the files: text last.

    A reader drops a byte-order mark or a control character at a file's start,
    so a file never starts with text.
    """
    return sorted(schema.names, key=lambda c: schema[c].dataType.typeName() == "string")


def apply_trigger(writer, trigger: dict | None):
    """Applies a trigger given as keyword arguments (default: all available now)."""
    return writer.trigger(**(trigger or {"availableNow": True}))


_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def state_partitions_for(spark: SparkSession) -> int:
    """Default number of state partitions of a new streaming query: the session's
    shuffle partitions. The checkpoint keeps it, so it does not depend on the
    executors that happen to be there at the first start.
    """
    return int(spark.conf.get(_SHUFFLE_PARTITIONS))


def start(writer, df: DataFrame, trigger: dict | None = None,
          state_partitions: int | None = None) -> StreamingQuery:
    """Starts a query with the given number of state partitions.

    A query copies its session's settings when it starts and its checkpoint
    keeps the number of state partitions from the first start on, so the
    setting is applied only while starting; the caller's session is left
    as it was.
    """
    spark = df.sparkSession
    RunTotals.of(spark)
    previous = spark.conf.get(_SHUFFLE_PARTITIONS)
    spark.conf.set(_SHUFFLE_PARTITIONS, str(state_partitions or state_partitions_for(spark)))
    try:
        return apply_trigger(writer, trigger).start()
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS, previous)


def csv_append(df: DataFrame, output: str, checkpoint: str,
               trigger: dict | None = None, query_name: str | None = None,
               state_partitions: int | None = None) -> StreamingQuery:
    """Starts appending a stream's rows to headerless CSV files."""
    ordered = df.select(*_csv_columns(df.schema))
    writer = (ordered.writeStream.format("csv").options(**CSV_OPTIONS)
              .option("path", output).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    if query_name:
        writer = writer.queryName(query_name)
    return start(writer, df, trigger, state_partitions)


def console(df: DataFrame, output_mode: str = "append", trigger: dict | None = None,
            num_rows: int = 20, truncate: bool = False) -> StreamingQuery:
    """Starts printing every micro-batch of a stream on the driver's console."""
    writer = (df.writeStream.format("console").outputMode(output_mode)
              .option("numRows", num_rows).option("truncate", str(truncate).lower()))
    return start(writer, df, trigger)


def read_csv_output(spark: SparkSession, output: str, schema: StructType) -> DataFrame:
    """Reads a CSV sink folder back with its schema, empty strings kept."""
    if not path_exists(spark, output):
        return spark.createDataFrame([], schema)
    # The writer writes an empty string as "" and a null as nothing. The reader
    # maps both to null unless quoted empties get a value of their own: a new
    # random one for every read, which no text holds.
    empty = uuid.uuid4().hex
    in_files = StructType([schema[c] for c in _csv_columns(schema)])
    df = (spark.read.schema(in_files).options(**CSV_OPTIONS)
          .option("multiLine", "true").option("emptyValue", empty).csv(output))
    return df.select(*[
        F.when(F.col(f.name) == empty, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if f.dataType.typeName() == "string" else F.col(f.name) for f in schema.fields])


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> list[dict]:
    """Waits for a query with an ending trigger; returns its batch progress.

    Raises the query's failure, if any.
    """
    if timeout_s is None:
        query.awaitTermination()
    else:
        query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return list(query.recentProgress)


@dataclass
class Totals:
    """What a run of a query has done so far, over all its batches."""

    batches: int = 0
    input_rows: int = 0
    dropped: int = 0  # rows that stateful operators dropped as late
    emitted: int = 0  # windows that an appending count has closed
    watermark: str | None = None
    ended: threading.Event = field(default_factory=threading.Event, repr=False)

    def add(self, progress: dict) -> None:
        self.batches += 1
        self.input_rows += progress.get("numInputRows", 0) or 0
        self.dropped += rows_dropped_by_watermark([progress])
        self.emitted += sum(op.get("numRowsRemoved", 0) or 0 for op in progress.get("stateOperators", [])
                            if op["operatorName"] == "stateStoreSave")
        self.watermark = progress.get("eventTime", {}).get("watermark", self.watermark)


class RunTotals(StreamingQueryListener):
    """Adds up the progress of every query of a session, of which Spark itself keeps the last batches only."""

    _sessions: dict[str, RunTotals] = {}

    def __init__(self) -> None:
        self.runs: dict[str, Totals] = defaultdict(Totals)

    @classmethod
    def of(cls, spark: SparkSession) -> RunTotals:
        """The session's listener, attached at the first call: before the queries that it should count."""
        name = spark.sparkContext.applicationId
        if name not in cls._sessions:
            cls._sessions[name] = cls()
            spark.streams.addListener(cls._sessions[name])
        return cls._sessions[name]

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        self.runs[str(event.progress.runId)].add(json.loads(event.progress.json))

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self.runs[str(event.runId)].ended.set()

    def total(self, query: StreamingQuery, timeout_s: float = 60) -> Totals:
        """The totals of an ended run; its last events may take a moment to arrive."""
        totals = self.runs[str(query.runId)]
        if not totals.ended.wait(timeout_s):
            raise RuntimeError("the end of the query was not reported")
        return totals


def rows_dropped_by_watermark(progress: Sequence[dict]) -> int:
    """Rows the stateful operators dropped as late, summed over batches."""
    return sum(op.get("numRowsDroppedByWatermark", 0) or 0
               for p in progress for op in p.get("stateOperators", []))


def _list_names(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath)]


def _delete(spark: SparkSession, path: str) -> None:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


# Routing aside ----------------------------------------------------------------

def route_aside(df: DataFrame, output: str, flag_col: str) -> None:
    """Writes a table split by a flag column in one pass.

    Rows whose flag is null land in the default folder and every flag value
    (an error or reject reason) gets a folder of its own, so bad rows are kept
    apart from good ones without a second pass over the data.
    """
    df.write.partitionBy(flag_col).parquet(output)


def read_routed(spark: SparkSession, output: str, schema: StructType,
                flagged_only: bool = False) -> DataFrame:
    """Reads a table written by :func:`route_aside` in the schema's column order."""
    df = spark.read.schema(schema).parquet(output)
    flag = [f.name for f in schema.fields][-1]
    if flagged_only:
        df = df.filter(F.col(flag).isNotNull())
    return df.select(*[f.name for f in schema.fields])


# Complete mode --------------------------------------------------------------

def complete_emissions(df: DataFrame, output: str, checkpoint: str,
                       trigger: dict | None = None,
                       state_partitions: int | None = None,
                       keep: int | None = None) -> StreamingQuery:
    """Starts a complete-mode query that writes every emission to its own folder.

    With ``keep``, only so many of the emissions that this run has written stay.
    """
    written: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        folder = f"{output}/emission={batch_id}"
        batch.write.mode("overwrite").parquet(folder)
        if folder not in written:
            written.append(folder)
        while keep and len(written) > keep:
            _delete(df.sparkSession, written.pop(0))

    writer = (df.writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return start(writer, df, trigger, state_partitions)


def last_emission(spark: SparkSession, output: str) -> DataFrame | None:
    """The newest emission of a complete-mode query, or None before the first."""
    ids = [int(n.split("=", 1)[1]) for n in _list_names(spark, output)
           if n.startswith("emission=")]
    if not ids:
        return None
    return spark.read.parquet(f"{output}/emission={max(ids)}")


# Exactly-once landing ---------------------------------------------------------

#: Offsets that one logged range spans at most, so that a single replayed message does not widen it.
RANGE_OFFSETS = 100_000
#: Batches after which the log of ranges is merged.
MERGE_BATCHES = 100


def _ranges(rows: DataFrame, group_cols: Sequence[str], order_col: str) -> DataFrame:
    """The lowest and highest offset in every stretch of offsets of a group (a Kafka partition)."""
    stretch = F.floor(F.col(order_col) / RANGE_OFFSETS).alias("_stretch")
    return rows.groupBy(*group_cols, stretch).agg(
        F.min(order_col).alias("low"), F.max(order_col).alias("high")).drop("_stretch")


def _numbers(spark: SparkSession, path: str) -> list[int]:
    """The numbers of the ``name=number`` folders in a folder, highest first."""
    return sorted((int(n.split("=", 1)[1]) for n in _list_names(spark, path) if "=" in n), reverse=True)


def range_log(spark: SparkSession, output: str, ranges: StructType, before: int) -> DataFrame | None:
    """The ranges of all batches under ``before``: the newest merged log, and the few batches since."""
    logged = StructType(list(ranges.fields)).add("batch", "long")
    merged = next((n for n in _numbers(spark, f"{output}/_merged") if n <= before
                   and path_exists(spark, f"{output}/_merged/before={n}/_SUCCESS")), None)
    since = [f"{output}/_ranges/batch={n}" for n in _numbers(spark, f"{output}/_ranges") if (merged or 0) <= n < before]
    log = None if merged is None else spark.read.schema(logged).parquet(f"{output}/_merged/before={merged}")
    if since:
        recent = spark.read.schema(logged).option("basePath", f"{output}/_ranges").parquet(*since)
        log = recent if log is None else log.union(recent)
    return log


def _merge_ranges(spark: SparkSession, output: str, ranges: StructType, batch_id: int) -> None:
    """Merges the ranges of all earlier batches once every ``MERGE_BATCHES``.

    A merge that was cut short has no success marker: it is not read, and the next batch repeats it.
    """
    due = batch_id - batch_id % MERGE_BATCHES
    if due and not path_exists(spark, f"{output}/_merged/before={due}/_SUCCESS"):
        log = range_log(spark, output, ranges, due)
        if log is not None:
            log.write.mode("overwrite").parquet(f"{output}/_merged/before={due}")


def overlapping_batches(spark: SparkSession, ranges: DataFrame, batch_id: int, output: str,
                        group_cols: Sequence[str]) -> list[int]:
    """Earlier batches that landed offsets inside the given ranges.

    They are found in the log of ranges, without listing or opening any landed file.
    """
    log = range_log(spark, output, ranges.schema, batch_id)
    if log is None:
        return []
    same = F.lit(True)
    for c in group_cols:
        same = same & F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}"))
    hits = log.alias("old").join(ranges.alias("new"), same & (F.col("old.low") <= F.col("new.high"))
                                 & (F.col("old.high") >= F.col("new.low")), "left_semi")
    return sorted(r["batch"] for r in hits.select("batch").distinct().collect())


def land_new_rows(batch: DataFrame, batch_id: int, output: str,
                  key_cols: Sequence[str],
                  group_cols: Sequence[str] = ("topic", "partition"),
                  order_col: str = "offset", distinct: bool = False) -> None:
    """Appends the rows of a batch whose key no earlier batch has landed.

    Rows with equal keys must be copies of each other; pass ``distinct=True``
    when the batch holds no copies already. The batch is read more than once,
    so persist it if it is costly.

    Each batch is written to ``<output>/batch=<batch_id>`` with overwrite, so
    a retried batch replaces its own earlier attempt. Its offset ranges are
    logged first, in ``<output>/_ranges``; only earlier batches whose ranges
    overlap are read for the anti-join. The log is merged now and then, so a
    batch opens few files however many came before. Rows are range-partitioned by group and offset,
    which splits a hot Kafka partition over several tasks.
    """
    spark = batch.sparkSession
    fresh = batch if distinct else batch.distinct()
    ranges = _ranges(batch, group_cols, order_col)
    ranges.coalesce(1).write.mode("overwrite").parquet(f"{output}/_ranges/batch={batch_id}")
    ranges = spark.read.schema(ranges.schema).parquet(f"{output}/_ranges/batch={batch_id}")
    _merge_ranges(spark, output, ranges.schema, batch_id)
    earlier = overlapping_batches(spark, ranges, batch_id, output, group_cols)
    if earlier:
        landed = spark.read.schema(batch.schema).option("basePath", output).parquet(
            *[f"{output}/batch={n}" for n in earlier])
        fresh = fresh.join(landed.select(*key_cols), list(key_cols), "left_anti")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (fresh.repartitionByRange(tasks, *group_cols, order_col)
     .write.mode("overwrite").partitionBy(*group_cols)
     .parquet(f"{output}/batch={batch_id}"))


def read_landed(spark: SparkSession, output: str, schema: StructType) -> DataFrame:
    """Rows of a landed table, without its batch bookkeeping column."""
    if not path_exists(spark, output):
        return spark.createDataFrame([], schema)
    full = schema if "batch" in schema.names else StructType(list(schema.fields)).add("batch", "long")
    return spark.read.schema(full).parquet(output).select(*[f.name for f in schema.fields])


def for_each_batch(df: DataFrame, handler: Callable[[DataFrame, int], None],
                   checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Starts a query that hands every micro-batch to ``handler``."""
    writer = df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    return start(writer, df, trigger)
