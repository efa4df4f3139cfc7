"""The folder gateway as a stream: watch an inbox, send records, archive files.

Files are taken from the inbox in two steps:

1. **Claim.** Every ``*.csv`` file in the inbox is renamed into a fresh claim
   folder of a spool, keeping its path relative to the inbox. Spark lists the inbox
   and tasks rename the files, so a large inbox is claimed by the whole cluster. The
   rename is atomic, so the inbox holds only files that nobody has taken yet. A path
   dropped again later is claimed into a later folder and so is a new file. Names that
   begin with ``_`` or ``.`` are hidden from Spark and stay in the inbox.
2. **Stream.** Spark's file source watches the spool. Its checkpoint records
   which files it read, so a restart neither skips nor re-reads a file, and
   it moves every processed file to an archive folder outside the inbox
   (``cleanSource=archive``).

Every micro-batch cuts its files into records, sends each accepted record as
one UTF-8 message through a caller-supplied sender, writes the rejects aside
with their reason and logs the sent records with their outcome. A message that the
receiver refuses is set aside and holds up nothing else. A receiver that cannot be
reached stops the batch; the next start goes on with the same records. Sending is at
least once: a failed task is retried and may send a payload again, so receivers must
tolerate repeats. The logs are written once per batch and list every record
once.
"""

from __future__ import annotations

import logging
import threading
import time
import uuid
from collections.abc import Callable, Iterable, Iterator
from typing import Protocol

import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (IntegerType, StringType, StructField, StructType,
                               TimestampType)

from rillet.functions import codec
from rillet.operators import gateway
from rillet.sources.files import file_stream, path_exists
from rillet.streaming import sinks
from rillet.streaming.jobs import StreamRun, _check_paths, _finish

CSV_SUFFIX = ".csv"
DELIVERED, REFUSED = "delivered", "refused"

log = logging.getLogger(__name__)


class Refused(Exception):
    """Raised by a sender for a message that its receiver will not take, however often it is sent."""


class Sender(Protocol):
    """Delivers message payloads to an endpoint; a task opens one for up to 10,000 records."""

    def send(self, payload: bytes) -> None: ...

    def close(self) -> None: ...


SenderFactory = Callable[[], Sender]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified URI of a path, as Spark reports file paths."""
    fs, hpath = _fs(spark, path)
    return fs.makeQualified(hpath).toString()


def _uri(spark: SparkSession, path: str) -> str:
    """The URI of a path with its special characters encoded, for use outside the JVM."""
    fs, hpath = _fs(spark, path)
    return fs.makeQualified(hpath).toUri().toASCIIString().rstrip("/")


def claim_files(spark: SparkSession, inbox: str, spool: str) -> int:
    """Moves every ``*.csv`` file of the inbox into a new claim folder of the spool.

    Paths below the inbox are kept below the claim folder. Files of other
    names stay where they are. Tasks rename the files, so the inbox and the spool must
    lie on a file system that every executor can open. Returns the number of files claimed.
    """
    if not path_exists(spark, inbox):
        return 0
    source, target = _uri(spark, inbox), f"{_uri(spark, spool)}/claim={uuid.uuid4().hex}"
    root = qualified(spark, inbox).rstrip("/")

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (files, old), (_, new) = FileSystem.from_uri(source), FileSystem.from_uri(target)
        made: set[str] = set()
        for batch in batches:
            moved = []
            for path in batch["path"].to_pylist():
                relative = path[len(root) + 1:]
                folder = f"{new}/{relative}".rsplit("/", 1)[0]
                if folder not in made:
                    files.create_dir(folder)
                    made.add(folder)
                try:
                    files.move(f"{old}/{relative}", f"{new}/{relative}")
                    moved.append(relative)
                except FileNotFoundError:
                    pass  # an earlier attempt of this task has moved it
            yield pa.RecordBatch.from_pydict({"file": pa.array(moved, pa.string())})

    found = (spark.read.format("binaryFile").option("pathGlobFilter", "*" + CSV_SUFFIX)
             .option("recursiveFileLookup", "true").option("ignoreMissingFiles", "true").load(inbox))
    return found.select("path").mapInArrow(move, "file string").count()


def claims(spark: SparkSession, spool: str) -> list[str]:
    """The names of the claim folders in a spool."""
    fs, root = _fs(spark, spool)
    return [s.getPath().getName() for s in fs.listStatus(root)] if fs.exists(root) else []


def archive_claims(spark: SparkSession, spool: str, archive: str, names: list[str]) -> None:
    """Moves claim folders whose files have all been processed to the archive."""
    fs, root = _fs(spark, archive)
    fs.mkdirs(root)
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for name in names:  # one for each pass, not for each file
        fs.rename(new_path(f"{spool}/{name}"), new_path(f"{archive}/{name}"))


def emptied_claims(spark: SparkSession, spool: str) -> list[str]:
    """The names of the claim folders whose files have all been archived."""
    fs, _ = _fs(spark, spool)
    return [name for name in claims(spark, spool)
            if fs.getContentSummary(_fs(spark, f"{spool}/{name}")[1]).getFileCount() == 0]


def watch_spool(spark: SparkSession, spool: str, archive: str | None, inbox: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Claimed files as a stream of ``path, arrived, content``.

    ``path`` is the file's original path in the inbox and ``arrived`` its
    modification time (a rename keeps it). With ``archive``, which must lie
    outside the inbox and the spool, the files of a batch are moved there once
    the next batch has been committed.
    """
    inbox_uri = qualified(spark, inbox).rstrip("/")
    reader = (file_stream(spark, max_files_per_trigger).format("text").option("wholetext", "true")
              .option("pathGlobFilter", "*" + CSV_SUFFIX)
              .option("recursiveFileLookup", "true"))
    if archive:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive)
    # Spark reports file paths URI-encoded (a space as %20). The path below
    # the claim folder is taken from the first claim folder on and decoded
    # back; a literal "+" is left alone by that encoding, so it is protected
    # from the decoder.
    encoded = F.regexp_extract(F.col("_metadata.file_path"),
                               r"^.*?/claim=[0-9a-f]{32}/(.*)$", 1)
    relative = F.url_decode(F.regexp_replace(encoded, r"\+", "%2B"))
    return reader.load(spool).select(
        F.concat(F.lit(inbox_uri + "/"), relative).alias("path"),
        F.col("_metadata.file_modification_time").alias("arrived"),
        F.col("value").alias("content"),
    )


def send_messages(payloads: Iterable[bytes], sender_factory: SenderFactory,
                  attempts: int = 3) -> Iterator[str]:
    """Sends payloads over one connection and gives the outcome of each.

    A message that the receiver refuses is ``'refused'`` and not tried again. Any other
    failure is retried on a fresh connection up to ``attempts`` times; after that it is
    raised, the task fails and Spark retries it, which may send earlier
    payloads again (at-least-once delivery).
    """
    sender = sender_factory()
    try:
        for payload in payloads:
            for attempt in range(1, attempts + 1):
                try:
                    sender.send(payload)
                    yield DELIVERED
                    break
                except Refused:
                    yield REFUSED
                    break
                except Exception:
                    if attempt == attempts:
                        raise
                    _close_quietly(sender)
                    sender = sender_factory()
    finally:
        _close_quietly(sender)


def with_outcome(messages: DataFrame, sender_factory: SenderFactory) -> DataFrame:
    """``source_file, arrived, record_no, payload, outcome`` of messages, sent as they are read."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outcomes = list(send_messages(batch["value"].to_pylist(), sender_factory))
            yield batch.drop_columns(["value"]).append_column("outcome", pa.array(outcomes, pa.string()))

    named = messages.select(*SENT.names, codec.encode_utf8("payload").alias("value"))
    return named.mapInArrow(send, StructType([*SENT.fields, StructField("outcome", StringType())]))


def _close_quietly(sender: Sender) -> None:
    try:
        sender.close()
    except Exception:
        pass


def deliver_files(files: DataFrame, sent_output: str, rejects_output: str,
                  checkpoint: str, sender_factory: SenderFactory,
                  record_sep: str = gateway.WHITE_SPACE,
                  trigger: dict | None = None, wait: bool = True) -> StreamRun:
    """Runs the gateway over a stream of files (``path, arrived, content``)."""
    _check_paths(sent_output, checkpoint)
    _check_paths(rejects_output, checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = gateway.classify_records(
            gateway.records(batch, record_sep), record_sep).persist()
        try:
            messages = gateway.accepted(classified)
            (with_outcome(messages, sender_factory).write.mode("overwrite").partitionBy("outcome")
             .parquet(f"{sent_output}/batch={batch_id}"))
            (gateway.rejected(classified)
             .write.mode("overwrite").parquet(f"{rejects_output}/batch={batch_id}"))
        finally:
            classified.unpersist()

    query = sinks.for_each_batch(files, handle, checkpoint, trigger)
    return _finish(query, sent_output, checkpoint, wait)


def run_gateway(spark: SparkSession, inbox: str, work: str,
                sender_factory: SenderFactory,
                record_sep: str = gateway.WHITE_SPACE,
                max_files_per_trigger: int | None = None) -> StreamRun:
    """One pass of the gateway: claim new inbox files, then send all claimed ones.

    ``work`` holds the spool, the archive, the sent log, the rejects and the
    checkpoint; it must lie outside the inbox. Call it again to pick up later
    drops (or use :func:`serve_gateway`); every call resumes from the
    checkpoint. Once all claimed files are committed, their claim folders move
    to the archive as a whole; until then a restart can read them again.
    """
    spool, archive = f"{work}/spool", f"{work}/archive"
    if not claim_files(spark, inbox, spool):
        _fs(spark, spool)[0].mkdirs(_fs(spark, spool)[1])
    taken = claims(spark, spool)
    stream = watch_spool(spark, spool, None, inbox, max_files_per_trigger)
    run = deliver_files(stream, f"{work}/sent", f"{work}/rejects",
                        f"{work}/checkpoint", sender_factory, record_sep)
    archive_claims(spark, spool, archive, taken)
    return run


def _keep_claiming(spark: SparkSession, query: StreamingQuery, inbox: str, spool: str, archive: str,
                   seconds: float) -> None:
    while query.isActive:
        try:
            archive_claims(spark, spool, archive, emptied_claims(spark, spool))
            claim_files(spark, inbox, spool)
        except Exception:
            log.exception("could not claim files of %s; trying again", inbox)
        time.sleep(seconds)


def serve_gateway(spark: SparkSession, inbox: str, work: str,
                  sender_factory: SenderFactory, interval: str = "1 second",
                  record_sep: str = gateway.WHITE_SPACE,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Runs the gateway continuously: a trigger every ``interval``.

    New files are claimed as often, so a file is sent within about two
    intervals. A failed attempt to claim is logged and repeated. Files must be complete when they appear under a ``.csv`` name:
    write them under another name and rename them. Returns the running query; stop it with
    ``query.stop()`` and start it again on the same ``work`` folder to resume.
    """
    spool, archive = f"{work}/spool", f"{work}/archive"
    claim_files(spark, inbox, spool)
    stream = watch_spool(spark, spool, archive, inbox, max_files_per_trigger)
    run = deliver_files(stream, f"{work}/sent", f"{work}/rejects", f"{work}/checkpoint",
                        sender_factory, record_sep, trigger={"processingTime": interval},
                        wait=False)
    seconds = pd.Timedelta(interval).total_seconds()
    threading.Thread(target=_keep_claiming, args=(spark, run.query, inbox, spool, archive, seconds),
                     daemon=True).start()
    return run.query


SENT = StructType([
    StructField("source_file", StringType()),
    StructField("arrived", TimestampType()),
    StructField("record_no", IntegerType()),
    StructField("payload", StringType()),
])
REJECTS = StructType([
    StructField("source_file", StringType()),
    StructField("arrived", TimestampType()),
    StructField("record_no", IntegerType()),
    StructField("record", StringType()),
    StructField("reason", StringType()),
])


def read_outcomes(spark: SparkSession, work: str, batch_ids: Iterable[int] | None = None) -> DataFrame:
    """All records that a gateway has sent, or those of some batches, with ``outcome``."""
    full = StructType([*SENT.fields, StructField("outcome", StringType())])
    if batch_ids is None:
        return sinks.read_landed(spark, f"{work}/sent", full)
    folders = [f"{work}/sent/batch={n}" for n in sorted(batch_ids)]
    return (spark.read.schema(full).option("basePath", f"{work}/sent").parquet(*folders).select(*full.names)
            if folders else spark.createDataFrame([], full))


def read_sent(spark: SparkSession, work: str) -> DataFrame:
    """The log of delivered records of a gateway: ``source_file, arrived, record_no, payload``."""
    return read_outcomes(spark, work).where(F.col("outcome") == DELIVERED).drop("outcome")


def read_refused(spark: SparkSession, work: str) -> DataFrame:
    """The records that the receiver has refused, in the same columns."""
    return read_outcomes(spark, work).where(F.col("outcome") == REFUSED).drop("outcome")


def read_rejects(spark: SparkSession, work: str) -> DataFrame:
    """The rejected records of a gateway with their reason."""
    return sinks.read_landed(spark, f"{work}/rejects", REJECTS)
