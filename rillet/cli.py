"""Command line: one entry point per pipeline.

    python -m rillet word-count --folder /data/texts --top 20
    python -m rillet value-counts --kafka broker:9092 --topic feed01 \\
        --output /data/counts --checkpoint /data/checkpoints/counts --trigger "30 seconds"
    python -m rillet torque-counts --landed /data/telemetry01 --output ... --checkpoint ...
    python -m rillet archive --landed /data/feed01 --output ... --checkpoint ...
    python -m rillet telemetry-landing --landed ... --readings ... --quarantine ... \\
        --checkpoint ...
    python -m rillet gateway --inbox /mnt/inbox --work /data/gateway --sender mymod:make_sender
    python -m rillet resume --tables /data/tables --group ops-board \
        --output /data/resumed --positions /data/positions

Each streaming pipeline takes its own output and checkpoint folder; a
restart with the same checkpoint resumes where the last run stopped. Every
``resume`` adds a folder to its output and goes on where the last one ended.
"""

from __future__ import annotations

import argparse
import importlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from rillet.operators import words
from rillet.plans import streams
from rillet.session import build_session, use_utc
from rillet.sources import files, tables, topics
from rillet.streaming import gateway as gateway_stream
from rillet.streaming import jobs


def _trigger(value: str | None) -> dict:
    if not value or value == "available-now":
        return {"availableNow": True}
    return {"processingTime": value}


def _add_stream_source(p: argparse.ArgumentParser) -> None:
    src = p.add_mutually_exclusive_group(required=True)
    src.add_argument("--kafka", help="bootstrap servers of a Kafka cluster")
    src.add_argument("--landed", help="folder of landed envelope Parquet files")
    p.add_argument("--topic", help="Kafka topic to subscribe to")
    p.add_argument("--starting-offsets", default="latest",
                   help="where a new query starts on Kafka: latest or earliest")
    p.add_argument("--trigger", default="available-now",
                   help="'available-now' (process what is there, then stop) or an "
                        "interval such as '30 seconds'")
    p.add_argument("--state-partitions", type=int,
                   help="state partitions, fixed at the query's first start "
                        "(default: shuffle partitions)")


def _stream_source(spark: SparkSession, args) -> DataFrame:
    if args.kafka:
        if not args.topic:
            raise SystemExit("--topic is needed with --kafka")
        return topics.read_kafka_stream(spark, args.kafka, args.topic, args.starting_offsets)
    return topics.read_folder_topic_stream(spark, args.landed)


def _add_output(p: argparse.ArgumentParser) -> None:
    p.add_argument("--output", required=True)
    p.add_argument("--checkpoint", required=True)


def _wait(args) -> bool:
    return _trigger(args.trigger).get("availableNow", False)


def word_count(spark: SparkSession, args) -> None:
    counts = words.word_count(files.read_text_lines(spark, args.folder, args.glob))
    if args.top:
        counts = words.top_words(counts, args.top)
    if args.output:
        counts.write.mode("overwrite").parquet(args.output)
    else:
        counts.show(args.top or 20, truncate=False)


def value_counts(spark: SparkSession, args) -> None:
    source = _stream_source(spark, args)
    run = jobs.value_counts_to_csv(source, args.output, args.checkpoint,
                                   _trigger(args.trigger), dedupe=not args.kafka,
                                   wait=_wait(args), state_partitions=args.state_partitions)
    if not _wait(args):
        spark.streams.awaitAnyTermination()
        return
    print(f"{run.input_rows} messages read, {run.rows_dropped_by_watermark} dropped as late")


def torque_counts(spark: SparkSession, args) -> None:
    source = _stream_source(spark, args)
    run = jobs.torque_counts_to_csv(source, args.output, args.checkpoint,
                                    _trigger(args.trigger), dedupe=not args.kafka,
                                    wait=_wait(args), state_partitions=args.state_partitions)
    if not _wait(args):
        spark.streams.awaitAnyTermination()
        return
    print(f"{run.input_rows} readings read, {run.rows_dropped_by_watermark} dropped as late")


def archive(spark: SparkSession, args) -> None:
    jobs.archive_topic(_stream_source(spark, args), args.output, args.checkpoint,
                       _trigger(args.trigger), wait=_wait(args))
    if not _wait(args):
        spark.streams.awaitAnyTermination()


def telemetry_landing(spark: SparkSession, args) -> None:
    jobs.land_telemetry(_stream_source(spark, args), args.readings, args.quarantine,
                        args.checkpoint, _trigger(args.trigger), wait=_wait(args))
    if not _wait(args):
        spark.streams.awaitAnyTermination()


def _load(spec: str):
    module, _, name = spec.partition(":")
    return getattr(importlib.import_module(module), name)


def gateway(spark: SparkSession, args) -> None:
    if args.serve:
        query = gateway_stream.serve_gateway(spark, args.inbox, args.work, _load(args.sender),
                                             args.serve, args.record_sep)
        query.awaitTermination()
        return
    run = gateway_stream.run_gateway(spark, args.inbox, args.work, _load(args.sender),
                                     args.record_sep)
    print(f"{run.input_rows} files sent")


def resume(spark: SparkSession, args) -> None:
    logs = None
    for name in args.logs:
        log = tables.read_topic_log(spark, args.tables, name)
        logs = log if logs is None else logs.unionByName(log)
    read = streams.continue_group(tables.read_consumer_commits(spark, args.tables), logs, args.group,
                                  f"{args.output}/read={uuid.uuid4().hex}", args.positions)
    print(f"{read.count()} messages read")


def parser() -> argparse.ArgumentParser:
    top = argparse.ArgumentParser(prog="rillet", description=__doc__.split("\n")[0])
    top.add_argument("--master", help="Spark master, e.g. local[8]")
    sub = top.add_subparsers(dest="command", required=True)

    p = sub.add_parser("word-count", help="word frequencies of a folder of text files")
    p.add_argument("--folder", required=True)
    p.add_argument("--glob")
    p.add_argument("--top", type=int)
    p.add_argument("--output")
    p.set_defaults(run=word_count)

    for name, run, text in [("value-counts", value_counts, "payload counts per window"),
                            ("torque-counts", torque_counts,
                             "telemetry readings per Torque and window")]:
        p = sub.add_parser(name, help=text + ", closed windows to CSV")
        _add_stream_source(p)
        _add_output(p)
        p.set_defaults(run=run)

    p = sub.add_parser("archive", help="land a topic's decoded messages exactly once")
    _add_stream_source(p)
    _add_output(p)
    p.set_defaults(run=archive)

    p = sub.add_parser("telemetry-landing", help="parse telemetry into readings and quarantine")
    _add_stream_source(p)
    p.add_argument("--readings", required=True)
    p.add_argument("--quarantine", required=True)
    p.add_argument("--checkpoint", required=True)
    p.set_defaults(run=telemetry_landing)

    p = sub.add_parser("gateway", help="send the CSV records of files dropped in an inbox")
    p.add_argument("--inbox", required=True)
    p.add_argument("--work", required=True, help="spool, archive, logs and checkpoint")
    p.add_argument("--sender", required=True, help="module:callable returning a sender")
    p.add_argument("--record-sep", default="white_space", choices=["white_space", "line"])
    p.add_argument("--serve", metavar="INTERVAL",
                   help="keep running, a trigger every INTERVAL (e.g. '1 second')")
    p.set_defaults(run=gateway)

    p = sub.add_parser("resume", help="read a consumer group's messages and commit")
    p.add_argument("--tables", required=True)
    p.add_argument("--group", required=True)
    p.add_argument("--logs", nargs="+", default=["message_log", "telemetry_log"])
    p.add_argument("--output", required=True)
    p.add_argument("--positions", required=True, help="positions table to commit to")
    p.set_defaults(run=resume)
    return top


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    spark = build_session(args.master)
    use_utc(spark)
    args.run(spark, args)

