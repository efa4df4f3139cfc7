"""Decoding and encoding of topic messages.

A message is identified by ``(topic, partition, offset)``. A landed copy of a
topic may hold the same message more than once (a replayed range), so
:func:`distinct_messages` keeps one row per id. Retries that the producer
appended at other offsets are different messages and are all kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet import schemas
from rillet.functions import codec


def distinct_messages(envelope: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per message id, with the id and the given envelope columns.

    Copies of a replayed range are identical rows, so de-duplicating whole
    projected rows keeps one row per ``(topic, partition, offset)``. Grouping
    on the rows themselves plans as a hash aggregate (binary payloads cannot
    sit in an aggregation buffer), and its shuffle is keyed on the whole row,
    so it spreads evenly even when one Kafka partition is hot; copies that meet
    in one task are dropped before the shuffle by the partial aggregate.
    """
    keep = [c for c in (columns or envelope.columns) if c not in schemas.MESSAGE_ID]
    return envelope.select(*schemas.MESSAGE_ID, *keep).distinct()


def without_retries(envelope: DataFrame) -> DataFrame:
    """``topic, key, value, timestamp`` without the copies that producer retries stored.

    A retry stores a message again at another offset, maybe in another partition, so rows
    of a topic with equal bytes and record time are one message. Copies meet in
    each task before the shuffle, which is keyed on the whole row.
    """
    return envelope.select("topic", "key", "value", "timestamp").distinct()


def decode_messages(envelope: DataFrame) -> DataFrame:
    """Topic messages as text: ``topic, partition, offset, value, error``.

    ``value`` is the UTF-8 text of the payload with bad bytes shown as U+FFFD
    (null stays null, nothing is trimmed); ``error`` is ``'invalid_utf8'``
    when the payload bytes were not valid UTF-8.
    """
    return envelope.select(
        "topic", "partition", "offset",
        codec.decode_utf8("value").alias("value"),
        codec.utf8_error("value").alias("error"),
    )


def decoded_with_time(envelope: DataFrame) -> DataFrame:
    """Message ids, record time and decoded text: the input of windowed counts."""
    return envelope.select(
        "topic", "partition", "offset", "timestamp",
        codec.decode_utf8("value").alias("value"),
    )


def to_messages(df: DataFrame, value_col: str, time_col: str | None = None) -> DataFrame:
    """Rows of a table as messages: ``key, value`` bytes.

    The key is the UTC second of ``time_col`` (``yyyy-MM-dd HH:mm:ssZ``) and
    the value the UTF-8 text of ``value_col``; a null value stays null.
    Without a time column the key is the publishing time, which is the same
    for every row of a micro-batch, so all of its messages share one key (and
    one Kafka partition); pass a time column where that matters.
    """
    value = F.col(value_col)
    time = F.col(time_col) if time_col else F.current_timestamp()
    return df.select(
        codec.second_key_bytes(time).alias("key"),
        codec.encode_utf8(value.cast("string")).alias("value"),
    )


def republish(envelope: DataFrame) -> DataFrame:
    """Messages of a topic re-keyed by the UTC second of their record time.

    The value is the decoded payload encoded again, so bytes that were not
    valid UTF-8 arrive as U+FFFD. The stored key is not used.
    """
    decoded = distinct_messages(envelope, ["timestamp", "value"]).select(
        "timestamp", codec.decode_utf8("value").alias("text"))
    return to_messages(decoded, "text", "timestamp")
