"""Telemetry readings from a topic of JSON payloads.

``parse_readings`` keeps each message's record time next to its reading, so
the readings can be counted in event-time windows; ``reading_rejects`` routes
messages that cannot be read aside with the first reason that applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.functions import codec
from rillet.functions import telemetry as reading_fn
from rillet.operators.messages import distinct_messages
from rillet.schemas import MEASURES, READING_FIELDS

NULL_PAYLOAD = "null_payload"
EMPTY_PAYLOAD = "empty_payload"
INVALID_UTF8 = "invalid_utf8"
NOT_JSON_OBJECT = "not_json_object"
BAD_FIELD = "bad_field"

READING_COLUMNS = ["partition", "offset", "timestamp"] + READING_FIELDS


_SOURCE_COLUMNS = ["timestamp", "value"]


def _source(envelope: DataFrame, dedupe: bool) -> DataFrame:
    return (distinct_messages(envelope, _SOURCE_COLUMNS) if dedupe
            else envelope.select("topic", "partition", "offset", *_SOURCE_COLUMNS))


def _with_reading(envelope: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Adds the reading of each payload as a struct column ``r``.

    The payload is parsed once, in a generator, with the measures typed as
    DOUBLE and the two string members as VARIANT. The later projections hold
    only unconditional expressions, so each costly one (a kind check, a
    conversion, a pattern) runs once per message. A second, full parse runs
    only for the few records the typed parse marked corrupt, to tell a
    well-formed object with a member of the wrong kind from a broken text.
    """
    base = ["topic", "partition", "offset", "timestamp", *(keep or []),
            "payload_bytes", "payload"]
    payload = F.col("payload")
    corrupt = F.col(reading_fn.CORRUPT)
    decoded = envelope.select(
        "topic", "partition", "offset", "timestamp", *(keep or []),
        F.col("value").alias("payload_bytes"),
        codec.decode_utf8("value").alias("payload"),
    )
    parsed = decoded.select("*", reading_fn.members_as_columns(payload))
    kinds = parsed.select(
        *base, *MEASURES, "DeviceId", "LocalStamp",
        corrupt.isNotNull().alias("_corrupt"),
        (reading_fn.is_braced(payload)
         & reading_fn.has_no_trailing_text(payload)).alias("_braced"),
        reading_fn.member_kind(F.col("DeviceId")).alias("_kind_device"),
        reading_fn.member_kind(F.col("LocalStamp")).alias("_kind_stamp"),
    )
    device_kind, stamp_kind = F.col("_kind_device"), F.col("_kind_stamp")
    # A corrupt record is still an object when the whole text parses: then a
    # measure held a value of the wrong kind. Only those records are parsed again.
    well_formed = ~F.col("_corrupt") | F.when(F.col("_corrupt"), reading_fn.is_json_text(payload))
    typed = kinds.select(
        *base, *MEASURES,
        F.coalesce(F.col("_braced") & well_formed, F.lit(False)).alias("_object"),
        F.col("_corrupt"),
        reading_fn.string_value(F.col("DeviceId"), device_kind).alias("DeviceId"),
        reading_fn.string_value(F.col("LocalStamp"), stamp_kind).alias("_stamp_text"),
        (reading_fn.is_wrong_string_kind(device_kind)
         | reading_fn.is_wrong_string_kind(stamp_kind)).alias("_wrong_kind"),
    )
    dated = typed.select("*", reading_fn.stamp_date(F.col("_stamp_text")).alias("_stamp"))

    is_object = F.col("_object")
    has_text = payload.isNotNull() & (payload != "")
    bad_stamp = F.col("_stamp_text").isNotNull() & F.col("_stamp").isNull()
    bad_field = is_object & (F.col("_corrupt") | F.col("_wrong_kind") | bad_stamp)
    not_object = has_text & ~is_object
    values = {"DeviceId": F.col("DeviceId"), "LocalStamp": F.col("_stamp"),
              **{m: F.col(m) for m in MEASURES}}
    return dated.select(
        *base,
        F.struct(
            *[F.when(is_object, values[name]).alias(name) for name in READING_FIELDS],
            (not_object | bad_field).alias("malformed"),
            not_object.alias("not_object"),
            bad_field.alias("bad_field"),
        ).alias("r"),
    )


def _evaluated_once(df: DataFrame) -> DataFrame:
    """The same rows, passed through a one-row generator.

    Filters on the result then stay above it: without it the optimizer would
    rewrite a filter on a derived column into the expressions that derive it,
    evaluating them again below the projection.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def parse_readings(envelope: DataFrame, dedupe: bool = True) -> DataFrame:
    """One reading per message: ``partition, offset, timestamp``, the seven
    reading fields and ``malformed``.
    """
    return _with_reading(_source(envelope, dedupe)).select(
        "partition", "offset", "timestamp",
        *[F.col(f"r.{name}").alias(name) for name in READING_FIELDS],
        F.col("r.malformed").alias("malformed"),
    )


def reject_reason(payload_bytes, payload, r) -> F.Column:
    """The first reason a message cannot be read as a reading, else null."""
    return (F.when(payload_bytes.isNull(), F.lit(NULL_PAYLOAD))
            .when(F.length(payload_bytes) == 0, F.lit(EMPTY_PAYLOAD))
            .when(~codec.is_valid_utf8(payload_bytes), F.lit(INVALID_UTF8))
            .when(r["not_object"], F.lit(NOT_JSON_OBJECT))
            .when(r["bad_field"], F.lit(BAD_FIELD)))


def classify_readings(envelope: DataFrame, dedupe: bool = True) -> DataFrame:
    """Readings with a ``reason`` column: null for good readings, else why not.

    One pass serves both the readings table and the quarantine.
    """
    with_r = _with_reading(_source(envelope, dedupe))
    return _evaluated_once(with_r.select(
        "partition", "offset", "timestamp",
        *[F.col(f"r.{name}").alias(name) for name in READING_FIELDS],
        reject_reason(F.col("payload_bytes"), F.col("payload"), F.col("r")).alias("reason"),
        "payload",
    ))


def good_readings(classified: DataFrame) -> DataFrame:
    """Readings that are not rejected, without the bookkeeping columns."""
    return classified.filter(F.col("reason").isNull()).select(*READING_COLUMNS)


def rejected_readings(classified: DataFrame) -> DataFrame:
    """The quarantine: ``partition, offset, timestamp, reason, payload``."""
    return classified.filter(F.col("reason").isNotNull()).select(
        "partition", "offset", "timestamp", "reason", "payload")


def reading_rejects(envelope: DataFrame, dedupe: bool = True) -> DataFrame:
    """Messages that cannot be read as a reading, with the first reason."""
    return rejected_readings(classify_readings(envelope, dedupe))


def reading_field(envelope: DataFrame, field: str, dedupe: bool = True,
                  keep: list[str] | None = None) -> DataFrame:
    """Message id, record time and one reading field, for windowed counts.

    ``keep`` names further input columns to carry along (such as a window).
    """
    extra = list(keep or [])
    if dedupe:
        source = distinct_messages(envelope, _SOURCE_COLUMNS + extra)
    else:
        source = envelope.select("topic", "partition", "offset", *_SOURCE_COLUMNS, *extra)
    return _with_reading(source, extra).select(
        "topic", "partition", "offset", "timestamp", *extra,
        F.col(f"r.{field}").alias(field))
