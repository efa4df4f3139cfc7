"""Schemas of the inputs and outputs.

The envelope is the row shape of Spark's Kafka source. Topic logs landed as
Parquet keep that shape, so the same transforms read a live topic or a
landed copy of one.
"""

from __future__ import annotations

from pyspark.sql import types as T

ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Columns that identify one message of a topic.
MESSAGE_ID = ["topic", "partition", "offset"]

# The reading a roller-line device sends as one JSON object per message.
READING_FIELDS = ["DeviceId", "LocalStamp", "Torque", "Power", "Pressure",
                  "Temperature", "Velocity"]
MEASURES = ["Torque", "Power", "Pressure", "Temperature", "Velocity"]
READING = T.StructType([
    T.StructField("DeviceId", T.StringType()),
    T.StructField("LocalStamp", T.DateType()),
] + [T.StructField(m, T.DoubleType()) for m in MEASURES])

TEXT_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modified", T.TimestampType()),
    T.StructField("content", T.StringType()),
])

DROP_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("arrived", T.TimestampType()),
    T.StructField("content", T.StringType()),
])

CONSUMER_COMMITS = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("commit_time", T.TimestampType()),
    T.StructField("member", T.StringType()),
    T.StructField("metadata", T.StringType()),
])

POSITIONS = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("commit_time", T.TimestampType()),
])


DEVICE_STATE = T.StructType([
    T.StructField("DeviceId", T.StringType()),
    T.StructField("measure", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("timestamp", T.TimestampType()),
])

# Records of a gateway; record_no 0 stands for the file itself.
FILE_RECORDS = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("record_no", T.IntegerType()),
    T.StructField("arrived", T.TimestampType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("value", T.StringType()),
])


def window_counts_schema(key: str, key_type: T.DataType) -> T.StructType:
    """Schema of a windowed count keyed by one column."""
    return T.StructType([
        T.StructField(key, key_type),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("count", T.LongType()),
    ])
