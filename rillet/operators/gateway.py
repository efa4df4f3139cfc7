"""The folder gateway: CSV records of dropped files become JSON messages.

Only files whose path ends in ``.csv`` are read. Each file is cut into
records; a record becomes one message ``{"timestamp": <UTC time>, "value":
<value as written>}`` or, when it cannot, a reject with its reason. Every
record of every file ends up in exactly one of the two outputs, so a bad
record never stops the gateway.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.functions import codec
from rillet.functions import gateway as gw

WHITE_SPACE = "white_space"
LINE = "line"

FILE_COLUMNS = ["source_file", "arrived"]
MESSAGE_COLUMNS = FILE_COLUMNS + ["record_no", "timestamp", "value", "payload"]
REJECT_COLUMNS = FILE_COLUMNS + ["record_no", "record", "reason"]


def csv_files(files: DataFrame, path_col: str = "path") -> DataFrame:
    """Files the gateway reads: paths ending in ``.csv`` (case matters)."""
    return files.filter(F.col(path_col).endswith(".csv"))


def records(files: DataFrame, record_sep: str = WHITE_SPACE,
            path_col: str = "path", time_col: str = "arrived",
            content_col: str = "content") -> DataFrame:
    """One row per record: ``source_file, arrived, record_no, record``.

    ``record_sep='white_space'`` (the default) cuts at every run of white
    space; ``'line'`` cuts at line breaks only, so a record time may hold a
    space.
    """
    content = F.col(content_col)
    cut = (gw.records_by_line(content) if record_sep == LINE
           else gw.records_by_white_space(content))
    return csv_files(files, path_col).select(
        F.col(path_col).alias("source_file"),
        F.col(time_col).alias("arrived"),
        F.posexplode(cut).alias("pos", "record"),
    ).select(*FILE_COLUMNS, (F.col("pos") + 1).cast("int").alias("record_no"),
             "record")


def classify_records(recs: DataFrame, record_sep: str = WHITE_SPACE) -> DataFrame:
    """Records with their UTC time, value, JSON payload and reject reason.

    One pass feeds both the messages and the rejects.
    """
    pattern = gw.TIME_WITH_T_OR_SPACE if record_sep == LINE else gw.TIME_WITH_T
    record = F.col("record")
    has_comma = F.instr(record, ",") > 0
    parsed = recs.select(
        "*",
        gw.parse_record_time(gw.time_field(record), pattern).alias("timestamp"),
        gw.value_field(record).alias("value"),
    )
    reason = (F.when(~has_comma, F.lit(gw.MISSING_VALUE))
              .when(F.col("timestamp").isNull(), F.lit(gw.BAD_TIMESTAMP)))
    return parsed.select(
        "*", reason.alias("reason"),
        F.when(reason.isNull(),
               gw.payload_json(F.col("timestamp"), F.col("value"))).alias("payload"),
    )


def accepted(classified: DataFrame) -> DataFrame:
    """Records that became messages."""
    return classified.filter(F.col("reason").isNull()).select(*MESSAGE_COLUMNS)


def rejected(classified: DataFrame) -> DataFrame:
    """Records routed aside, with their text and reason."""
    return classified.filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def gateway_messages(files: DataFrame, record_sep: str = WHITE_SPACE) -> DataFrame:
    """Messages of every accepted record of the dropped ``.csv`` files."""
    return accepted(classify_records(records(files, record_sep), record_sep))


def gateway_rejects(files: DataFrame, record_sep: str = WHITE_SPACE) -> DataFrame:
    """Rejected records of the dropped ``.csv`` files with their reason."""
    return rejected(classify_records(records(files, record_sep), record_sep))


def outbound(messages: DataFrame) -> DataFrame:
    """Messages ready to send: the payload as UTF-8 bytes, keyed by UTC second."""
    return messages.select(
        codec.second_key_bytes("timestamp").alias("key"),
        codec.encode_utf8("payload").alias("value"),
    )
