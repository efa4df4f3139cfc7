"""Column expressions of the CSV gateway.

Dropped files hold headerless ``timestamp,value`` records. These expressions
cut a file into records, split a record into its time and value, read the
time as ISO 8601 (converted to UTC) and build the JSON message.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rillet.functions import text as text_fn

MISSING_VALUE = "missing_value"
BAD_TIMESTAMP = "bad_timestamp"

# An ISO 8601 record time: a date, optionally a time of day with up to six
# fraction digits, and optionally Z or an offset. Groups: year, month, day,
# hour, minute, second, fraction, zone. The separator class is filled in.
_TIME_PATTERN = (r"^(\d{{4}})-(\d{{2}})-(\d{{2}})"
                 r"(?:{sep}([01]\d|2[0-3]):([0-5]\d):([0-5]\d)(?:\.(\d{{1,6}}))?"
                 r"(Z|[+-]\d{{2}}:\d{{2}})?)?\z")
TIME_WITH_T = _TIME_PATTERN.format(sep="T")
TIME_WITH_T_OR_SPACE = _TIME_PATTERN.format(sep="[T ]")


def records_by_white_space(content: Column) -> Column:
    """A file's records: maximal runs without white space, leading BOM dropped."""
    return text_fn.split_on_white_space(content)


def _trim_white_space(s: Column) -> Column:
    ws = text_fn.WHITE_SPACE_RUN
    return F.regexp_replace(s, rf"\A{ws}|{ws}\z", "")


def records_by_line(content: Column) -> Column:
    """A file's records when only line breaks separate them.

    Each line loses surrounding white space and blank lines are skipped.
    """
    lines = F.transform(text_fn.split_lines(content), _trim_white_space)
    return F.filter(lines, lambda line: line != "")


def time_field(record: Column) -> Column:
    """Text before the first comma."""
    return F.substring_index(record, ",", 1)


def value_field(record: Column) -> Column:
    """Text between the first and second comma (null when there is no comma)."""
    return F.get(F.split(record, ",", -1), 1)


def parse_record_time(time_text: Column, pattern: str = TIME_WITH_T) -> Column:
    """The UTC time of an ISO 8601 record time, or null when it is not valid.

    A time without a zone is UTC; offsets are converted. Dates and clock
    values are checked, so 2026-02-30 or 24:00:00 give null.
    """
    def group(i: int) -> Column:
        return F.regexp_extract(time_text, pattern, i)

    matches = time_text.rlike(pattern)
    has_clock = group(4) != ""
    seconds = F.when(has_clock, F.concat(group(6), F.lit("."),
                                         F.rpad(group(7), 6, "0")))
    zone = group(8)
    tz = F.when((zone == "") | (zone == "Z"), F.lit("UTC")).otherwise(zone)
    made = F.try_make_timestamp(
        group(1).cast("int"), group(2).cast("int"), group(3).cast("int"),
        F.when(has_clock, group(4).cast("int")).otherwise(F.lit(0)),
        F.when(has_clock, group(5).cast("int")).otherwise(F.lit(0)),
        F.coalesce(seconds, F.lit("0")).cast("decimal(8,6)"),
        tz,
    )
    return F.when(matches, made)


def iso_utc_text(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` plus the fraction without trailing zeros, no zone."""
    fraction = F.regexp_replace(F.date_format(ts, ".SSSSSS"), r"\.?0+$", "")
    return F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"), fraction)


def payload_json(ts: Column, value: Column) -> Column:
    """The outbound message: a JSON object with string members timestamp and value."""
    return F.to_json(F.struct(iso_utc_text(ts).alias("timestamp"),
                              value.alias("value")))
