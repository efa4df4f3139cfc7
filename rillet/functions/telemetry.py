"""Column expressions for reading telemetry JSON against the declared schema.

A payload is one JSON object whose members ``DeviceId``, ``LocalStamp``,
``Torque``, ``Power``, ``Pressure``, ``Temperature`` and ``Velocity`` (exact
names) fill the reading; other members are ignored. A member of the wrong
kind (a quoted number, a number where a string belongs) yields null and marks
the payload malformed instead of being silently converted.

The measures are parsed as DOUBLE directly; the two string members are parsed
as VARIANT, which keeps the kind of their JSON value visible.
:mod:`rillet.operators.telemetry` assembles these expressions into a reading.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rillet.schemas import MEASURES

CORRUPT = "_corrupt_record"

# The parse: the two string members stay VARIANT so their JSON kind can be
# checked; the measures are read as DOUBLE straight away.
TYPED_DDL = ("DeviceId VARIANT, LocalStamp VARIANT, "
             + ", ".join(f"{name} DOUBLE" for name in MEASURES)
             + f", {CORRUPT} STRING")
# Quoted numbers, "NaN" included, are members of the wrong kind: the measure
# is null and the record is marked corrupt, while the other members are kept.
TYPED_OPTIONS = {"columnNameOfCorruptRecord": CORRUPT, "allowNonNumericNumbers": "false",
                 "allowSingleQuotes": "false"}

# JSON white space around a document that must be an object.
JSON_OBJECT_START = r"\A[ \t\n\r]*\{"
JSON_OBJECT_END = r"\}[ \t\n\r]*\z"

# LocalStamp: a date, alone or followed by T and a time of day.
LOCAL_STAMP = (r"\A\d{4}-\d{2}-\d{2}(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?"
               r"(Z|[+-]\d{2}(:?\d{2})?)?)?\z")


def parse_typed(text: Column) -> Column:
    """The declared members with the measures as DOUBLE and the strings as VARIANT.

    Undeclared members are skipped by the parser without being decoded.
    ``_corrupt_record`` is set when the text is not a JSON object or when a
    measure holds a value that is not a JSON number (that measure is null,
    the others are kept).
    """
    return F.from_json(text, TYPED_DDL, TYPED_OPTIONS)


def members_as_columns(text: Column) -> Column:
    """Generator that adds the typed members of each payload as columns.

    It yields exactly one row per input row. Parsing inside a generator makes
    the parse run once per message: the optimizer substitutes projected
    expressions into later filters and projections, which would otherwise
    repeat the JSON parse for every member a rule looks at.
    """
    return F.inline(F.array(parse_typed(text)))


def is_braced(text: Column) -> Column:
    """True when the text starts with ``{`` and ends with ``}`` (JSON white space aside)."""
    return text.rlike(JSON_OBJECT_START) & text.rlike(JSON_OBJECT_END)


def is_json_text(text: Column) -> Column:
    """True when the text starts with one well-formed JSON value.

    It is read for a member that no reading has, so nothing but its form can fail.
    """
    parsed = F.from_json(text, f"`_` STRING, {CORRUPT} STRING", TYPED_OPTIONS)
    return parsed[CORRUPT].isNull()


def has_no_trailing_text(text: Column) -> Column:
    """True unless text follows the first JSON value of a braced text.

    A parser stops after the first value of a document, so ``{"a":1} x}``
    would pass as an object. Inside an array a value must be followed by a
    comma or the closing bracket, so the text is checked as the first of two
    array elements, and as the only one: ``{"a":1},0],[{"b":2}`` closes the
    array itself. Text with trailing content ending in ``}`` holds at
    least two closing braces; texts with fewer skip the check.
    """
    closing = F.length(text) - F.length(F.replace(text, F.lit("}"), F.lit("")))
    alone = F.concat(F.lit("["), text, F.lit("]"))
    wrapped = F.concat(F.lit("["), text, F.lit(",0]"))
    return F.when(closing <= 1, F.lit(True)).otherwise(
        F.coalesce((F.json_array_length(wrapped) == 2)
                   & (F.json_array_length(alone) == 1), F.lit(False)))


def member_kind(member: Column) -> Column:
    """Type name of a VARIANT member's JSON value (STRING, BIGINT, DECIMAL(p,s),
    DOUBLE, BOOLEAN, OBJECT<...>, ARRAY<...>, or VOID for null); null when absent."""
    return F.schema_of_variant(member)


def is_present_kind(kind: Column) -> Column:
    """True when a member holds a non-null value."""
    return kind.isNotNull() & (kind != "VOID")


def string_value(member: Column, kind: Column) -> Column:
    """The text of a member that holds a JSON string (escapes resolved), else null."""
    return F.when(kind == "STRING", F.variant_get(member, "$", "string"))


def is_wrong_string_kind(kind: Column) -> Column:
    """True when a member that must be a string holds another kind of value."""
    return is_present_kind(kind) & (kind != "STRING")


def stamp_date(text: Column) -> Column:
    """The date a LocalStamp text starts with; null unless the whole text is a
    valid date, alone or followed by T and a time of day."""
    return F.when(text.rlike(LOCAL_STAMP),
                  F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))
