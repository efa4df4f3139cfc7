"""Column expressions that cut text into lines and tokens.

All of them are built-in Spark expressions (Java regular expressions), so
they run inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A line break: CRLF, LF or CR.
LINE_BREAK = r"\r\n|\r|\n"

# White space for the any-space tokenizer and the CSV gateway: U+0009 to
# U+000D, U+0085 and every Unicode space, line or paragraph separator
# (general categories Zs, Zl, Zp, so U+00A0, U+2003 and U+3000 too).
WHITE_SPACE_CHAR = r"[\t-\r\x{85}\p{Z}]"
WHITE_SPACE_RUN = WHITE_SPACE_CHAR + "+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_bom(text: Column | str) -> Column:
    """Drops one byte-order mark (U+FEFF) at the very start of a text."""
    return F.regexp_replace(_col(text), r"^\x{FEFF}", "")


def split_lines(text: Column | str) -> Column:
    """The lines of a file's text, as a text scan reads them.

    A leading byte-order mark is dropped, lines end at CRLF, LF or CR, a break
    at the very end does not start another line and an empty text has no
    lines. Nothing else changes: spaces, tabs and empty lines are kept.
    """
    body = strip_bom(text)
    last_break_dropped = F.regexp_replace(body, r"(?:\r\n|\r|\n)\z", "")
    return (F.when(body == "", F.array().cast("array<string>"))
            .otherwise(F.split(last_break_dropped, LINE_BREAK, -1)))


def split_on_space(line: Column | str) -> Column:
    """Tokens of a line split at every U+0020 and only there.

    A line with k spaces gives k + 1 tokens, so empty tokens are kept; tabs
    and other white space stay inside tokens.
    """
    return F.split(_col(line), " ", -1)


def split_on_white_space(text: Column | str) -> Column:
    """The maximal runs of non-white-space characters of a text.

    A leading byte-order mark is dropped first. No token is empty, so a
    text's tokens do not depend on its line-break style.
    """
    parts = F.split(strip_bom(text), WHITE_SPACE_RUN, -1)
    return F.filter(parts, lambda t: t != "")
