"""Column expressions for message payloads and keys.

Payloads travel as bytes. Decoding replaces each maximal ill-formed UTF-8
subsequence with one U+FFFD, so bad bytes never make a job fail and the text
stays comparable; a separate flag tells which payloads were not valid UTF-8.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Message keys carry the UTC second of a time, e.g. 2026-03-05 10:20:30Z.
SECOND_KEY_FORMAT = "yyyy-MM-dd HH:mm:ss'Z'"

INVALID_UTF8 = "invalid_utf8"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(payload: Column | str) -> Column:
    """UTF-8 text of a binary payload; bad bytes become U+FFFD, null stays null."""
    return F.make_valid_utf8(_col(payload).cast("string"))


def is_valid_utf8(payload: Column | str) -> Column:
    """True when the payload bytes are well-formed UTF-8 (null for null)."""
    return F.is_valid_utf8(_col(payload).cast("string"))


def utf8_error(payload: Column | str) -> Column:
    """'invalid_utf8' for payloads that are not valid UTF-8, else null."""
    return F.when(~is_valid_utf8(payload), F.lit(INVALID_UTF8))


def encode_utf8(text: Column | str) -> Column:
    """The UTF-8 bytes of a text column; null stays null."""
    return _col(text).cast("binary")


def second_key(time: Column | str) -> Column:
    """Message key text: the UTC time cut to the second, ``yyyy-MM-dd HH:mm:ssZ``.

    The session time zone must be UTC (see ``rillet.session.use_utc``).
    """
    return F.date_format(_col(time), SECOND_KEY_FORMAT)


def second_key_bytes(time: Column | str) -> Column:
    """UTF-8 bytes of :func:`second_key`."""
    return encode_utf8(second_key(time))


def time_of_second_key(key: Column | str) -> Column:
    """The time a second key stands for, as a timestamp (null if unreadable)."""
    return F.try_to_timestamp(decode_utf8(key), F.lit(SECOND_KEY_FORMAT))
