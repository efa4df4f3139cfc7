"""Plain-Python versions of the jobs' rules, to check the Spark jobs against.

They read the same Parquet tables with pyarrow and follow the rules row by
row, with no Spark involved.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import unicodedata
from collections import Counter

import pyarrow.parquet as pq

UTC = dt.timezone.utc
EPOCH = dt.datetime(1970, 1, 1, tzinfo=UTC)
WINDOW_US = 30_000_000


def rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def is_white_space(ch: str) -> bool:
    return ("\t" <= ch <= "\r" or ch == "\x85"
            or unicodedata.category(ch) in ("Zs", "Zl", "Zp"))


def strip_bom(text: str) -> str:
    return text[1:] if text.startswith("﻿") else text


def lines_of(content: str) -> list[str]:
    body = strip_bom(content)
    if body == "":
        return []
    body = re.sub(r"(\r\n|\r|\n)\Z", "", body)
    return re.split(r"\r\n|\r|\n", body)


def white_space_tokens(text: str) -> list[str]:
    tokens, current = [], []
    for ch in strip_bom(text):
        if is_white_space(ch):
            if current:
                tokens.append("".join(current))
                current = []
        else:
            current.append(ch)
    if current:
        tokens.append("".join(current))
    return tokens


def word_count(files: list[dict]) -> Counter:
    counts = Counter()
    for f in files:
        for line in lines_of(f["content"]):
            counts.update(line.split(" "))
    return counts


def any_space_count(files: list[dict]) -> Counter:
    counts = Counter()
    for f in files:
        counts.update(white_space_tokens(f["content"]))
    return counts


def utc(t: dt.datetime) -> dt.datetime:
    return t.astimezone(UTC) if t.tzinfo else t.replace(tzinfo=UTC)


def second_key(t: dt.datetime) -> bytes:
    return (utc(t).strftime("%Y-%m-%d %H:%M:%S") + "Z").encode()


def decode(b: bytes | None) -> str | None:
    return None if b is None else b.decode("utf-8", "replace")


def is_valid(b: bytes) -> bool:
    try:
        b.decode("utf-8")
        return True
    except UnicodeDecodeError:
        return False


def distinct_messages(log: list[dict]) -> list[dict]:
    seen = {}
    for r in log:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def window_start(t: dt.datetime) -> dt.datetime:
    us = (utc(t) - EPOCH) // dt.timedelta(microseconds=1)
    return EPOCH + dt.timedelta(microseconds=(us // WINDOW_US) * WINDOW_US)


def window_counts(items) -> Counter:
    """items: (key, time) pairs; returns Counter of (key, window_start)."""
    return Counter((k, window_start(t)) for k, t in items)


def closing_watermark(times) -> dt.datetime:
    """Greatest time cut to milliseconds, minus one minute."""
    top = utc(max(times))
    top = top.replace(microsecond=top.microsecond // 1000 * 1000)
    return top - dt.timedelta(minutes=1)


def closed(counts: Counter, watermark: dt.datetime) -> Counter:
    return Counter({k: v for k, v in counts.items()
                    if k[1] + dt.timedelta(seconds=30) <= watermark})


# Telemetry ------------------------------------------------------------------

READING_FIELDS = ["DeviceId", "LocalStamp", "Torque", "Power", "Pressure",
                  "Temperature", "Velocity"]
_STAMP = re.compile(r"^\d{4}-\d{2}-\d{2}"
                    r"(T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?)?$")


def parse_reading(value: bytes | None):
    """(fields, malformed, reject reason) of one telemetry payload."""
    out = {f: None for f in READING_FIELDS}
    if value is None:
        return out, False, "null_payload"
    if len(value) == 0:
        return out, False, "empty_payload"
    text = decode(value)
    invalid = not is_valid(value)
    try:
        obj = json.loads(text)
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return out, True, "invalid_utf8" if invalid else "not_json_object"
    bad = False
    for name in READING_FIELDS:
        v = obj.get(name)
        if v is None:
            continue
        if name == "DeviceId":
            if isinstance(v, str):
                out[name] = v
            else:
                bad = True
        elif name == "LocalStamp":
            ok = isinstance(v, str) and _STAMP.match(v)
            if ok:
                try:
                    out[name] = dt.date.fromisoformat(v[:10])
                except ValueError:
                    ok = False
            bad = bad or not ok
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            out[name] = float(v)
        else:
            bad = True
    reason = "invalid_utf8" if invalid else ("bad_field" if bad else None)
    return out, bad, reason


# Gateway --------------------------------------------------------------------

_TIME = (r"^(\d{4})-(\d{2})-(\d{2})(?:%s([01]\d|2[0-3]):([0-5]\d):([0-5]\d)"
         r"(?:\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?)?$")


def parse_record_time(text: str, sep: str):
    m = re.match(_TIME % sep, text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        t = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0),
                        int((frac or "").ljust(6, "0") or 0), tzinfo=UTC)
    except ValueError:
        return None
    if zone and zone != "Z":
        hours, minutes = int(zone[1:3]), int(zone[4:6])
        # Offsets run from -18:00 to +18:00 with minutes below 60.
        if minutes > 59 or hours * 60 + minutes > 18 * 60:
            return None
        sign = 1 if zone[0] == "+" else -1
        t -= sign * dt.timedelta(hours=hours, minutes=minutes)
    return t


def gateway_records(content: str, by_line: bool) -> list[str]:
    if not by_line:
        return white_space_tokens(content)
    out = []
    for line in lines_of(content):
        start, end = 0, len(line)
        while start < end and is_white_space(line[start]):
            start += 1
        while end > start and is_white_space(line[end - 1]):
            end -= 1
        if end > start:
            out.append(line[start:end])
    return out


def iso_text(t: dt.datetime) -> str:
    frac = f"{t.microsecond:06d}".rstrip("0")
    return t.strftime("%Y-%m-%dT%H:%M:%S") + ("." + frac if frac else "")


def gateway(files: list[dict], by_line: bool = False):
    """(messages, rejects) keyed by (path, arrived, record_no)."""
    messages, rejects = {}, {}
    for f in files:
        if not f["path"].endswith(".csv"):
            continue
        for i, rec in enumerate(gateway_records(f["content"], by_line), 1):
            key = (f["path"], utc(f["arrived"]), i)
            if "," not in rec:
                rejects[key] = (rec, "missing_value")
                continue
            parts = rec.split(",")
            t = parse_record_time(parts[0], "[T ]" if by_line else "T")
            if t is None:
                rejects[key] = (rec, "bad_timestamp")
                continue
            messages[key] = (t, parts[1], {"timestamp": iso_text(t), "value": parts[1]})
    return messages, rejects
