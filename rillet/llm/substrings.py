"""Removal of every long byte string that occurs more than once in a corpus.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts anywhere
else, in the same document or another. Suffix arrays find these strings:

1. Every string of ``LENGTH`` bytes has an anchor, chosen by its content alone:
   the ``ANCHOR`` bytes in it with the smallest hash. Equal strings have equal
   anchors, so only what surrounds a repeated anchor can repeat.
2. The surroundings of anchors with equal bytes meet in one task, equal
   surroundings once, with their number. There the anchor is one symbol. The
   suffix array of these short texts puts equal strings side by side. An anchor
   with a hundred thousand different surroundings is compared string by string instead: its
   surroundings meet once for every string of ``LENGTH`` bytes that they hold, so what
   is shuffled grows in proportion to them.
3. What was found applies to all places with the same surroundings, and goes
   back to the documents as spans.

Which anchors repeat is told to the tasks by a bitmap of 16 to 64 MB, as large as their
number asks for. It only spares the shuffle most others; a join afterwards decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.frames import partitions, texts, written
from rillet.llm.suffix_sort import suffix_array
from rillet.sources.tables import read_table

LENGTH = 200
ANCHOR = 150
#: Different surroundings of one anchor that meet as a whole at most.
SURROUNDINGS = 2048
#: Bytes that are searched for anchors at a time.
BLOCK = 1 << 18
#: Least and most 64-bit words of a bitmap, as powers of two: 16 and 64 MB.
WORDS = 21, 23
#: Symbols that a suffix array holds before the next one begins.
SYMBOLS = 20_000
_BASE = 0x9E3779B97F4A7C15
_POWERS = np.cumprod(np.r_[np.uint64(1), np.full(BLOCK + 2 * LENGTH, _BASE, np.uint64)])
_INVERSE = np.cumprod(np.r_[np.uint64(1), np.full(BLOCK + 2 * LENGTH, pow(_BASE, -1, 2**64), np.uint64)])


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _changes(values: np.ndarray) -> np.ndarray:
    """Where a value differs from the one before it; the first always does."""
    new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return new


class _Hashes:
    """Hashes of all substrings of an array, from running sums."""

    def __init__(self, symbols: np.ndarray):
        terms = (symbols.astype(np.uint64) + np.uint64(1)) * _POWERS[:len(symbols)]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])

    def all(self, length: int) -> np.ndarray:
        starts = len(self.sums) - length
        return _mixed((self.sums[length:] - self.sums[:-length]) * _INVERSE[:starts])

    def some(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[stop] - self.sums[start]) * _INVERSE[start] + (stop - start).astype(np.uint64))


def anchors(data: np.ndarray, contexts: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Position, hash and hash of the surroundings of all anchors of a text's bytes.

    The surroundings reach as far as a string of ``LENGTH`` bytes with the anchor can.
    Without ``contexts`` their hashes are left out, and the last array is that of the anchors.
    """
    found = []
    around = LENGTH - ANCHOR
    for start in range(0, len(data) - LENGTH + 1, BLOCK):
        stop = min(start + BLOCK + LENGTH - 1, len(data))
        low = max(0, start - around)
        hashes = _Hashes(data[low:min(stop + around, len(data))])
        own = hashes.all(ANCHOR)[start - low:stop - low - ANCHOR + 1]
        ranked = (own & np.uint64(0xFFFFFFFFFFF00000)) | np.arange(len(own), dtype=np.uint64)
        width = 1
        while width <= around:
            step = min(width, around + 1 - width)
            ranked = np.minimum(ranked[:-step], ranked[step:])
            width += step
        at = (ranked & np.uint64(0xFFFFF)).astype(np.int64)
        at = at[_changes(at)]
        place = at + start
        if not contexts:
            found.append((place, own[at], own[at]))
            continue
        left, right = np.maximum(place - around, 0), np.minimum(place + LENGTH, len(data))
        found.append((place, own[at], hashes.some(left - low, right - low) + _mixed((place - left).astype(np.uint64))))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    if len(found) == 1:
        return found[0]
    place, key, context = (np.concatenate(x) for x in zip(*found))
    once = _changes(place)  # blocks may share an anchor
    return place[once], key[once], context[once]


def _bitmap(values: DataFrame) -> np.ndarray:
    """A bit for every value of the only column of a written table."""
    name = values.columns[0]
    size = 1 << min(WORDS[1], max(WORDS[0], values.count().bit_length() - 2))
    words = values.groupBy(F.col(name).bitwiseAND(size - 1).alias("word")).agg(F.bit_or(F.expr(
        f"shiftleft(1L, cast(shiftright({name}, 24) & 63 as int))")).alias("bits")).toArrow()
    bitmap = np.zeros(size, np.uint64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return bitmap


def _in(bitmap: np.ndarray, values: np.ndarray) -> np.ndarray:
    words = bitmap[(values & np.uint64(len(bitmap) - 1)).astype(np.int64)]
    return (words >> ((values >> np.uint64(24)) & np.uint64(63))) & np.uint64(1) == 1


def _places(ids: np.ndarray, batch: pa.RecordBatch, contexts: bool = True) -> Iterator[tuple]:
    """For each text: row number, bytes, and place, key, context and own hash of its anchors.

    Without ``contexts`` only the first four are of use.
    """
    marks = _mixed(ids.astype(np.int64).view(np.uint64))
    for row, text in enumerate(batch["text"]):
        data = np.frombuffer(text.as_buffer(), np.uint8) if len(text.as_buffer()) else np.zeros(0, np.uint8)
        place, key, context = anchors(data, contexts)
        own = _mixed(context ^ _mixed(place.astype(np.uint64) + marks[row])) if contexts else key
        yield row, data, place, key, context, own


def _scan(docs: DataFrame, fields: str, columns, contexts: bool = True) -> DataFrame:
    """Rows that ``columns`` makes of the anchors of each text."""
    names = [f.split()[0] for f in fields.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                ids = batch["doc_id"].fill_null(-1).to_numpy()
                parts = [columns(ids[row], *rest) for row, *rest in _places(ids, batch, contexts)]
                yield pa.RecordBatch.from_arrays(
                    [pa.concat_arrays([pa.array(p.view(np.int64) if isinstance(p, np.ndarray) else p) for p in part])
                     if not isinstance(part[0], np.ndarray) else pa.array(np.concatenate(part).view(np.int64))
                     for part in zip(*parts)], names)

    return docs.mapInArrow(run, fields)


def _repeats(keys: np.ndarray, left: list[bytes], right: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """How far before and after each anchor repeated strings reach; 0 and 0 if none does.

    ``left`` and ``right`` are the bytes around the anchors, ``keys`` tells which anchors are equal.
    """
    n_left, n_right = (np.array([len(x) for x in side]) for side in (left, right))
    ends = np.cumsum(n_left + n_right + 2)
    middle = ends - n_right - 2
    symbols = np.frombuffer(b"".join(b for pair in zip(left, right) for b in (pair[0], b"\0", pair[1], b"\0")),
                            np.uint8).astype(np.int64) + 1
    symbols[middle] = 257 + np.unique(keys, return_inverse=True)[1]
    symbols[ends - 1] = 0
    order = suffix_array(symbols)
    span = LENGTH - ANCHOR + 1
    text = np.searchsorted(ends, order, "right")
    whole = (order <= middle[text]) & (order + span < ends[text])
    order, text = order[whole], text[whole]
    same = np.ones(max(len(order) - 1, 0), bool)
    for i in range(span):
        same[same] = symbols[order[:-1][same] + i] == symbols[order[1:][same] + i]
    repeated = np.r_[same, False] | np.r_[False, same] if len(order) else np.zeros(0, bool)
    back, text = (middle[text] - order)[repeated], text[repeated]
    before, after = np.full(len(keys), -1), np.full(len(keys), LENGTH + 1)
    np.maximum.at(before, text, back)
    np.minimum.at(after, text, back)
    return np.maximum(before, 0), np.where(before < 0, 0, LENGTH - after)


def _cells(surroundings: DataFrame) -> DataFrame:
    """``cell, own, left, right, alike``: surroundings that share a string of ``LENGTH`` bytes share a cell.

    A cell holds all surroundings of an anchor or, of one with more than ``SURROUNDINGS``, two
    parts of them, so that any two parts meet. Where that would take more copies of each than it
    holds strings, a cell holds those with the same string around the anchor (``alike``), cut to it.
    """
    around, left, right = LENGTH - ANCHOR, F.octet_length("left"), F.octet_length("right")
    parts = F.ceil(F.col("kinds") / SURROUNDINGS)
    # How many bytes before the anchor each string has, or below 0 the part to meet.
    before = F.when(parts <= around + 1, F.sequence(-parts, F.lit(-1).cast("long"))).when(left + right >= around, F.sequence(
        F.greatest(F.lit(0), around - right), F.least(F.lit(around), left)).cast("array<long>"))
    spread = surroundings.select("key", "own", "left", "right", (-F.pmod(F.xxhash64("own"), parts) - 1).alias("part"),
                                 F.explode(before).alias("before"))
    cut = spread.select(
        "key", "own", "part", "before", F.expr(
            "if(before < 0, left, substring(left, cast(octet_length(left) - before + 1 as int), cast(before as int)))").alias("left"),
        F.expr(f"if(before < 0, right, substring(right, 1, cast({around} - before as int)))").alias("right"))
    met = F.xxhash64("key", F.least("part", "before"), F.greatest("part", "before"))
    return cut.select(F.when(F.col("before") < 0, met).otherwise(F.xxhash64("key", "before", "left", "right")).alias("cell"),
                      "own", "left", "right", (F.col("before") >= 0).alias("alike"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (first and end byte of each) of repeated strings.

    ``docs`` has ``doc_id`` and ``text``; spans may overlap.
    """
    spark = docs.sparkSession
    around = LENGTH - ANCHOR
    keys = _scan(docs, "key long", lambda i, data, at, key, context, own: (key,), contexts=False)
    seen = spark.sparkContext.broadcast(_bitmap(written(
        keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"), "repeated-anchors")))

    def hits(doc_id, data, at, key, context, own):
        near = _in(seen.value, key)
        return key[near], context[near], own[near], np.full(near.sum(), doc_id), at[near]

    places = written(_scan(docs, "key long, context long, own long, doc_id long, at long", hits), "anchors")
    kinds = places.groupBy("key", "context").agg(F.count("*").alias("n"), F.min("own").alias("own"))
    several = kinds.groupBy("key").agg(F.count("*").alias("kinds")).where("kinds > 1")
    compared = written(kinds.join(several, "key").select("key", "own", "kinds"), "surroundings")
    chosen = spark.sparkContext.broadcast(_bitmap(compared.select("own")))

    def surroundings(doc_id, data, at, key, context, own):
        near = _in(chosen.value, own)
        at, raw = at[near], data.tobytes()
        return (own[near], pa.array([raw[max(0, i - around):i] for i in at], pa.binary()),
                pa.array([raw[i + ANCHOR:i + LENGTH] for i in at], pa.binary()))

    shown = _scan(docs, "own long, left binary, right binary", surroundings)
    met = _cells(compared.join(shown, "own"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("cell", "own", "left", "right", "alike"))):
                if len(waiting) * 2 * around > SYMBOLS and (row[0] != waiting[-1][0] or row[4]):
                    yield result(waiting)
                    # Strings that are all alike need only one other beside them.
                    waiting = waiting[-1:] if row[0] == waiting[-1][0] else []
                waiting.append(row)
        if waiting:
            yield result(waiting)

    def result(rows: list[tuple]) -> pa.RecordBatch:
        cell, own, left, right, _ = zip(*rows)
        before, after = _repeats(np.array(cell), left, right)
        return pa.RecordBatch.from_arrays(
            [pa.array(own, pa.int64()), pa.array(before, pa.int64()), pa.array(after, pa.int64())],
            ["own", "before", "after"])

    reach = (met.repartition(partitions(spark), "cell").sortWithinPartitions("cell")
             .mapInArrow(compare, "own long, before long, after long").where("after > 0")
             .groupBy("own").agg(F.max("before").alias("before"), F.max("after").alias("after")))
    copies = F.col("n") > 1  # equal surroundings repeat as a whole
    found = kinds.join(reach, "own", "left").where(copies | F.col("after").isNotNull()).select(
        "key", "context", F.when(copies, around).otherwise(F.col("before")).alias("before"),
        F.when(copies, LENGTH).otherwise(F.col("after")).alias("after"))
    return places.join(found, ["key", "context"]).groupBy("doc_id").agg(F.collect_list(F.struct(
        (F.col("at") - F.col("before")).alias("first"), (F.col("at") + F.col("after")).alias("end"))).alias("spans"))


def union(first: np.ndarray, end: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Spans cut to the text's length and merged where they touch, in order."""
    merged: list[tuple[int, int]] = []
    for a, b in sorted(zip(np.maximum(first, 0).tolist(), np.minimum(end, length).tolist())):
        if merged and a <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(b, merged[-1][1]))
        elif a < b:
            merged.append((a, b))
    return merged


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, kept`` (the remaining bytes) and ``removed`` (spans) of every row.

    Null texts are empty. Text without an id counts as another occurrence but is never cut.
    """
    own = texts(docs, id_col, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, sizes = [], [], []
            for text, spans in zip(batch["text"], batch["spans"]):
                data = text.as_buffer().to_pybytes()
                cuts = []
                if spans.is_valid:
                    both = spans.values.flatten()
                    cuts = union(both[0].to_numpy(), both[1].to_numpy(), len(data))
                edges = [0, *(x for cut in cuts for x in cut), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append([{"first": a, "end": b} for a, b in cuts])
                sizes.append(len(data))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(kept, pa.binary()),
                 pa.array(removed, pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())])))],
                ["doc_id", "n_bytes", "kept", "removed"])

    return own.join(repeated_spans(own), "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        run, "doc_id long, n_bytes long, kept binary, removed array<struct<first: long, end: long>>")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document, as a digest, and how much was removed."""
    return remove_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
