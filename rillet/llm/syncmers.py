"""Document fingerprints from closed syncmers.

A k-mer (``KMER`` bytes in a row) is a closed syncmer if, of all the shorter
strings inside it, the one with the smallest hash lies at its start or end.
Whether a k-mer is chosen depends on nothing outside it, so a passage has the
same anchors in every document, at the same distances from each other.

A document's fingerprint keeps the smallest anchor hash in each of ``BINS``
classes; two documents are as alike as the share of classes in which they agree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm.frames import partitions, texts, written
from rillet.sources.tables import read_table

KMER = 16
INNER = 4
BINS = 64
_NONE = np.uint64(2**64 - 1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def anchors(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions and hashes of a text's closed syncmers, in order.

    A text shorter than a k-mer is one anchor; an empty text has none. A short
    text may have no closed syncmer: then its k-mer with the smallest hash is its anchor.
    """
    data = text.encode()
    if not data:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    data = data.ljust(KMER, b"\0")
    inner = np.ndarray(len(data) - INNER + 1, "<u4", data, strides=(1,)) * np.uint32(0x9E3779B1)
    inner ^= inner >> np.uint32(15)
    inner *= np.uint32(0x85EBCA77)
    span = KMER - INNER + 1
    least, width = inner, 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    at = np.flatnonzero((inner[:len(least)] == least) | (inner[span - 1:] == least))
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hashes(at: np.ndarray) -> np.ndarray:
        return _mixed(_mixed(words[at]) + words[at + KMER - 8])

    if not len(at):
        at = hashes(np.arange(len(least))).argmin(keepdims=True)
    return at, hashes(at)


def sketch(hashes: np.ndarray) -> np.ndarray:
    """The smallest hash of each class, or a mark where a class has none."""
    least = np.full(BINS, _NONE)
    np.minimum.at(least, (hashes % np.uint64(BINS)).astype(np.int64), hashes)
    return np.where(least == _NONE, 0xFFFF, (least >> np.uint64(8)) % np.uint64(0xFFFF)).astype(">u2")


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of classes in which two sketches agree, of those that either has."""
    used = (a != 0xFFFF) | (b != 0xFFFF)
    return float((a == b)[used].mean()) if used.any() else 1.0


def edited(text: str, following: str) -> str:
    """The text with its second half replaced by as much of the start of another."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


_FIELDS = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
           "edited_fingerprint string, near_edited double, near_next double")
_NAMES = [f.split()[0] for f in _FIELDS.split(", ")]


def _compared(doc_id: int | None, text: str, own: np.ndarray, following: str, other: np.ndarray) -> tuple:
    changed = edited(text, following)
    new = sketch(anchors(changed)[1])
    return (doc_id, len(text), hashlib.sha256(changed.encode()).hexdigest(), own.tobytes().hex(),
            new.tobytes().hex(), likeness(own, new), likeness(own, other))


def compare_with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every text, of its edited text, and how near each lies.

    The edited text ends with the start of the next document by ascending id;
    the last document's next is the first. Documents are sorted over many
    partitions; each compares neighbours as they pass, and only the first and
    last text of every partition are kept to be compared across partitions.
    Null texts are empty; rows without an id come first.
    """
    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last = TaskContext.get().partitionId(), None
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                own = sketch(anchors(text)[1])
                rows.append((*_compared(*last, text, own), None, None, None) if last else
                            (doc_id, *[None] * 6, part, True, text))
                last = (doc_id, text, own)
            yield _batch(rows, [*_NAMES, "part", "first", "text"], schema)
        if last:
            yield _batch([(last[0], *[None] * 6, part, False, last[1])], [*_NAMES, "part", "first", "text"], schema)

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(*_compared(i, a, sketch(anchors(a)[1]), b, sketch(anchors(b)[1])),)
                    for i, a, b in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "following")))]
            yield _batch(rows, _NAMES, plain)

    plain = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), *((n, pa.string()) for n in _NAMES[2:5]),
                       *((n, pa.float64()) for n in _NAMES[5:])])
    schema = pa.schema([*plain, ("part", pa.int32()), ("first", pa.bool_()), ("text", pa.string())])
    ordered = texts(docs, id_col, text_col).repartitionByRange(partitions(docs.sparkSession), "doc_id")
    done = written(ordered.sortWithinPartitions("doc_id", "text").mapInArrow(
        within, f"{_FIELDS}, part int, first boolean, text string"), "neighbours")
    heads = done.where("first").select(F.col("part").alias("head"), F.col("text").alias("following"))
    order = Window.orderBy("part")  # one row for each partition
    after = done.where("first").select("part").select(
        "part", F.coalesce(F.lead("part").over(order), F.min("part").over(Window.partitionBy())).alias("head"))
    edges = done.where("not first").select("doc_id", "part", "text").join(after, "part").join(heads, "head")
    return done.where("part is null").select(*_NAMES).union(
        edges.select("doc_id", "text", "following").mapInArrow(across, _FIELDS))


def _batch(rows: list[tuple], names: list[str], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, schema.field(n).type) for c, n in zip(columns, names)], schema=schema)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return compare_with_next(read_table(spark, tables_dir, "documents"))
