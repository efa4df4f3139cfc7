"""Removal of passages that repeat across documents, by hashing lines and sentences.

A text's units are its lines and the sentences in them, compared without regard
to case and spacing. The first place that has a unit, by document id and
position, keeps it; everywhere else it is a repeat. A line that repeats an
earlier line goes whatever its length. Sentences go where repeats in a row make
up ``MIN_CHARS`` characters together, so a passage is found inside a longer line
too, and short phrases that many texts share by chance stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.frames import texts, written
from rillet.sources.tables import read_table

#: Characters that repeated sentences in a row have at least, to be removed from a
#: line that is new as a whole. Characters count alike in scripts without spaces.
MIN_CHARS = 40
_LINE = re.compile(r"\S[^\n]*\s*")
_SENTENCE = re.compile(r"\S[^\n.!?。！？]*(?:[.!?]+(?![\s。！？])[^\n.!?。！？]*)*[.!?。！？]*[」』）]*\s*")

#: First and end character, number of characters with single spaces, and 128-bit digest.
Unit = tuple[int, int, int, bytes]


def units(text: str) -> tuple[list[Unit], list[Unit]]:
    """The sentences and the lines of a text; a line never has the digest of a sentence."""
    sentences, lines = [], []
    for line in _LINE.finditer(text):
        plain = []
        for match in _SENTENCE.finditer(text, line.start(), line.end()):
            plain.append(" ".join(match[0].casefold().split()))
            sentences.append((match.start(), match.end(), len(plain[-1]) + 1, xxhash.xxh3_128_digest(plain[-1].encode())))
        whole = " ".join(plain)
        lines.append((line.start(), line.end(), len(whole) + 1, xxhash.xxh3_128_digest(whole.encode(), 1)))
    return sentences, lines


def repeated_units(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``repeats``: the numbers of its units that an earlier place has.

    Sentences are numbered first, then lines. Places are ranked by ``doc_id`` and position. Equal units are counted
    before the shuffle, and only those that occur more than once are joined.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                found = [[u[3] for kind in units(text.as_py()) for u in kind] for text in part["text"]]
                sizes = [len(f) for f in found]
                digest = np.frombuffer(b"".join(d for f in found for d in f), "<i8").reshape(-1, 2)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(digest[:, 0]), pa.array(digest[:, 1]),
                     part["doc_id"].take(pa.array(np.repeat(np.arange(len(sizes)), sizes))),
                     pa.array(np.concatenate([np.arange(n, dtype=np.int32) for n in sizes]))],
                    ["high", "low", "doc_id", "unit"])

    places = docs.mapInArrow(run, "high long, low long, doc_id long, unit int")
    # Written, so that the join reads both sides from plain shuffles: then a very
    # common unit can be split over several tasks.
    firsts = written(places.groupBy("high", "low").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "unit")).alias("first")).where("n > 1").drop("n"), "repeats")
    return places.join(firsts, ["high", "low"]).where(F.struct("doc_id", "unit") != F.col("first")).groupBy(
        "doc_id").agg(F.collect_set("unit").alias("repeats"))


def _cut(text: str, repeats: np.ndarray, min_chars: int) -> tuple[str, list[dict[str, int]]]:
    """The text without its repeats, and where they stood in it."""
    sentences, lines = units(text)
    again = set(repeats.tolist())
    spans = [line[:2] for number, line in enumerate(lines, len(sentences)) if number in again]
    for repeated, numbers in groupby(range(len(sentences)), again.__contains__):
        run = [sentences[n] for n in numbers]
        if repeated and sum(s[2] for s in run) >= min_chars:
            spans.append((run[0][0], run[-1][1]))
    removed: list[dict[str, int]] = []
    for first, end in sorted(spans):
        if removed and first <= removed[-1]["end"]:
            removed[-1]["end"] = max(end, removed[-1]["end"])
        else:
            removed.append({"first": first, "end": end})
    edges = [0, *(x for r in removed for x in (r["first"], r["end"])), len(text)]
    return "".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])), removed


def remove_passages(docs: DataFrame, min_chars: int = MIN_CHARS, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``docs`` with repeats taken out of its texts, and their spans in ``removed``.

    ``removed`` has the first and end character of each span in the original
    text and replaces a column of that name. A null text stays null. Rows with
    one id count as one document; a row without an id is never cut.
    """
    repeats = repeated_units(texts(docs, id_col, text_col)).select(F.col("doc_id").alias("_doc"), "repeats")

    @F.arrow_udf("struct<text: string, removed: array<struct<first: int, end: int>>>")
    def cut(text: pa.Array, repeats: pa.Array) -> pa.Array:
        rows = [(t, []) if t is None or not r.is_valid else _cut(t, r.values.to_numpy(), min_chars)
                for t, r in zip(text.to_pylist(), repeats)]
        span = pa.struct([("first", pa.int32()), ("end", pa.int32())])
        return pa.StructArray.from_arrays([pa.array([r[0] for r in rows], pa.string()),
                                           pa.array([r[1] for r in rows], pa.list_(span))], ["text", "removed"])

    others = [docs[c] for c in docs.columns if c not in (text_col, "removed")]
    joined = docs.join(repeats, docs[id_col].cast("long") == repeats["_doc"], "left").select(
        *others, cut(docs[text_col], repeats["repeats"]).alias("_cut"))
    order = [F.col("_cut.text").alias(text_col) if c == text_col else F.col(c) for c in docs.columns if c != "removed"]
    return joined.select(*order, F.col("_cut.removed").alias("removed"))


def documents_without_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_passages(docs).withColumn("n_removed", F.size("removed"))
