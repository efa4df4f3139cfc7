"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A fingerprint is the bitwise majority of the hashes of a text's word shingles,
so similar texts differ in few bits. Two fingerprints that differ in at most
``max_bits`` bits link their documents; linked documents form groups.

Equal fingerprints are collapsed first. Linked fingerprints agree in some of
the blocks that their 64 bits are cut into, so only those that share these
blocks meet. Where they meet, the distances to a table of reference
fingerprints (pivots) are computed once each. By the triangle inequality two
fingerprints within ``max_bits`` of each other have distances to every pivot
that differ by no more, so a pair whose largest difference is greater is
discarded; the others are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.components import connected_components
from rillet.llm.frames import meetings, partitions, texts, written
from rillet.sources.tables import read_table

SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 3
PIVOTS = np.random.default_rng(SEED).integers(0, 2**64, 12, dtype=np.uint64)
#: Fingerprints of a bucket that are compared in one piece; larger buckets are cut.
BUCKET_ROWS = 4096


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text; 0 for a text without words.

    Words are separated by ASCII white space and compared without regard to
    the case of A-Z. A text with fewer words than a shingle is one shingle.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs], "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 15):
        part = hashes[i:i + (1 << 15)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a long) of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t, shingle_words) for t in batch["text"].to_pylist()],
                            np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(bits.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    return texts(docs, id_col, text_col).mapInArrow(run, "doc_id long, fingerprint long")


def _shared_blocks(max_bits: int) -> Column:
    """Keys of which two fingerprints within ``max_bits`` share at least one.

    Of ``max_bits + 2`` blocks, two at least are free of differing bits.
    """
    cuts = np.linspace(0, 64, max_bits + 3).astype(int)
    masks = [((1 << int(hi)) - 1) ^ ((1 << int(lo)) - 1) for lo, hi in zip(cuts, cuts[1:])]
    keys = [int(np.uint64(a | b).view(np.int64)) for a, b in combinations(masks, 2)]
    return F.array(*(F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(key)))
                     for i, key in enumerate(keys)))


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Gives the ends of every pair (a, b) and all that share their label one label."""
    while len(a):
        a, b = label[a], label[b]
        keep = a != b
        a, b = np.maximum(a, b)[keep], np.minimum(a, b)[keep]
        np.minimum.at(label, a, b)
        while not np.array_equal(flat := label[label], label):
            label[:] = flat


def linked(groups: np.ndarray, bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Edges that connect what links within each group: one at most per row.

    The rows of a group are ordered by their distance to the first pivot, so a
    row is compared only with those that follow it within ``max_bits``.
    """
    table = np.bitwise_count(bits[:, None] ^ PIVOTS).astype(np.int8)
    order = np.lexsort((table[:, 0], groups))
    groups, bits, table = groups[order], bits[order], table[order]
    label = np.arange(len(bits))
    left, step = np.arange(len(bits) - 1), 0
    while len(left):
        step += 1
        left = left[left + step < len(bits)]
        right = left + step
        near = (groups[left] == groups[right]) & (table[right, 0] - table[left, 0] <= max_bits)
        left, right = left[near], right[near]
        a, b = left, right
        for pivot in range(1, len(PIVOTS)):
            near = np.abs(table[a, pivot] - table[b, pivot]) <= max_bits
            a, b = a[near], b[near]
        near = np.bitwise_count(bits[a] ^ bits[b]) <= max_bits
        _merge(label, a[near], b[near])
    moved = np.flatnonzero(label != np.arange(len(bits)))
    return bits[moved], bits[label[moved]]


def links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges (a, b) between distinct ``fingerprint`` values that connect every link.

    A bucket of fingerprints with equal blocks that holds more than
    ``BUCKET_ROWS`` is cut into parts, and every two parts meet in a task of
    their own, so no bucket has to fit into one task and no link is lost.
    """
    keyed = distinct.select(F.explode(_shared_blocks(max_bits)).alias("bucket"), "fingerprint")
    sizes = keyed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    met = meetings(keyed.join(sizes, "bucket"), "bucket", "n", "fingerprint", BUCKET_ROWS).select("cell", "fingerprint")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = (np.zeros(0, np.int64), np.zeros(0, np.uint64))
        for batch in batches:
            cell = np.concatenate([rest[0], batch["cell"].to_numpy()])
            bits = np.concatenate([rest[1], batch["fingerprint"].to_numpy().view(np.uint64)])
            whole = np.searchsorted(cell, cell[-1]) if len(cell) else 0  # the last may go on
            yield edges(cell[:whole], bits[:whole])
            rest = (cell[whole:], bits[whole:])
        yield edges(*rest)

    def edges(cell: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
        ends = linked(cell, bits, max_bits) if len(cell) else (bits, bits)
        return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in ends], ["a", "b"])

    return (met.repartition(partitions(distinct.sparkSession), "cell").sortWithinPartitions("cell")
            .mapInArrow(run, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row.

    ``component_id`` is the smallest ``doc_id`` that a chain of links reaches,
    the document itself included. Texts without words have fingerprint 0 and
    link like any other. Rows without an id link others but get no smaller
    component than those have; a group of such rows alone has a null one.
    """
    prints = written(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    distinct = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct")
    roots = connected_components(links(distinct, max_bits))
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    firsts = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(rooted.join(firsts, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def keep_first(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` that are the first of their near-duplicate group.

    Rows without an id stay, as nothing tells them apart from their group.
    """
    groups = near_duplicates(docs, id_col=id_col, **options)
    copies = groups.where("doc_id != component_id").select(F.col("doc_id").alias("_copy")).distinct()
    return docs.join(copies, docs[id_col].cast("long") == copies["_copy"], "left_anti")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents, fingerprints as 16 hex digits."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
