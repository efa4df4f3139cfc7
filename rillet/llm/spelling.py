"""Groups of spelling variants: rare words one letter away from a far more common one.

Words are reduced to a small alphabet: every letter becomes one of ``SYMBOLS``
symbols. Words that differ by one letter have reduced forms that differ by one
symbol or not at all, so the neighbours of a word are found in three steps:

1. Generate the full neighbourhood of its reduced form: the form itself and every
   form with one symbol deleted, replaced or inserted. A small alphabet keeps it small.
2. Join it with the reduced vocabulary. A bitmap first drops the forms that no word
   has, so few of them are shuffled.
3. Verify the pairs on the original words.

Forms are compared by hashes; a collision only adds a pair to verify.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.frames import partitions, texts, written
from rillet.sources.tables import read_table

#: Symbols of the reduced alphabet.
SYMBOLS = 8
#: One word in so many loses a letter before it is counted.
SLIP = 31
MIN_LENGTH = 7
MIN_COUNT = 2
#: A word is a variant of a neighbour that is at least so many times as common.
RATIO = 10
#: Bytes of text that are split into words at a time, and hashes made at a time.
_SLICE, _HASHES = 1 << 23, 1 << 21
_NOT_LETTERS = r"[^a-z\x{C0}-\x{FF}]+"
_BASE, _FIRST = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_INVERSE = np.uint64(pow(_BASE, -1, 2**64))


# Words and how often they occur -------------------------------------------------

@lru_cache(maxsize=64)
def _shift(length: int) -> np.ndarray:
    """What ``length`` more bytes make of each byte of a running CRC."""
    zeros = bytes(length)
    return np.array([[crc32(zeros, v << 8 * k) ^ crc32(zeros) for v in range(256)] for k in range(4)], np.uint32)


def _continued(starts: np.ndarray, length: int) -> np.ndarray:
    """Running CRCs moved on by ``length`` bytes; the bytes' own CRC is still to be added."""
    table = _shift(length)
    return (table[0][starts & 255] ^ table[1][starts >> 8 & 255] ^ table[2][starts >> 16 & 255] ^ table[3][starts >> 24])


def words_with_slips(ids: list[int | None], column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Different words of some texts and how often each occurs, slips included.

    The CRC of ``<id>:<word>`` decides which occurrence loses a letter, and which one.
    It is put together from the CRCs of the id and of each different word.
    """
    split = pc.split_pattern_regex(pc.ascii_lower(column), _NOT_LETTERS)
    flat, lengths = split.flatten(), split.value_lengths().to_numpy()
    coded = flat.dictionary_encode()
    words, codes = coded.dictionary, coded.indices.to_numpy()
    size = pc.binary_length(words).to_numpy()
    own = np.array([crc32(w) for w in words.cast(pa.binary()).to_pylist()], np.uint32)
    heads = np.array([crc32(b"%s:" % (b"" if i is None else b"%d" % i)) for i in ids], np.uint32)
    text = np.repeat(np.arange(len(ids)), lengths)
    marks = np.zeros(len(codes), np.uint32)
    short = size <= 48
    moved = np.zeros((len(ids), 49), np.uint32)
    for length in np.unique(size[short]).tolist():
        moved[:, length] = _continued(heads, length)
    brief = short[codes]
    marks[brief] = moved[text[brief], size[codes[brief]]] ^ own[codes[brief]]
    for at in np.flatnonzero(~brief).tolist():
        marks[at] = crc32(words[int(codes[at])].as_py().encode(), int(heads[text[at]]))
    slips = marks % SLIP == 0
    counts = np.bincount(codes[~slips], minlength=len(words))
    letters = pc.utf8_length(words).to_numpy()
    slips &= letters[codes] > MIN_LENGTH
    changed = []
    for code, mark in zip(codes[slips].tolist(), marks[slips].tolist()):
        word = words[code].as_py()
        at = mark % len(word)
        changed.append(word[:at] + word[at + 1:])
    keep = (counts > 0) & (letters >= MIN_LENGTH)
    return (pa.concat_arrays([words.filter(pa.array(keep)), pa.array(changed, pa.string())]),
            np.concatenate([counts[keep], np.ones(len(changed), np.int64)]))


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """A batch in pieces of about ``_SLICE`` bytes of text, one row at least."""
    ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy())
    start = 0
    while start < batch.num_rows:
        past = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, past + _SLICE, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n`` of a corpus (``doc_id``, ``text``): the words that are long and common enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch):
                words, counts = words_with_slips(part["doc_id"].to_pylist(), part["text"])
                yield pa.RecordBatch.from_arrays([words, pa.array(counts)], ["word", "n"])

    return docs.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(
        F.col("n") >= MIN_COUNT)


# Neighbourhoods of reduced words --------------------------------------------------

def _reduced(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of equal length together: their numbers, and their symbols as rows."""
    lengths = pc.utf8_length(words).to_numpy()
    for length in np.unique(lengths).tolist():
        of_length = np.flatnonzero(lengths == length)
        for at in range(0, len(of_length), rows := max(1, _HASHES // (length * SYMBOLS))):
            own = of_length[at:at + rows]
            letters = "".join(words.take(pa.array(own)).to_pylist()).encode("utf-32-le")
            yield own, np.frombuffer(letters, "<u4").reshape(len(own), length) % SYMBOLS


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.array([_FIRST] + [_BASE] * n, np.uint64), dtype=np.uint64)


def form_hashes(symbols: np.ndarray) -> np.ndarray:
    """A hash of each row of symbols."""
    return ((symbols.astype(np.uint64) + np.uint64(1)) * _powers(symbols.shape[1])[:-1]).sum(axis=1, dtype=np.uint64)


def neighbourhood(symbols: np.ndarray) -> Iterator[np.ndarray]:
    """Hashes of all forms that are at most one edit from each row of symbols, in pieces."""
    n, length = symbols.shape
    power = _powers(length)
    terms = (symbols.astype(np.uint64) + np.uint64(1)) * power[:-1]
    before = np.concatenate([np.zeros((n, 1), np.uint64), np.cumsum(terms, axis=1, dtype=np.uint64)], axis=1)
    whole = before[:, -1:]
    every = np.arange(1, SYMBOLS + 1, dtype=np.uint64)
    yield whole
    for start in range(0, length + 1, step := max(1, _HASHES // (n * SYMBOLS))):
        at = slice(start, min(start + step, length))
        yield before[:, at] + (whole - before[:, at] - terms[:, at]) * _INVERSE
        yield ((whole - terms[:, at])[..., None] + every * power[at, None]).reshape(n, -1)
        at = slice(start, min(start + step, length + 1))
        yield ((before[:, at] + (whole - before[:, at]) * np.uint64(_BASE))[..., None] + every * power[at, None]).reshape(n, -1)


class Bitmap:
    """Two bits for every hash of a set, in 64-bit words; says "no" only if a hash is not in it."""

    SEGMENT = 17  # bits of a word's number within a segment of 1 MB

    def __init__(self, size: int):
        self.bits = size  # of a word's number

    def word(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - self.bits)).astype(np.int64)

    @staticmethod
    def mask(hashes: np.ndarray) -> np.ndarray:
        mixed = (hashes ^ hashes >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
        return np.uint64(1) << (mixed >> np.uint64(58)) | np.uint64(1) << (mixed >> np.uint64(52) & np.uint64(63))

    def collect(self, hashes: DataFrame) -> np.ndarray:
        """The bitmap of the column ``key``; its size does not depend on the rows."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            segments: dict[int, np.ndarray] = {}
            for batch in batches:
                keys = batch["key"].to_numpy().view(np.uint64)
                word, mask = self.word(keys), self.mask(keys)
                for number in np.unique(word >> self.SEGMENT).tolist():
                    own = word >> self.SEGMENT == number
                    if number not in segments:
                        segments[number] = np.zeros(1 << self.SEGMENT, np.uint64)
                    np.bitwise_or.at(segments[number], word[own] & (1 << self.SEGMENT) - 1, mask[own])
            for number, words in segments.items():
                yield pa.RecordBatch.from_pydict({"segment": [number], "words": [words.tobytes()]})

        spark = hashes.sparkSession
        segment = F.shiftrightunsigned("key", 64 - self.bits + self.SEGMENT) if self.bits > self.SEGMENT else F.lit(0)
        found = hashes.repartition(partitions(spark), segment).mapInArrow(run, "segment long, words binary")
        bitmap = np.zeros(1 << max(self.bits, self.SEGMENT), np.uint64)
        for row in found.toLocalIterator():
            at = row["segment"] << self.SEGMENT
            bitmap[at:at + (1 << self.SEGMENT)] |= np.frombuffer(row["words"], np.uint64)
        return bitmap


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word, n, other, other_n``: all pairs of words that are exactly one edit apart, both ways round."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.zeros(batch.num_rows, np.uint64)
            for own, symbols in _reduced(batch["word"]):
                found[own] = form_hashes(symbols)
            yield batch.append_column("key", pa.array(found.view(np.int64)))

    spark = vocabulary.sparkSession
    keyed = written(vocabulary.mapInArrow(keys, "word string, n long, key long"), "reduced-words")
    # 8 to 16 bits a word, between 1 and 128 MB; beyond that more forms pass and the join drops them.
    size = min(24, max(Bitmap.SEGMENT, int(keyed.count()).bit_length() - 2))
    bitmap = Bitmap(size)
    known = spark.sparkContext.broadcast(bitmap.collect(keyed.select("key")))

    def forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, symbols in _reduced(batch["word"]):
                rows, hits = [], []
                for hashes in neighbourhood(symbols):
                    mask = bitmap.mask(hashes)
                    row, column = np.nonzero(known.value[bitmap.word(hashes)] & mask == mask)
                    rows.append(row)
                    hits.append(hashes[row, column])
                row, hit = np.concatenate(rows), np.concatenate(hits)
                order = np.lexsort((hit, row))
                row, hit = row[order], hit[order]
                new = np.r_[True, (row[1:] != row[:-1]) | (hit[1:] != hit[:-1])]
                part = batch.take(pa.array(own[row[new]]))
                yield pa.RecordBatch.from_arrays([part["word"], part["n"], pa.array(hit[new].view(np.int64))], ["word", "n", "key"])

    made = keyed.select("word", "n").repartition(partitions(spark)).mapInArrow(forms, "word string, n long, key long")
    others = keyed.select("key", F.col("word").alias("other"), F.col("n").alias("other_n"))
    return made.join(others, "key").where(F.levenshtein("word", "other", 1) == 1).drop("key")


# Variants ---------------------------------------------------------------------------

def roots(forms: DataFrame) -> DataFrame:
    """``word, root`` from ``word, form``: where a chain of forms ends.

    Every form is ``RATIO`` times as common as its word, so no chain has more than
    19 links; each round doubles how far a word has looked.
    """
    heads = written(forms.select("word", F.col("form").alias("root")), "forms")
    for _ in range(5):
        ahead = heads.select(F.col("word").alias("root"), F.col("root").alias("next"))
        heads = written(heads.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if heads.where("moved").isEmpty():
            break
        heads = heads.select("word", "root")
    return heads.select("word", "root")


def variants(docs: DataFrame, **columns: str) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of every long and repeated word of a corpus.

    ``form`` is the most common word one edit away (of equals the first in code-point
    order) if it is at least ``RATIO`` times as common, else null. ``root`` is the last
    form of the chain, or the word itself. ``n_near`` counts the words one edit away. Null
    and empty texts have no words; repeated rows count as often as they occur; a
    null id counts as an empty one. ``columns`` may name ``id_col`` and ``text_col``.
    """
    vocabulary = written(word_counts(texts(docs, **columns)), "words")
    best = near_words(vocabulary).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("word"))).alias("best"))
    near = written(best, "near-words")
    enough = -F.col("best.n") >= RATIO * F.col("n")
    known = written(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(enough, F.col("best.word")).alias("form"),
        F.when(enough, -F.col("best.n")).alias("form_n")), "word-forms")
    return known.join(roots(known.where(F.col("form").isNotNull())), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return variants(read_table(spark, tables_dir, "documents"))
