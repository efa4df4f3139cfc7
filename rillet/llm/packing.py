"""Packing of documents into training sequences with a controlled mixture of sources.

Every source has a queue of documents and a target share of all tokens. Every
sequence is filled by deficit round-robin: each source gets its share of the
sequence and what earlier sequences still owe it, in whole tokens; what cannot be
given, or was given too much, carries over to the next sequence.

Sequences are packed in parts that fit in memory. A part gets the same share of
every source's tokens, cut at the token, and starts with the fraction of a token
that the parts before it owe each source. So no deficit builds up between parts,
and neither a long document nor a large source makes a part larger.

Sequences are full. Only what is left at a part's end fills shorter ones,
each as long as a power of two, so nothing is padded.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm.byte_bpe import encode, load_encoding
from rillet.llm.frames import partitions, written
from rillet.sources.tables import read_table

#: The same vocabulary as ``byte_bpe_50k.json``, as ranks; these are encoded faster.
RANKS = "byte_bpe_50k.tiktoken"
END = 0
SEQUENCE = 1024
#: Tokens of a part, about: it is packed in memory.
PART_TOKENS = 4_000_000
#: Words whose ids a worker remembers at a time.
MEMORY = 1 << 19
_RUN = re.compile(r"\s\s")


class WordIds(dict):
    """Token ids, as little-endian 32-bit numbers, of words that follow a space."""

    def __init__(self, path: str):
        self.encoding = load_encoding(path)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MEMORY:
            self.clear()
        self[word] = ids = np.array(self.encoding.encode_ordinary(" " + word), "<u4").tobytes()
        return ids

    def text(self, text: str) -> bytes:
        """The ids of a text.

        Before white space that follows something else the ids begin anew, so
        a text without two white-space characters in a row is looked up word by word.
        """
        if _RUN.search(text):
            return np.array(encode(self.encoding, text), "<u4").tobytes()
        first, *rest = text.split(" ")
        return np.array(self.encoding.encode_ordinary(first), "<u4").tobytes() + b"".join(map(self.__getitem__, rest))


@lru_cache(maxsize=2)
def load_words(path: str) -> WordIds:
    return WordIds(path)


def id_type(path: str) -> str:
    """The smallest number type that holds every id of a vocabulary."""
    return "<u2" if load_encoding(path).n_vocab <= 1 << 16 else "<u4"


def tokenize(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text",
             source_col: str = "source") -> DataFrame:
    """Each text's ids and an end id, as bytes, with where they stand in their source's queue.

    ``before`` counts the source's tokens that the same ``task`` has written earlier.
    """
    kind = id_type(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, task, past = load_words(path), TaskContext.get().partitionId(), defaultdict(int)
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                ids = [np.append(np.frombuffer(words.text(t.as_py()), "<u4"), END).astype(kind) for t in batch["text"]]
                before = []
                for source, own in zip(batch["source"].to_pylist(), ids):
                    before.append(past[source])
                    past[source] += len(own)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([task] * len(ids), pa.int64()), pa.array(before, pa.int64()), batch["doc_id"], batch["source"],
                     pa.array([len(i) for i in ids], pa.int64()), pa.array([i.tobytes() for i in ids], pa.binary())],
                    ["task", "before", "doc_id", "source", "n_tokens", "ids"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(source_col).cast("string"), F.lit(
        "")).alias("source"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).mapInArrow(
        run, "task long, before long, doc_id long, source string, n_tokens long, ids binary")


def sequence_lengths(tokens: int) -> list[int]:
    """Lengths of the sequences that take a number of tokens without padding."""
    rest = [1 << bit for bit in range(SEQUENCE.bit_length() - 2, -1, -1) if tokens >> bit & 1]
    return [SEQUENCE] * (tokens // SEQUENCE) + rest


def fill(lengths: list[int], tokens: np.ndarray, shares: np.ndarray, owed: np.ndarray) -> np.ndarray:
    """Tokens that every sequence (row) takes from every source (column).

    ``tokens`` is what each source has, ``shares`` its target and ``owed`` the
    tokens that it is behind. A source that has ended leaves its share to the others.
    """
    left, taken = tokens.copy(), np.zeros((len(lengths), len(tokens)), np.int64)
    owed = owed - owed.mean()  # every sequence is full, so some are ahead by what others are behind
    for own, length in zip(taken, lengths):
        share = np.where(left > 0, np.maximum(shares, 1e-12), 0)
        due = np.where(left > 0, owed, 0) + share * (length / share.sum())
        own[:] = np.clip(np.floor(due), 0, left)
        missing = length - int(own.sum())
        if missing < 0:  # what is owed exceeds the sequence: the last in line wait
            line = np.argsort(-due, kind="stable")
            own[line] = np.diff(np.minimum(np.cumsum(own[line]), length), prepend=0)
        while missing > 0:  # rounds over the sources that still have tokens
            line = np.argsort(own - due, kind="stable")
            line = line[own[line] < left[line]]
            each = max(1, missing // len(line))
            more = np.minimum(left[line] - own[line], each)[:missing]
            own[line[:missing]] += more
            missing -= int(more.sum())
        owed = due - own
        left -= own
    return taken


@dataclass
class Queue:
    """One source's documents in a part, or the pieces of them that fell into it."""

    share: float
    owed: float
    docs: list[tuple[int | None, int, int]] = field(default_factory=list)  # id, first token, tokens of the document
    ids: list[np.ndarray] = field(default_factory=list)


_PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
           "sequence_id long, offset long")


def pack_part(queues: dict[str, Queue], first_sequence: int = 0) -> Iterator[pa.RecordBatch]:
    """The pieces into which a part's sequences cut its documents, one batch for each source."""
    order = [queues[s] for s in sorted(queues)]
    tokens = np.array([sum(map(len, q.ids)) for q in order])
    taken = fill(sequence_lengths(int(tokens.sum())), tokens, np.array([q.share for q in order]),
                 np.array([q.owed for q in order]))
    offsets = np.cumsum(taken, axis=1) - taken
    for queue, total, own, offset in zip(order, tokens, taken.T, offsets.T):
        ends = np.cumsum(own)
        starts = np.cumsum([0, *map(len, queue.ids)])[:-1]
        cuts = np.unique(np.concatenate([starts, ends[ends < total]]))
        lengths = np.diff(cuts, append=total)
        sequence = np.searchsorted(ends, cuts, "right")
        doc = np.searchsorted(starts, cuts, "right") - 1
        data = memoryview(np.concatenate(queue.ids).astype("<u4").tobytes())
        marks = [crc32(data[4 * a:4 * (a + n)]) for a, n in zip(cuts.tolist(), lengths.tolist())]
        docs = [queue.docs[i] for i in doc.tolist()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, pa.int64()) for column in (
                [d[0] for d in docs], np.array([d[1] for d in docs]) + cuts - starts[doc], lengths, marks,
                [d[2] for d in docs], sequence + first_sequence, offset[sequence] + cuts - (ends - own)[sequence])],
            [f.split()[0] for f in _PIECES.split(", ")])


def pack(docs: DataFrame, mixture: dict[str, float] | None = None, ranks: str | None = None,
         **columns) -> DataFrame:
    """Pieces of all documents in sequences of at most ``SEQUENCE`` tokens.

    ``mixture`` gives sources their target shares; without it, or for a source
    that it leaves out, the target is the source's own share of all tokens.
    Every row is packed whole: where a source ends before the others, they
    go on without it. Rows with a null or repeated id are packed like others. Null
    texts are empty and take one token, null sources are one source. An empty
    table gives no pieces.
    """
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    kind = id_type(path)
    size = np.dtype(kind).itemsize
    tokens = written(tokenize(docs, path, **columns), "tokens")
    total = tokens.agg(F.sum("n_tokens")).first()[0] or 0
    parts = max(1, round(total / PART_TOKENS))
    source = Window.partitionBy("source")  # one row for each task that wrote some of it
    counts = tokens.groupBy("task", "source").agg(F.sum("n_tokens").alias("own")).select(
        "task", "source", F.sum("own").over(source).alias("all"),
        (F.sum("own").over(source.orderBy("task").rowsBetween(Window.unboundedPreceding, 0)) - F.col("own")).alias("past"))
    placed = tokens.join(written(counts, "source-tokens"), ["task", "source"]).withColumn("at", F.col("past") + F.col("before"))

    def part_of(token: str) -> str:
        return f"cast((cast({token} + 1 as decimal(20, 0)) * {parts}L - 1) div cast(all as decimal(20, 0)) as long)"

    def start_of(part: str) -> str:
        return f"cast((cast(all as decimal(20, 0)) * ({part})) div cast({parts}L as decimal(20, 0)) as long)"

    cut = (placed.withColumn("part", F.explode(F.expr(f"sequence({part_of('at')}, {part_of('at + n_tokens - 1')})")))
           .withColumn("start", F.expr(f"greatest(0L, {start_of('part')} - at)"))
           .withColumn("stop", F.expr(f"least(n_tokens, {start_of('part + 1')} - at)")))
    rows = cut.select("part", "source", "all", "doc_id", "start", "n_tokens", (F.col("at") + F.col("start")).alias("at"), F.substring(
        "ids", (F.col("start") * size + 1).cast("int"), ((F.col("stop") - F.col("start")) * size).cast("int")).alias("ids"))
    mixture = mixture or {}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, queues = None, {}
        for batch in batches:
            for now, name, own, doc_id, start, n, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if now != part:
                    if queues:
                        yield from pack_part(queues, part << 32)
                    part, queues = now, {}
                if name not in queues:
                    queues[name] = Queue(mixture.get(name, own / total), own * part % parts / parts)
                queues[name].docs.append((doc_id, start, n))
                queues[name].ids.append(np.frombuffer(ids, kind))
        if queues:
            yield from pack_part(queues, part << 32)

    return (rows.repartition(max(partitions(docs.sparkSession), min(parts, 100_000)), "part")
            .sortWithinPartitions("part", "source", "at").mapInArrow(run, _PIECES))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in training sequences, sources mixed by their share of the tokens."""
    return pack(read_table(spark, tables_dir, "documents"))
