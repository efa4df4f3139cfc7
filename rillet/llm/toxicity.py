"""Toxicity scores of texts by a factorization machine over hashed terms.

A term is a word, hashed to one of ``BUCKETS`` numbers. A linear model adds up
one weight per term; the factorization machine also gives each term a short
vector, and the inner product of two terms' vectors is the weight of the pair.
So a pair, such as an insult with the mention of a group, can count for more
than its parts. The model is fitted on a bounded sample of the labelled texts
and then scores every text as a whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.frames import texts
from rillet.sources.tables import read_table

BUCKETS = 1 << 18
FACTORS = 4
#: Labelled texts that the model is fitted on at most, chosen by a hash of their id.
TRAINING_ROWS = 20_000
#: Scores from here on mark a text as toxic.
THRESHOLD = 0.7
#: Terms in fewer training texts than this, or with a smaller chi-square against
#: the label, have no weight: most words say nothing about it. The chi-square counts
#: over all texts or over those with a term of toxic texts, where a pair shows.
MIN_TEXTS = 4
MIN_CHI_SQUARE = 12.0
_WORD = re.compile(r"[^\W\d_]+")


def terms(text: str) -> np.ndarray:
    """The distinct hashed terms of a text, without regard to case."""
    words = set(_WORD.findall(text.lower()))
    return np.unique(np.fromiter((crc32(w.encode()) % BUCKETS for w in words), np.int32, len(words)))


@dataclass
class FactorizationMachine:
    """Bias, term weights and term vectors; unseen terms have zeros."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, rows: list[np.ndarray]) -> np.ndarray:
        """The probability of label 1 for each row of terms."""
        return 1 / (1 + np.exp(-self._margin(*_flat(rows))[0]))

    def _margin(self, flat: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        def total(values: np.ndarray) -> np.ndarray:
            sums = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
            return sums[ends] - sums[starts]

        v = self.vectors[flat]
        sums = total(v)
        pairs = 0.5 * ((sums**2).sum(axis=1) - total((v**2).sum(axis=1)))
        return np.clip(self.bias + total(self.weights[flat]) + pairs, -30, 30), v, sums


def _flat(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ends = np.cumsum([len(r) for r in rows])
    return np.concatenate([np.zeros(0, np.int32), *rows]), np.r_[0, ends[:-1]].astype(int), ends


def _chi_square(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """How strongly each term goes with the label, negative if with label 0; 0 for rare terms."""
    flat = np.concatenate(rows)
    seen = np.bincount(flat, minlength=BUCKETS)
    marked = np.bincount(flat, np.repeat(labels, [len(r) for r in rows]), BUCKETS)
    n, share = len(rows), labels.mean()
    spread = seen * (1 - seen / n) * share * (1 - share)
    return np.where((seen >= MIN_TEXTS) & (spread > 0),
                    (marked - seen * share) * np.abs(marked - seen * share) / np.maximum(spread, 1e-9), 0)


def _telling(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Terms that say something about the label, alone or next to a term of toxic texts.

    The name of a group may be as common in clean texts as in toxic ones, and
    still tell apart the texts that have an insult.
    """
    alone = _chi_square(rows, labels)
    beside = np.array([(alone[r] >= MIN_CHI_SQUARE).any() for r in rows])
    paired = _chi_square([r for r, b in zip(rows, beside) if b], labels[beside]) if beside.any() else alone
    return np.flatnonzero(np.maximum(np.abs(alone), np.abs(paired)) >= MIN_CHI_SQUARE)


def fit(rows: list[np.ndarray], labels: np.ndarray, epochs: int = 150, rate: float = 0.05,
        decay: float = 3e-4) -> FactorizationMachine:
    """A factorization machine fitted by Adam on the logistic loss, labels weighted alike.

    Without two different labels there is nothing to tell apart, and every
    score is the share of label 1 (0 without any row).
    """
    machine = FactorizationMachine(0.0, np.zeros(BUCKETS), np.zeros((BUCKETS, FACTORS)))
    labels = np.asarray(labels, float)
    if len(set(labels)) < 2:
        machine.bias = 30.0 if len(labels) and labels[0] else -30.0
        return machine
    used = _telling(rows, labels)
    dense = np.full(BUCKETS, -1)
    dense[used] = np.arange(len(used))
    kept = [x[x >= 0] for x in (dense[r] for r in rows)]
    flat, starts, ends = _flat(kept)
    row = np.repeat(np.arange(len(kept)), ends - starts)
    small = FactorizationMachine(0.0, np.zeros(len(used)),
                                 np.random.default_rng(7).normal(0, 0.01, (len(used), FACTORS)))
    balance = np.where(labels > 0, 0.5 / labels.mean(), 0.5 / (1 - labels.mean())) / len(labels)
    params = [np.zeros(1), small.weights, small.vectors]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for step in range(1, epochs + 1):
        small.bias = float(params[0][0])
        margin, v, sums = small._margin(flat, starts, ends)
        error = balance * (1 / (1 + np.exp(-margin)) - labels)
        pull = error[row]
        slopes = [np.array([error.sum()]), np.bincount(flat, pull, len(used)) + decay * params[1],
                  np.stack([np.bincount(flat, pull * (sums[row, f] - v[:, f]), len(used))
                            for f in range(FACTORS)], axis=1) + decay * params[2]]
        for p, g, m, s in zip(params, slopes, first, second):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    machine.bias = float(params[0][0])
    machine.weights[used], machine.vectors[used] = small.weights, small.vectors
    return machine


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document's label is kept from fitting: a third of all ids."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def train(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> FactorizationMachine:
    """Fits the machine on labelled documents that are not held out.

    ``training_rows`` bounds the sample; only its hashed terms reach the driver.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    sample = (known.where("doc_id is not null and toxic is not null").where(~held_out())
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.array([terms(t) for t in batch["text"].to_pylist()], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["toxic"], rows], ["doc_id", "toxic", "terms"])

    table = (texts(docs).join(F.broadcast(sample), "doc_id").select("doc_id", "toxic", "text")
             .mapInArrow(run, "doc_id long, toxic int, terms array<int>").toArrow().sort_by("doc_id"))
    return fit([np.asarray(r, np.int32) for r in table["terms"].to_numpy()], table["toxic"].to_numpy())


def with_score(docs: DataFrame, machine: FactorizationMachine, name: str, text_col: str = "text") -> DataFrame:
    """``docs`` with the score of every whole text (null: empty) in column ``name``."""
    model = docs.sparkSession.sparkContext.broadcast(machine)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(model.value.score([terms(t or "") for t in column.to_pylist()]), pa.float64())

    return docs.withColumn(name, score(F.col(text_col)))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score of every document, with its decision and whether its label was held out."""
    docs = read_table(spark, tables_dir, "documents")
    machine = train(docs, read_table(spark, tables_dir, "labels"))
    return with_score(texts(docs), machine, "score").select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
