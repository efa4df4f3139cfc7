"""License notices in texts, by an exact set-similarity join with known templates.

Texts are cut into overlapping blocks of words, and a template is found in every
block that contains enough of its words. The join looks at few blocks:

* The templates' words are ordered by how often the whole corpus has them, rarest
  first. A block that holds enough of a template holds one of its first words
  (prefix filter), so only blocks around those words are looked at.
* A block with fewer words than the template needs is left out (length filter).
* So is one where too few words follow the first common one in that order
  (position filter).

What is left is counted exactly. A phrase is a template of which a block must hold
every word; where its words also stand in a row is a place of the phrase.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.frames import texts
from rillet.sources.tables import read_table

#: Phrases that name a license, with the label of each.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Notices by which texts are put under a license, with the label of each.
NOTICES = {
    "this work is licensed under the gnu general public license version 3": "gpl",
    "this program is free software you can redistribute it and or modify it under the terms of the "
    "gnu general public license": "gpl",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0 you may not use this file except in compliance": "apache-2",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this work is licensed under a creative commons attribution international license": "cc-by",
}
#: Share of a notice's different words that a block must hold.
THRESHOLD = 0.8
#: What separates words, once A to Z are lower case.
_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """A text to find: its words as ranks by frequency, rarest first."""

    label: str
    words: tuple[int, ...]
    share: float
    phrase: bool

    @property
    def tokens(self) -> np.ndarray:
        return np.unique(self.words)

    @property
    def need(self) -> int:
        """Different words that a block must hold."""
        return ceil(self.share * len(self.tokens) - 1e-9)


def word_ranks(column: pa.Array, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts as places in ``vocabulary`` (-1: none), and where each text begins."""
    split = pc.split_pattern_regex(pc.ascii_lower(column), _GAP)
    words, lengths = split.flatten(), split.value_lengths().to_numpy()
    real = pc.binary_length(words).to_numpy() > 0  # a text may begin or end with a gap
    ranks = pc.index_in(words, value_set=vocabulary).fill_null(-1).to_numpy()[real]
    owner = np.repeat(np.arange(len(column)), lengths)[real]
    return ranks, np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(column)))])


def frequencies(docs: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """How often a corpus (``doc_id``, ``text``) has each of a few words."""
    known = pa.array(vocabulary, pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            counts += np.bincount(word_ranks(batch["text"], known)[0] + 1, minlength=len(counts))
        yield pa.RecordBatch.from_arrays([known, pa.array(counts[1:])], ["word", "n"])

    found = docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n"))
    return {word: n for word, n in found.collect()}  # one row for each word of the vocabulary


def candidates(ranks: np.ndarray, bounds: np.ndarray, template: Template, step: int) -> Iterator[tuple[int, int, int]]:
    """Text, first and last word (exclusive) of the blocks that pass the prefix and length filters.

    Blocks of ``2 * step`` words begin at every ``step``-th word of a text.
    """
    first = np.zeros(ranks.max(initial=0) + 2, bool)
    prefix = template.tokens[:len(template.tokens) - template.need + 1]
    first[prefix[prefix < len(first) - 1] + 1] = True
    hits = np.flatnonzero(first[ranks + 1])
    text = np.searchsorted(bounds, hits, "right") - 1
    block = (hits - bounds[text]) // step
    both = np.concatenate([np.stack([text, block], 1), np.stack([text, block - 1], 1)[block > 0]])
    for number, own in np.unique(both, axis=0).tolist():
        start = int(bounds[number]) + own * step
        stop = min(start + 2 * step, int(bounds[number + 1]))
        if stop - start >= template.need:
            yield number, start, stop


def containment(block: np.ndarray, template: Template) -> float:
    """The share of a template's words that a block holds; 0 if it is too small."""
    tokens, own = template.tokens, np.unique(block)
    own = own[np.searchsorted(own, 0):]
    common = np.isin(tokens, own, assume_unique=True)
    if not common.any():
        return 0.0
    at = int(common.argmax())
    behind = len(own) - int(np.searchsorted(own, tokens[at]))
    if min(len(tokens) - at, behind) < template.need or common.sum() < template.need:
        return 0.0
    return float(common.sum()) / len(tokens)


def places(ranks: np.ndarray, template: Template, start: int, stop: int, step: int) -> np.ndarray:
    """Where a phrase's words stand in a row, beginning in the first ``step`` words of a block."""
    n = len(template.words)
    if stop - start < n:
        return np.zeros(0, np.int64)
    rows = np.lib.stride_tricks.sliding_window_view(ranks[start:stop], n)[:step]
    return np.flatnonzero((rows == template.words).all(axis=1)) + start


_FOUND = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
          "labels string, score double")


def scan(docs: DataFrame, phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None,
         threshold: float = THRESHOLD, **columns: str) -> DataFrame:
    """The licenses of every row: ``n_base`` places of phrases and all ``labels``.

    ``first_word`` and ``last_word`` are the smallest and largest start of a place, as
    words from 0, or null. ``score`` is the largest share of a template that a block
    holds, 0 if none holds enough. Null and empty texts have no words and no labels;
    repeated rows give repeated rows. ``columns`` may name ``id_col`` and ``text_col``.
    """
    phrases, notices = PHRASES if phrases is None else phrases, NOTICES if notices is None else notices
    docs = texts(docs, **columns)
    vocabulary = sorted({w for text in (*phrases, *notices) for w in text.split()})
    counts = frequencies(docs, vocabulary)
    vocabulary.sort(key=lambda w: (counts.get(w, 0), w))
    rank = {w: i for i, w in enumerate(vocabulary)}
    templates = [Template(label, tuple(rank[w] for w in text.split()), share, phrase)
                 for known, share, phrase in ((phrases, 1.0, True), (notices, threshold, False))
                 for text, label in known.items()]
    step = max((len(t.words) for t in templates), default=1)
    known = pa.array(vocabulary, pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranks, bounds = word_ranks(batch["text"], known)
            n = batch.num_rows
            starts, base, labels, score = [[] for _ in range(n)], [set() for _ in range(n)], [set() for _ in range(n)], [0.0] * n
            for template in templates:
                for text, start, stop in candidates(ranks, bounds, template, step):
                    share = containment(ranks[start:stop], template)
                    if share and template.phrase:
                        found = places(ranks, template, start, stop, step) - bounds[text]
                        if not len(found):
                            continue
                        starts[text] += found.tolist()
                        base[text].add(template.label)
                    if share:
                        labels[text].add(template.label)
                        score[text] = max(score[text], share)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.diff(bounds)), pa.array([len(s) for s in starts], pa.int64()),
                 pa.array([min(s, default=None) for s in starts], pa.int64()),
                 pa.array([max(s, default=None) for s in starts], pa.int64()),
                 pa.array([",".join(sorted(b)) for b in base]), pa.array([",".join(sorted(x)) for x in labels]),
                 pa.array(score)], [f.split()[0] for f in _FOUND.split(", ")])

    return docs.mapInArrow(run, _FOUND)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    return scan(read_table(spark, tables_dir, "documents"))
