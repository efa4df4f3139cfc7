"""Token counts by greedy longest-match word pieces, in one pass over each word.

All pieces of a vocabulary form a trie. Where the text leaves the trie, a
failure link leads from the node reached to the node for what remains once the
longest pieces are split off its start; how many those are is stored with the
link. So a word's number of pieces is found by reading its characters once,
without building any piece.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from rillet.llm.frames import texts
from rillet.sources.tables import read_table

#: Marks the start of a word in the vocabulary.
START = "▁"
MODEL = "piece_bpe_32k.model"
#: Words whose counts a worker remembers at a time.
MEMORY = 1 << 20


class PieceCounter(dict):
    """Number of pieces of a word; counts already made are looked up.

    A character that no piece has stands for as many pieces as it has UTF-8 bytes.
    """

    def __init__(self, pieces: Iterator[str]):
        self.children: list[dict[str, int]] = [{}]
        self.fail, self.popped = [0], [0]
        vocabulary = set(pieces)
        size = {c: len(c.encode()) for piece in vocabulary for c in piece if c not in vocabulary}
        ends: dict[int, int] = {}
        for piece in sorted(vocabulary | set(size)):
            node = 0
            for c in piece:
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                node = self.children[node][c]
            ends[node] = size.get(piece, 1)
        self.fail, self.popped = [0] * len(self.children), [0] * len(self.children)
        level = [0]
        while level:  # links lead to shorter strings, so nodes are done by length
            following = []
            for node in level:
                for c, child in self.children[node].items():
                    if child in ends:
                        self.popped[child] = ends[child]
                    else:
                        self.fail[child], self.popped[child] = self._leave(node, c)
                    following.append(child)
            level = following

    def _leave(self, node: int, c: str) -> tuple[int, int]:
        """Where character ``c`` leads once ``node`` has no child for it, and the pieces split off."""
        count = self.popped[node]
        node = self.fail[node]
        while (child := self.children[node].get(c)) is None:
            if not node:
                return 0, count + len(c.encode())
            count += self.popped[node]
            node = self.fail[node]
        return child, count

    def count(self, word: str) -> int:
        """Pieces of one word, its start marked."""
        node = total = 0
        for c in START + word:
            if (child := self.children[node].get(c)) is not None:
                node = child
            elif node:
                node, count = self._leave(node, c)
                total += count
            else:
                total += len(c.encode())
        while node:
            total += self.popped[node]
            node = self.fail[node]
        return total

    def __missing__(self, word: str) -> int:
        if len(self) >= MEMORY:
            self.clear()
        self[word] = found = self.count(word)
        return found


@lru_cache(maxsize=2)
def load_counter(path: str) -> PieceCounter:
    """The counter for a sentencepiece model's vocabulary; built once a process."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    return PieceCounter(model.id_to_piece(i) for i in ids
                        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))


def count_tokens(docs: DataFrame, model: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, n_tokens`` of every row; words are separated by white space.

    A null or empty text has no words and no tokens.
    """
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = load_counter(path)
        for batch in batches:
            words, tokens = [], []
            for text in batch["text"]:
                split = text.as_py().split()
                words.append(len(split))
                tokens.append(sum(map(counter.__getitem__, split)))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                ["doc_id", "n_words", "n_tokens"])

    return texts(docs, id_col, text_col).mapInArrow(run, "doc_id long, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and word-piece tokens of every document."""
    return count_tokens(read_table(spark, tables_dir, "documents"))
