"""Byte-level BPE token ids of whole texts, and the bytes that ids stand for.

Ranks come from a local ``.tiktoken`` file, so nothing is downloaded. Long
texts are encoded in parts. A part ends only where white space follows
something else: the split pattern starts a new match at every such place, so
the ids are those of the undivided text. Very long white space is one match of
that pattern but for its last character, and is encoded on its own.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.frames import texts
from rillet.sources.tables import read_table

#: The split pattern that belongs to the rank files.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
           r"| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
RANKS = "byte_bpe_multi_50k.tiktoken"
#: Characters after which a long text is cut at the next safe boundary.
PART_CHARS = 1 << 16
#: Python counts the separators U+001C to U+001F as white space; the split pattern does not.
_BOUNDARY = re.compile(r"(?<=\S)(?=[^\S\x1c-\x1f])")
#: White space that is too long for the split pattern's look-ahead.
_LONG_SPACE = re.compile(r"(?<![^\S\x1c-\x1f])[^\S\x1c-\x1f]{65536,}")


def rank_file(name: str) -> str:
    """Path of a rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class RankEncoding(tiktoken.Encoding):
    """An encoding by ranks, with a second one, ``spaces``, for white space alone."""

    def __init__(self, name: str, ranks: dict[bytes, int]):
        super().__init__(name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.spaces = tiktoken.Encoding(name, pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=4)
def load_encoding(path: str) -> RankEncoding:
    """The encoding of a rank file, without special tokens; read once a process."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return RankEncoding(os.path.basename(path), ranks)


def safe_parts(text: str, part_chars: int = PART_CHARS) -> Iterator[str]:
    """The text in parts that can be encoded one by one."""
    start = 0
    while len(text) - start > part_chars and (cut := _BOUNDARY.search(text, start + part_chars)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode(encoding: RankEncoding, text: str, part_chars: int = PART_CHARS) -> list[int]:
    """The ids of a whole text; strings that look like special tokens are ordinary text."""
    if len(text) <= part_chars:
        return encoding.encode_ordinary(text)
    ids: list[int] = []
    start = 0
    for space in _LONG_SPACE.finditer(text):
        for part in safe_parts(text[start:space.start()], part_chars):
            ids += encoding.encode_ordinary(part)
        start = space.end() - (space.end() < len(text))  # the last one belongs to what follows
        ids += encoding.spaces.encode_ordinary(text[space.start():start])
    for part in safe_parts(text[start:], part_chars):
        ids += encoding.encode_ordinary(part)
    return ids


def encode_documents(docs: DataFrame, ranks: str | None = None, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` (the bytes of the ids) of every row.

    ``decoded`` equals the text's UTF-8 bytes. A null or empty text has no ids.
    """
    path = ranks or rank_file(RANKS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(path)
        for batch in batches:
            for part in _slices(batch):
                ids = [encode(encoding, text) for text in part["text"].to_pylist()]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                flat = np.concatenate([np.array(x, np.int32) for x in ids])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.ListArray.from_arrays(ends, flat),
                     pa.array([encoding.decode_bytes(x) for x in ids], pa.binary())],
                    ["doc_id", "ids", "decoded"])

    return texts(docs, id_col, text_col).mapInArrow(
        run, "doc_id long, ids array<int>, decoded binary")


def _slices(batch: pa.RecordBatch, rows: int = 256) -> Iterator[pa.RecordBatch]:
    """A batch in pieces, so that only a few texts' ids are held at a time."""
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and digest of what they decode to."""
    return encode_documents(read_table(spark, tables_dir, "documents")).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
