"""Word counts and word messages over text.

``text_lines`` turns file contents into lines the way a text scan does; the
counters then split lines into tokens, explode them and count per word with a
partial (map-side) and a final hash aggregate, so a very frequent word costs
one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.functions import codec, text


def text_lines(files: DataFrame, path_col: str = "path",
               content_col: str = "content") -> DataFrame:
    """One row per line of every file: ``path, line_no, value``.

    ``line_no`` counts from 1 in file order. Files with equal content under
    different paths give their lines once per path.
    """
    return files.select(
        F.col(path_col).alias("path"),
        F.posexplode(text.split_lines(content_col)).alias("pos", "value"),
    ).select("path", (F.col("pos") + 1).cast("long").alias("line_no"), "value")


def file_lines(files: DataFrame, content_col: str = "content") -> DataFrame:
    """The lines of every file as a single ``value`` column (a text scan)."""
    return files.select(F.explode(text.split_lines(content_col)).alias("value"))


def count_words(tokens: DataFrame, word_col: str = "word") -> DataFrame:
    """Occurrences per distinct token: ``word, count``."""
    return tokens.groupBy(F.col(word_col).alias("word")).agg(
        F.count(F.lit(1)).alias("count"))


def by_frequency(counts: DataFrame) -> DataFrame:
    """Highest count first; equal counts in code-point order of the word."""
    return counts.orderBy(F.desc("count"), F.asc("word"))


def space_tokens(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Every token of every line split at single spaces, empty tokens kept."""
    return lines.select(F.explode(text.split_on_space(line_col)).alias("word"))


def word_count(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Word frequencies of text lines split on single spaces, highest first.

    Case and punctuation are kept and empty tokens are words too: a line with
    k spaces gives k + 1 tokens.
    """
    return by_frequency(count_words(space_tokens(lines, line_col)))


def top_words(counts: DataFrame, n: int = 20) -> DataFrame:
    """The n most frequent words; ties broken by code-point order of the word.

    Sorting and limiting together plan as one top-k per task and a merge of
    those, never a full sort.
    """
    return counts.orderBy(F.desc("count"), F.asc("word")).limit(n)


def white_space_tokens(files: DataFrame, content_col: str = "content") -> DataFrame:
    """Every non-blank token occurrence of every file, split on any white space."""
    return files.select(
        F.explode(text.split_on_white_space(content_col)).alias("word"))


def word_count_any_space(files: DataFrame, content_col: str = "content") -> DataFrame:
    """Word frequencies with tokens split on any white space, blanks dropped."""
    return count_words(white_space_tokens(files, content_col))


def text_to_messages(files: DataFrame, content_col: str = "content",
                     time_col: str | None = "modified", with_time: bool = False) -> DataFrame:
    """One message per non-blank word of each file: ``key, value`` bytes.

    The key is the UTC second of the file's time column (or of the publishing
    time when ``time_col`` is None) and the value the UTF-8 bytes of the
    word, so a word that occurs n times gives n messages. ``with_time`` adds
    that second as a ``time`` column, to stamp the messages with it.
    """
    time = F.col(time_col) if time_col else F.current_timestamp()
    messages = files.select(
        codec.second_key_bytes(time).alias("key"),
        F.date_trunc("second", time).alias("time"),
        F.explode(text.split_on_white_space(content_col)).alias("word"),
    )
    extra = ["time"] if with_time else []
    return messages.select("key", codec.encode_utf8("word").alias("value"), *extra)
