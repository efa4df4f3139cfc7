"""Folders of text files as rows of ``path, modified, content``.

Each file is read whole, so the same line and token rules apply to a folder
as to a table of file contents: a text scan's line breaks (CRLF, LF, CR), a
leading byte-order mark and a final line break are handled by the
transforms, not by the reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def file_stream(spark: SparkSession, max_files_per_trigger: int | None = None):
    """A stream reader that takes every file of a folder, however old it is.

    Left alone, Spark skips files dated more than a week before the newest one it knows.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    return reader.option("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else reader


def _files(reader, folder: str, glob: str | None) -> DataFrame:
    reader = (reader.format("text").option("wholetext", "true")
              .option("recursiveFileLookup", "true"))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(folder).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modified"),
        F.col("value").alias("content"),
    )


def read_text_folder(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """Every file below a folder (optionally matching a glob), one row per file."""
    return _files(spark.read, folder, glob)


def stream_text_folder(spark: SparkSession, folder: str, glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Files appearing below a folder, as a stream of one row per file."""
    return _files(file_stream(spark, max_files_per_trigger), folder, glob)


def read_text_lines(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """The lines of every file below a folder as ``value``.

    A large file is split over several tasks. Lines end at LF, CRLF or CR, and a
    leading byte-order mark is dropped, as when files are read whole.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.text(folder)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when the path exists on its file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
