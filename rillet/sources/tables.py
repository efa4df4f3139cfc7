"""Tables kept as Parquet in one folder, one ``<name>.parquet`` per table.

Reads pass an explicit schema where one is known, so nothing is inferred, and
leave projection and filters to Catalyst, which pushes them into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rillet import schemas
from rillet.sources.files import file_stream


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """A named Parquet table of the folder as a batch DataFrame."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_topic_log(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A landed topic log: Parquet rows in the Kafka envelope shape."""
    return read_table(spark, tables_dir, name, schemas.ENVELOPE)


def read_text_files(spark: SparkSession, tables_dir: str,
                    name: str = "text_files") -> DataFrame:
    """Text files as rows of ``path, modified, content``."""
    return read_table(spark, tables_dir, name, schemas.TEXT_FILES)


def read_drop_files(spark: SparkSession, tables_dir: str,
                    name: str = "drop_files") -> DataFrame:
    """Files dropped into a gateway inbox as rows of ``path, arrived, content``."""
    return read_table(spark, tables_dir, name, schemas.DROP_FILES)


def read_consumer_commits(spark: SparkSession, tables_dir: str,
                          name: str = "consumer_commits") -> DataFrame:
    """The commit log of consumer groups."""
    return read_table(spark, tables_dir, name, schemas.CONSUMER_COMMITS)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 schema: StructType, max_files_per_trigger: int | None = None
                 ) -> DataFrame:
    """A named table of the folder read as a file stream.

    A table written as a folder of part files is watched as that folder, so
    every part file added later is a new delivery. A table kept as a single
    file is watched through its parent folder with a filter on its name.
    """
    reader = file_stream(spark, max_files_per_trigger).schema(schema)
    path = table_path(tables_dir, name)
    if _is_dir(spark, path):
        return reader.option("recursiveFileLookup", "true").parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
