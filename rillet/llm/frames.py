"""Small helpers the operators share: plain inputs, written tables, rows that meet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.session import new_scratch_dir


def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id (as ``doc_id``) and text of every row, a null text as an empty one.

    Other columns are left behind, so an operator's own column names never
    clash with those of its input.
    """
    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared scratch folder and read again.

    The result has no lineage to recompute, and every executor can read it.
    """
    path = new_scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partitions(spark) -> int:
    """The session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def meetings(df: DataFrame, key: str, rows: str, row: str, most: int) -> DataFrame:
    """``df`` with a ``cell`` in which any two rows of equal ``key`` meet.

    ``rows`` is the key's number of rows and ``row`` tells its rows apart. Up to
    ``most`` rows share one cell. Those of a larger key are dealt into parts,
    and every two parts share a cell, so that no task gets more than two parts
    of a key and none of its pairs is lost.
    """
    parts = F.ceil(F.col(rows) / most)
    dealt = df.withColumns({"_own": F.pmod(F.xxhash64(row), parts), "_other": F.explode(F.sequence(
        F.lit(0).cast("long"), parts - 1))})
    return dealt.withColumn("cell", F.xxhash64(key, F.least("_own", "_other"), F.greatest("_own", "_other"))).drop(
        "_own", "_other")
