"""Tables kept in parts that are replaced on their own while others read.

The rows of a part lie in one or more folders, and a manifest names the folders of
every part. A writer first adds folders that no reader sees, then puts a new manifest
beside the last one in a single step. So a reader sees all of a change or nothing of it,
and a writer that fails midway changes nothing.

* :func:`upsert` keeps one row, or one set of rows, for each key. Keys are dealt into a
  fixed number of parts, and a change rewrites only the parts of its keys.
* :func:`append` adds folders to parts, and :func:`compact` turns the many small ones that
  gather there into few large ones.

The manifest also keeps the last batch of every stream that writes to the table, in the
same step as its rows, so a repeated batch is told from a new one.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from math import ceil
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rillet.sources.files import path_exists

#: Versions for which this run keeps the folders that it has replaced, for readers that began earlier.
KEEP_VERSIONS = 3
#: Bytes of a file that compaction writes, about.
FILE_BYTES = 256 << 20
#: Bytes that a task of compaction takes at least, if there are parts enough to rewrite side by side.
TASK_BYTES = 16 << 20
#: Attempts to put a change on top of those of other writers.
ATTEMPTS = 20


class Conflict(Exception):
    """Another writer has replaced what a change was made from."""


@dataclass(frozen=True)
class Manifest:
    """One version of a table: the folders of each part, and the last batch of each writer."""

    number: int = -1
    parts: dict[str, list[str]] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)


class PartTable:
    """A table in parts below ``path``; ``part`` gives the part of a row from its columns."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, part: Column):
        self.spark, self.path, self.schema, self.part = spark, path.rstrip("/"), schema, part
        self._own: set[str] = set()  # folders and manifests that this run has made
        self._replaced: list[tuple[int, str]] = []

    # Files -----------------------------------------------------------------------

    def _file(self, name: str):
        hpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def _names(self, folder: str) -> list[str]:
        fs, hpath = self._file(folder)
        return [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []

    def _put(self, manifest: Manifest) -> bool:
        """Writes a manifest under its number; False if another writer has taken that number."""
        jvm = self.spark.sparkContext._jvm
        temporary = f"_manifest/.{uuid.uuid4().hex}"
        fs, draft = self._file(temporary)
        out = fs.create(draft, True)
        out.write(json.dumps({"parts": manifest.parts, "batches": manifest.batches}).encode())
        out.close()
        name = f"_manifest/{manifest.number:012d}.json"
        target = self._file(name)[1]
        files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
            fs.makeQualified(draft).toUri(), self.spark.sparkContext._jsc.hadoopConfiguration())
        no_options = self.spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
        try:
            files.rename(fs.makeQualified(draft), fs.makeQualified(target), no_options)  # fails if the target exists
        except Exception:
            fs.delete(draft, False)
            if fs.exists(target):
                return False
            raise
        self._own.add(name)
        return True

    def manifest(self) -> Manifest:
        """The newest version."""
        numbers = [int(n[:-5]) for n in self._names("_manifest") if n.endswith(".json") and n[0] != "."]
        if not numbers:
            return Manifest()
        fs, hpath = self._file(f"_manifest/{max(numbers):012d}.json")
        source = fs.open(hpath)
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
        finally:
            source.close()
        return Manifest(max(numbers), **json.loads(text))

    # Rows --------------------------------------------------------------------------

    def read(self, manifest: Manifest | None = None, parts: Iterable[str] | None = None) -> DataFrame:
        """The rows of a version (default: the newest), of all parts or of some."""
        manifest = manifest or self.manifest()
        folders = [f"{self.path}/{f}" for p in (manifest.parts if parts is None else parts) for f in manifest.parts.get(p, [])]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def placed(self, rows: DataFrame) -> DataFrame:
        """The rows with the name of their part as ``_part``."""
        return rows.select(*self.schema.names, self.part.cast("string").alias("_part"))

    def write(self, rows: DataFrame) -> dict[str, str]:
        """Writes rows to new folders, which no manifest names yet, and gives the folder of each part.

        Rows that are :meth:`placed` already keep their order.
        """
        folder = f"data/{uuid.uuid4().hex}"
        placed = rows if "_part" in rows.columns else self.placed(rows)
        placed.write.partitionBy("_part").parquet(f"{self.path}/{folder}")
        found = {unquote(n.partition("=")[2]): f"{folder}/{n}" for n in self._names(folder) if n.startswith("_part=")}
        self._own.update(found.values())
        return found

    def commit(self, change: Callable[[dict[str, list[str]]], dict[str, list[str]]], writer: str | None = None,
               batch_id: int | None = None) -> Manifest:
        """Puts a new version: ``change`` gives the new folders of the parts that it touches."""
        for _ in range(ATTEMPTS):
            last = self.manifest()
            new = change(last.parts)
            batches = last.batches if writer is None else {**last.batches, writer: batch_id}
            version = Manifest(last.number + 1, {**last.parts, **new}, batches)
            if self._put(version):
                gone = {f for p in new for f in last.parts.get(p, [])} - {f for fs in new.values() for f in fs}
                self._forget(version.number, [*gone, f"_manifest/{last.number:012d}.json"])
                return version
        raise Conflict(f"{self.path} changes too often")

    def _forget(self, number: int, replaced: list[str]) -> None:
        """Deletes what this run has made and replaced some versions ago; nothing of other runs."""
        self._replaced += [(number, name) for name in replaced if name in self._own]
        while self._replaced and self._replaced[0][0] <= number - KEEP_VERSIONS:
            name = self._replaced.pop(0)[1]
            fs, hpath = self._file(name)
            fs.delete(hpath, True)
            self._own.discard(name)

    def seen(self, writer: str, batch_id: int) -> bool:
        """True if a stream's batch is in the table already."""
        return batch_id <= self.manifest().batches.get(writer, -1)


def keyed_table(spark: SparkSession, path: str, schema: StructType, key: Sequence[str], parts: int) -> PartTable:
    """A table for :func:`upsert`: the key's hash decides the part. Keep ``parts`` as it was at first."""
    return PartTable(spark, path, schema, F.pmod(F.xxhash64(*key), F.lit(parts)))


def upsert(table: PartTable, rows: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame],
           writer: str | None = None, batch_id: int | None = None) -> list[str]:
    """Merges rows into the parts that their keys fall into; gives the names of these parts.

    ``merge`` gets the rows that these parts hold and the new ones, and returns what they
    hold afterwards. All parts change in one step.
    """
    touched = [r[0] for r in rows.select(table.part.cast("string")).distinct().collect()]  # at most the number of parts
    for _ in range(ATTEMPTS):
        base = table.manifest()
        merged = merge(table.read(base, touched), rows.select(*table.schema.names))
        found = table.write(merged.repartition(max(1, len(touched)), table.part))

        def change(now: dict[str, list[str]]) -> dict[str, list[str]]:
            if any(now.get(p) != base.parts.get(p) for p in touched):
                raise Conflict
            return {p: [found[p]] if p in found else [] for p in touched}

        try:
            table.commit(change, writer, batch_id)
            return touched
        except Conflict:
            continue
    raise Conflict(f"{table.path} changes too often")


def append(table: PartTable, rows: DataFrame, writer: str | None = None, batch_id: int | None = None) -> None:
    """Adds rows to their parts."""
    found = table.write(rows)
    table.commit(lambda now: {p: [*now.get(p, []), f] for p, f in found.items()}, writer, batch_id)


def append_new(table: PartTable, rows: DataFrame, key: Sequence[str], order: str,
               writer: str | None = None, batch_id: int | None = None) -> None:
    """Adds the rows whose key the table does not have yet.

    Rows with equal keys must be copies of each other, and so fall into the same part. Only
    the parts of these rows are looked at, and there only files that reach into
    the rows' range of ``order``.
    """
    low, high, touched = rows.agg(F.min(order), F.max(order), F.collect_set(table.part.cast("string"))).first()
    if low is None:
        return
    known = table.read(parts=touched).where(F.col(order).between(low, high)).select(*key)
    append(table, rows.join(known, list(key), "left_anti"), writer, batch_id)


def compact(table: PartTable, order: Sequence[str], more_than: int = 1) -> list[str]:
    """Rewrites the parts that lie in more than so many folders as few files, sorted by ``order``.

    Rows that others add meanwhile stay as they are. Gives the names of the parts.
    """
    base = table.manifest()
    full = [p for p, folders in base.parts.items() if len(folders) > more_than]
    if not full:
        return []
    size = 0
    for folder in (f for p in full for f in base.parts[p]):
        fs, hpath = table._file(folder)
        size += fs.getContentSummary(hpath).getLength()
    tasks = max(1, ceil(size / FILE_BYTES), min(len(full), size // TASK_BYTES))
    # Sorted by a column: an expression would be worked out again for every comparison.
    rows = table.placed(table.read(base, full))
    found = table.write(rows.repartitionByRange(tasks, "_part", *order).sortWithinPartitions("_part", *order))

    def change(now: dict[str, list[str]]) -> dict[str, list[str]]:
        if any(set(base.parts[p]) - set(now.get(p, [])) for p in full):
            raise Conflict(f"another writer has replaced parts of {table.path}")
        return {p: [found[p], *(f for f in now[p] if f not in base.parts[p])] for p in full}

    table.commit(change)
    return full


def table_exists(spark: SparkSession, path: str) -> bool:
    """True once a table in parts has a first version."""
    return path_exists(spark, f"{path.rstrip('/')}/_manifest")
