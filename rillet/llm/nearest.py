"""Exact search for the vectors with the largest inner products, by KD-trees.

Vectors are dealt into shards, and each shard gets a KD-tree: nodes are split at
the median of their widest dimension, and every node has the tight bounding box
of its vectors. A query visits nodes by the largest inner product that their
boxes allow and stops when none can reach its ``k``-th best any more. That bound
is first found in one shard and then passed on to all others, which so return
little more than what counts.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm.frames import partitions, written
from rillet.sources.tables import read_table

SCALE = 1024
#: Vectors of a shard, about.
SHARD_ROWS = 1 << 14
LEAF_ROWS = 128
_LEAST = -(2**63)


class KDTree:
    """Vectors in the order of a tree's leaves, with the bounding box of every node."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.arange(len(ids))
        self.spans: list[tuple[int, int]] = []
        self.children: list[int] = []  # the first child's number; the second follows; 0 for a leaf
        low, high = [], []
        waiting = [(0, len(ids))]
        while len(self.spans) < len(waiting):
            start, stop = waiting[len(self.spans)]
            own = vectors[order[start:stop]]
            low.append(own.min(axis=0))
            high.append(own.max(axis=0))
            self.spans.append((start, stop))
            self.children.append(0)
            if stop - start > LEAF_ROWS and (high[-1] > low[-1]).any():
                middle = (stop - start) // 2
                widest = np.argmax(high[-1] - low[-1])
                order[start:stop] = order[start:stop][np.argpartition(own[:, widest], middle)]
                self.children[-1] = len(waiting)
                waiting += [(start, start + middle), (start + middle, stop)]
        self.ids, self.vectors = ids[order], vectors[order]
        self.low, self.high = np.array(low), np.array(high)

    def search(self, query_id: int, query: np.ndarray, k: int, bound: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of up to ``k`` best vectors that score ``bound`` or more.

        Of equal scores the smaller ids count. The query's own id is left out.
        """
        reach = np.maximum(query, 0) @ self.high.T + np.minimum(query, 0) @ self.low.T
        ids, scores = np.zeros(0, np.int64), np.zeros(0, self.vectors.dtype)
        open_nodes = [(-reach[0], 0)]
        while open_nodes and -open_nodes[0][0] >= bound:
            node = heapq.heappop(open_nodes)[1]
            if child := self.children[node]:
                for n in (child, child + 1):
                    heapq.heappush(open_nodes, (-reach[n], n))
                continue
            start, stop = self.spans[node]
            found = self.vectors[start:stop] @ query
            near = (found >= bound) & (self.ids[start:stop] != query_id)
            if near.any():
                ids = np.concatenate([ids, self.ids[start:stop][near]])
                scores = np.concatenate([scores, found[near]])
                best = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[best], scores[best]
                if len(ids) == k:
                    bound = max(bound, scores[-1])
        return ids, scores


def _matrix(column: pa.Array, width: int | None = None) -> np.ndarray:
    """Vectors as rows; where lengths differ, the missing components are zeros."""
    rows = [np.asarray(v) for v in column.to_numpy(zero_copy_only=False)]
    width = max(map(len, rows), default=0) if width is None else width
    matrix = np.zeros((len(rows), width), np.int64)
    for row, values in zip(matrix, rows):
        row[:len(values)] = values[:width]
    return matrix


def whole_numbers(embedding: Column, scale: int = SCALE) -> Column:
    """Components times ``scale``, rounded down."""
    return F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))


def _search(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The best of each shard for each query that is sent there.

    ``vectors(shard, vec_id, vector)`` come before ``queries`` with the same
    columns and ``bound``: the tree is built, then the queries pass by.
    """
    both = vectors.withColumn("bound", F.lit(None).cast("long")).unionByName(queries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, waiting, tree = None, [], None
        for whole in batches:
            numbers = whole["shard"].to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(numbers)) + 1), len(numbers)]
            for start, stop in zip(cuts, cuts[1:]):
                if start == stop:
                    continue
                batch = whole.slice(start, stop - start)
                if numbers[start] != shard:
                    shard, waiting, tree = numbers[start], [], None
                own = batch["bound"].null_count
                if own:
                    waiting.append(batch.slice(0, own))
                if own == batch.num_rows or not waiting and tree is None:
                    continue
                if tree is None:
                    table = pa.Table.from_batches(waiting).combine_chunks()
                    matrix, waiting = _matrix(table["vector"].combine_chunks()), []
                    tree = KDTree(table["vec_id"].to_numpy(), _exact(matrix))
                yield answers(tree, batch.slice(own))

    def answers(tree: KDTree, batch: pa.RecordBatch) -> pa.RecordBatch:
        asked = batch["vec_id"].to_numpy()
        found = [tree.search(i, q.astype(tree.vectors.dtype), k, b) for i, q, b in zip(
            asked, _matrix(batch["vector"], tree.vectors.shape[1]), batch["bound"].to_pylist())]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(asked, [len(i) for i, _ in found])), pa.array(np.concatenate([i for i, _ in found])),
             pa.array(np.concatenate([s for _, s in found]).astype(np.int64))], ["query_id", "vec_id", "score"])

    return (both.repartition(partitions(vectors.sparkSession), "shard")
            .sortWithinPartitions("shard", F.col("bound").isNotNull())
            .mapInArrow(run, "query_id long, vec_id long, score long"))


def _exact(matrix: np.ndarray) -> np.ndarray:
    """The matrix as doubles, which multiply faster, if all inner products stay exact."""
    largest = int(np.abs(matrix).max(initial=0))
    return matrix.astype(float) if largest < 1 << 20 and matrix.shape[1] < 1 << 12 else matrix


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id",
          vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors with the highest scores.

    Components are compared as whole numbers (see ``whole_numbers``). All rows
    for which ``is_query`` holds are queries; all rows but a query's own are
    candidates, and of equal scores the smaller id comes first. Vectors that
    are null or hold a null or a component that is not finite take no part, nor
    do rows without an id.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    own = written(vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("vec_id"), whole_numbers(F.col(vector_col)).alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks")), "vectors")
    shards = max(1, -(-own.count() // SHARD_ROWS))
    home = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    dealt = own.select(home.alias("shard"), "vec_id", "vector")
    queries = own.where("asks").select("vec_id", "vector").distinct()
    first = written(_search(dealt, queries.select(
        home.alias("shard"), "vec_id", "vector", F.lit(_LEAST).alias("bound")), k), "first")
    bounds = first.groupBy(F.col("query_id").alias("vec_id")).agg(
        F.when(F.count("*") >= k, F.min("score")).otherwise(_LEAST).alias("bound"))
    others = queries.join(bounds, "vec_id", "left").withColumn("shard", F.explode(F.sequence(
        F.lit(0), F.lit(shards - 1)))).where(F.col("shard") != home)
    rest = _search(dealt, others.select("shard", "vec_id", "vector", F.coalesce("bound", F.lit(_LEAST)).alias("bound")), k)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return first.union(rest).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches among all embeddings for every hundredth one."""
    return top_k(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
