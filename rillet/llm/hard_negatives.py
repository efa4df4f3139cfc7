"""Hard negatives for contrastive training: near vectors of another label.

Anchors are compared with all candidates in tiles. The inner products of a tile
come from Strassen's multiplication of two whole-number matrices, which is exact:
sums wrap around at 64 bits, and so come out right wherever the inner product fits.

Every tile keeps the few best candidates of an anchor, and those of all tiles are
merged: first the positives, then, between the two bounds that each positive's
score sets, the negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm.frames import written
from rillet.sources.tables import read_table

SCALE = 256
#: Positives of an anchor, and negatives of an anchor and positive.
POSITIVES, NEGATIVES = 5, 3
#: Candidates of a tile, about, and anchors that are compared with it at a time.
TILE_ROWS, ANCHOR_ROWS = 1 << 14, 1 << 8
#: Matrices with a side up to this are multiplied directly.
LEAF = 32


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices by Strassen's recursion.

    Odd sides get a row or column of zeros, which the result leaves out.
    """
    (rows, inner), columns = a.shape, b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        return _direct(a, b)
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    r, i, c = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:r, :i], a[:r, i:], a[r:, :i], a[r:, i:]
    b11, b12, b21, b22 = b[:i, :c], b[:i, c:], b[i:, :c], b[i:, c:]
    m1 = multiply(a11 + a22, b11 + b22)
    m2 = multiply(a21 + a22, b11)
    m3 = multiply(a11, b12 - b22)
    m4 = multiply(a22, b21 - b11)
    m5 = multiply(a11 + a12, b22)
    m6 = multiply(a21 - a11, b11 + b12)
    m7 = multiply(a12 - a22, b21 + b22)
    product = np.empty((2 * r, 2 * c), np.int64)
    product[:r, :c] = m1 + m4 - m5 + m7
    product[:r, c:] = m3 + m5
    product[r:, :c] = m2 + m4
    product[r:, c:] = m1 - m2 + m3 + m6
    return product[:rows, :columns]


def _direct(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product as it is written down; in doubles, which are faster, where they hold every sum exactly."""
    largest = float(np.abs(a.astype(float)).max(initial=0)) * float(np.abs(b.astype(float)).max(initial=0))
    if largest * a.shape[1] < 2**53:
        return (a.astype(float) @ b.astype(float)).astype(np.int64)
    return a @ b


def best(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest allowed scores of every row, ties to the smaller id."""
    if k < scores.shape[1]:
        least = np.iinfo(np.int64).min
        bound = np.partition(np.where(allowed, scores, least), -k, axis=1)[:, -k, None]
        allowed = allowed & (scores >= bound)
    row, column = np.nonzero(allowed)
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], column[place < k]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    matrix = np.zeros((len(column), width), np.int64)
    for row, values in zip(matrix, column.to_numpy(zero_copy_only=False)):
        row[:len(values)] = values
    return matrix


Select = Callable[[np.ndarray, pa.RecordBatch, pa.Table], pa.RecordBatch]


def _compare(candidates: DataFrame, anchors: DataFrame, tiles: int, width: int, select: Select, schema: str) -> DataFrame:
    """What ``select`` picks from the scores of all anchors in every tile of candidates.

    A tile's candidates come first, then the anchors pass by in blocks.
    """
    tile = F.pmod(F.xxhash64("vec_id"), F.lit(tiles)).cast("int")
    extra = [f for f in anchors.schema.fields if f.name not in candidates.columns]
    waiting = candidates.select(tile.alias("tile"), F.lit(False).alias("asks"), "*", *(
        F.lit(None).cast(f.dataType).alias(f.name) for f in extra))
    asking = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))).alias("tile"), F.lit(True).alias("asks"),
                            *candidates.columns, *(f.name for f in extra))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, parts, own, matrix = None, [], None, None
        for whole in batches:
            keys = whole["tile"].to_numpy() * 2 + whole["asks"].to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1), len(keys)]
            for start, stop in zip(cuts, cuts[1:]):
                if start == stop:
                    continue
                batch = whole.slice(start, stop - start)
                if keys[start] // 2 != now:
                    now, parts, own = keys[start] // 2, [], None
                if keys[start] % 2 == 0:
                    parts.append(batch)
                    continue
                if not parts:
                    continue  # no candidate fell into this tile
                if own is None:
                    own = pa.Table.from_batches(parts).combine_chunks()
                    matrix = _matrix(own["vector"].combine_chunks(), width).T
                for at in range(0, batch.num_rows, ANCHOR_ROWS):
                    block = batch.slice(at, ANCHOR_ROWS)
                    yield select(multiply(_matrix(block["vector"], width), matrix), block, own)

    return (waiting.union(asking).repartition(min(tiles, 100_000) if tiles > 1 else 1, "tile")
            .sortWithinPartitions("tile", "asks").mapInArrow(run, schema))


def _positives(scores: np.ndarray, anchors: pa.RecordBatch, candidates: pa.Table) -> pa.RecordBatch:
    ids, asked = candidates["vec_id"].to_numpy(), anchors["vec_id"].to_numpy()
    same = anchors["label"].to_numpy()[:, None] == candidates["label"].to_numpy()
    row, column = best(scores, same & (asked[:, None] != ids), ids, POSITIVES)
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (asked[row], ids[column], scores[row, column])],
                                      ["anchor_id", "positive_id", "positive_score"])


def _negatives(scores: np.ndarray, anchors: pa.RecordBatch, candidates: pa.Table) -> pa.RecordBatch:
    ids, asked = candidates["vec_id"].to_numpy(), anchors["vec_id"].to_numpy()
    other = anchors["label"].to_numpy()[:, None] != candidates["label"].to_numpy()
    positives = anchors["positives"].to_pylist()
    found = []
    for i in range(max(map(len, positives))):  # at most POSITIVES
        has = np.array([n for n, own in enumerate(positives) if len(own) > i])
        score = np.array([positives[n][i]["positive_score"] for n in has])
        low, high = -(-score // 2), score * 19 // 20  # 50 % and 95 % of the positive's score
        own = scores[has]
        row, column = best(own, other[has] & (own >= low[:, None]) & (own <= high[:, None]), ids, NEGATIVES)
        positive = np.array([positives[n][i]["positive_id"] for n in has])
        found.append((asked[has][row], positive[row], score[row], ids[column], own[row, column]))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], [
        "anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])


def mine(vectors: DataFrame, is_anchor: Column, label: Column | None = None, id_col: str = "vec_id",
         vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """The hardest negatives of every anchor and each of its best positives.

    An anchor's positives are the ``POSITIVES`` rows of its label with the highest scores.
    For each, the ``NEGATIVES`` best rows of other labels that score between 50 % and 95 % of
    the positive are returned, as ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``. Ties go to the smaller id. Scores are inner products of
    components times ``SCALE``, rounded down. ``label`` may compute the label.

    Rows with a null id, label or vector, or with a null or non-finite component, take no
    part. Of rows with the same id the one with the greatest label and vector counts. Vectors of
    different lengths are compared as if the shorter one ended in zeros.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * SCALE))
    kept = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
    rows = written(kept.select(
        F.col(id_col).cast("long").alias("vec_id"), (F.col(label_col) if label is None else label).cast("long").alias("label"),
        whole.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor")).groupBy("vec_id").agg(
        F.max(F.struct("label", "vector", "anchor")).alias("row")).select("vec_id", "row.*"), "vectors")
    n, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    tiles = max(1, round(n / TILE_ROWS))
    candidates = rows.select("vec_id", "label", "vector")
    anchors = rows.where("anchor").select(*candidates.columns)

    best_first = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    positives = _compare(candidates, anchors, tiles, width, _positives, "anchor_id long, positive_id long, positive_score long")
    positives = positives.withColumn("place", F.row_number().over(best_first)).where(F.col("place") <= POSITIVES)
    windows = written(positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")), "positives")

    found = _compare(candidates, anchors.join(windows, "vec_id"), tiles, width, _negatives,
                     "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    best_first = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= NEGATIVES).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def embedding_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding; every seventh one counts under the next label."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, moved)
