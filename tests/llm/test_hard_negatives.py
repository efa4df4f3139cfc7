"""Strassen's multiplication, and hard negatives against a search of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rillet.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 40, 35), (70, 65, 131), (0, 64, 64)])
def test_products_are_exact(shape):
    rng = np.random.default_rng(1)
    for size in (300, 2**28):
        a, b = rng.integers(-size, size, shape[:2]), rng.integers(-size, size, shape[1:])
        assert (hn.multiply(a, b) == a @ b).all()


def plain_negatives(rows: list[tuple]) -> set[tuple]:
    whole = [(i, lab, [math.floor(x * 256) for x in v]) for i, v, lab, *_ in rows
             if None not in (i, lab, v) and all(x is not None and math.isfinite(x) for x in v)]
    found = set()
    for anchor, label, vector in whole:
        if anchor % 5:
            continue
        scores = sorted((-sum(x * y for x, y in zip(vector, v)), i, lab) for i, lab, v in whole if i != anchor)
        for ps, positive, _ in [s for s in scores if s[2] == label][:hn.POSITIVES]:
            fit = [s for s in scores if s[2] != label and 50 * -ps <= 100 * -s[0] <= 95 * -ps]
            found |= {(anchor, positive, rank, i, -ps, -ns) for rank, (ns, i, _) in enumerate(fit[:hn.NEGATIVES], 1)}
    return found


@pytest.mark.parametrize("tile_rows", [40, 10_000])
def test_negatives_equal_a_search_of_all_pairs(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(hn, "TILE_ROWS", tile_rows)
    monkeypatch.setattr(hn, "LEAF", 4)
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in np.float32(rng.normal(size=9) + i % 3)], int(rng.integers(4)), "x") for i in range(300)]
    rows += [(300 + i, rows[5][1], i % 3, None) for i in range(30)]  # ties
    rows += [(400, None, 1, None), (405, [1.0, None], 1, None), (410, [math.nan] * 9, 2, None), (415, [math.inf], 0, None),
             (420, rows[1][1], None, None), (None, rows[1][1], 1, None), (425, [2.0, 1.0], 1, None), (430, [], 0, None)]
    found = hn.mine(spark.createDataFrame(rows + rows[:20], SCHEMA).repartition(3), F.col("vec_id") % 5 == 0)
    assert {tuple(r) for r in found.collect()} == plain_negatives(rows)
    assert found.count() == len(plain_negatives(rows)) > 500
    assert hn.mine(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 5 == 0).count() == 0
