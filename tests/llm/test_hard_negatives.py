"""Hard negatives against a plain version. All vectors are made up."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from barwise.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, digest string"


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 64, 70), (67, 35, 101), (130, 129, 131), (0, 40, 40)])
def test_strassen(shape):
    n, k, m = shape
    pick = np.random.default_rng(n)
    a, b = pick.integers(-(2**20), 2**20, (n, k)), pick.integers(-(2**20), 2**20, (k, m))
    assert (hard_negatives.strassen(a, b) == a @ b).all()


def _rows():
    pick = random.Random(2)
    rows = [(k, [pick.gauss(0.1, 0.3) for _ in range(5)], pick.choice([1, 1, 1, 2, 3])) for k in range(300)]
    same = [(k, [0.5, 0.25, 0.0, 0.5, 0.5], 1 + k % 2) for k in range(300, 400)]
    odd = [(400, None, 1), (401, [0.1] * 5, None), (402, [0.1, None], 1), (403, [math.nan] * 5, 1), (404, [math.inf] * 5, 2), (None, [0.1] * 5, 1),
           (405, [0.5, 0.5], 1), (410, [], 1), (420, [0.0] * 5, 7), (7, rows[7][1], rows[7][2])]
    return rows + same + odd


def _plain(rows):
    whole = {i: ([math.floor(256 * x) for x in np.float32(v).astype(float)], c) for i, v, c in rows
             if i is not None and v is not None and c is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = []
    for anchor in [i for i in whole if i % 10 == 0]:
        vector, label = whole[anchor]
        score = {i: sum(x * y for x, y in zip(vector, v, strict=False)) for i, (v, _) in whole.items() if i != anchor}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if whole[i][1] == label][:5]:
            near = [i for i in order if whole[i][1] != label and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            found += [(anchor, p, k + 1, i, score[p], score[i]) for k, i in enumerate(near[:3])]
    return sorted(found)


@pytest.mark.parametrize("size", [8192, 37])
def test_mining(spark, monkeypatch, size):
    """The second case splits rows, anchors and tiles, so that heaps are merged."""
    for name in ("ROWS", "ANCHORS", "TILE_ROWS", "TILE_ANCHORS"):
        monkeypatch.setattr(hard_negatives, name, size // (2 if name.startswith("TILE") else 1))
    vectors = spark.createDataFrame([(*r, "x", "y") for r in _rows()], SCHEMA).repartition(3)
    found = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == _plain(_rows())
    assert hard_negatives.mine_hard_negatives(vectors.limit(0), F.col("vec_id") % 10 == 0).count() == 0
