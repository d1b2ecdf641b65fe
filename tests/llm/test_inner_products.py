"""The largest inner products against plain scoring of all rows, on made-up vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerobook.llm import inner_products


def made_up_vectors(n: int = 700) -> list[tuple]:
    """Invented vectors with ties, repeated rows, missing and odd components, and sparse ones."""
    draw = np.random.default_rng(2)
    rows = [(i, (draw.standard_normal(12) * draw.choice([0.05, 1])).tolist()) for i in range(n)]
    rows += [(n + i, rows[i % 7][1]) for i in range(100)]
    rows += [(n + 100 + i, [0.0] * i + [1.0]) for i in range(12)]
    rows += [rows[3], rows[50], (None, rows[1][1]), (2000, None), (2050, [None] * 12), (2100, [float("nan")] * 12), (2150, [math.inf] * 12)]
    return [*rows, (2200, []), (2250, [0.0] * 12), (2300, [1e30] * 12), (-50, rows[0][1]), (2350, [5.0] * 14)]


def plain_search(rows: list[tuple], every: int, k: int) -> list[tuple]:
    whole = []
    for i, vector in rows:
        if vector is not None and all(x is not None and math.isfinite(x) and abs(x) < 65_536 for x in vector):
            whole.append((i, [math.floor(256 * float(np.float32(x))) for x in vector]))
    found = []
    for i, query in {i: v for i, v in whole if i is not None and i % every == 0}.items():
        scores = [(-sum(a * b for a, b in zip(query, v, strict=False)), j is None, j) for j, v in whole if j != i]
        found += [(i, rank, j, -score) for rank, (score, _, j) in enumerate(sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize(("block_rows", "query_rows"), [(16_384, 8_192), (100, 5)])
def test_largest_inner_products(spark, block_rows, query_rows):
    rows = made_up_vectors()
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, block int").repartition(3)
    asks = lambda i: i % 50 == 0
    found = inner_products.largest_inner_products(table, asks, block_rows=block_rows, query_rows=query_rows)
    assert sorted(tuple(r) for r in found.collect()) == plain_search(rows, 50, 5)
    assert inner_products.largest_inner_products(table.where(F.lit(False)), asks).count() == 0
    assert inner_products.largest_inner_products(table.where("vec_id = 50").limit(1), asks).count() == 0


def test_few_rows_stay_possible():
    """Vectors near a query stand out, so the others are given up before all postings are read."""
    draw = np.random.default_rng(1)
    vectors = draw.integers(-100, 100, (5000, 16))
    query = vectors[7]
    index = inner_products.ImpactIndex(vectors)
    possible = index.possible(query, 3)
    scores = vectors @ query
    assert set(np.flatnonzero(scores >= np.sort(scores)[-3])) <= set(possible.tolist())
    assert len(possible) < 1000
