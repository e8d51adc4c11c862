import math
import random

import pytest

from quarry.llm.pivot_search import quantise, top_products


@pytest.mark.parametrize("rows,same", [(400, 0), (300, 120)])
def test_matches_brute_force(spark, rows, same):
    rng = random.Random(rows)
    vectors = [(i, [rng.gauss(0, 1) for _ in range(8)]) for i in range(rows)]
    vectors[:same] = [(i, [0.5] * 8) for i in range(same)]  # ties over many equal vectors
    vectors += [(9000, None), (9001, [1.0, None] + [0.0] * 6), (9002, [float("nan")] * 8),
                (9003, [float("inf")] * 8), (9004, [0.0] * 8), (9005, [])]
    table = quantise(spark.createDataFrame(vectors, "id long, v array<float>"), "id", "v")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score)
           for r in top_products(table, table.where("vec_id % 7 = 0"), k=3).collect()}
    import numpy as np
    whole = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v in vectors if i < 9000 or i > 9003}
    want = {}
    for q in whole:
        if q % 7 == 0:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
            want.update({(q, k + 1): (i, -s) for k, (s, i) in enumerate(scores[:3])})
    assert got == want


def test_few_and_no_vectors(spark):
    table = quantise(spark.createDataFrame([(0, [1.0]), (1, [2.0])], "id long, v array<double>"), "id", "v")
    assert [tuple(r) for r in top_products(table, table.where("vec_id = 0")).collect()] == [(0, 1, 1, 256 * 512)]
    assert top_products(table.limit(0), table).count() == 0
