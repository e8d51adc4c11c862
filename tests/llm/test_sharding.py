import math

import numpy as np
import pytest

from quarry.llm.sharding import communication_matrix, hypergeometric, shuffle_into_shards


def test_matrix_has_exact_sums():
    sizes = [5, 0, 1000, 3, 77]
    matrix = communication_matrix(sizes, 8, seed=4)
    assert matrix.sum(axis=1).tolist() == sizes
    assert np.ptp(matrix.sum(axis=0)) <= 1 and (matrix >= 0).all()


@pytest.mark.parametrize("rows", [0, 1, 5, 5003])
def test_shards_are_equal_and_slots_gapless(spark, rows):
    table = spark.range(rows).selectExpr("if(id % 100 = 7, null, id div 3) as k", "id as v")
    got = shuffle_into_shards(table, "k", shards=8)
    placed = got.collect()
    assert sorted(r.v for r in placed) == list(range(rows))
    by_shard = {s: sorted(r.slot for r in placed if r.shard == s) for s in range(8)}
    assert all(slots == list(range(len(slots))) for slots in by_shard.values())
    assert max(map(len, by_shard.values())) - min(map(len, by_shard.values())) <= 1
    again = shuffle_into_shards(table.repartition(7), "k", shards=8)
    assert {tuple(r) for r in again.collect()} == {tuple(r) for r in placed}


def test_order_is_random(spark):
    placed = shuffle_into_shards(spark.range(20000), "id", shards=4).toPandas().astype(float)
    assert abs(placed["id"].corr(placed["slot"])) < 0.03
    assert abs(placed["id"].corr(placed["shard"])) < 0.03


def test_taken_names(spark):
    with pytest.raises(ValueError, match="slot"):
        shuffle_into_shards(spark.range(3).selectExpr("id", "id as Slot"), "id", 2)


def test_draws_from_large_populations_follow_the_exact_law(monkeypatch):
    monkeypatch.setattr("quarry.llm.sharding.NUMPY_LIMIT", 1)
    rng, tries = np.random.default_rng(4), 20_000
    for good, bad, draws in ((12, 30, 9), (12, 30, 35), (40, 7, 20), (2500, 3000, 5)):
        seen = np.bincount([hypergeometric(rng, good, bad, draws) for _ in range(tries)], minlength=draws + 1)
        law = np.array([math.comb(good, k) * math.comb(bad, draws - k) / math.comb(good + bad, draws) for k in range(draws + 1)])
        assert seen[law == 0].sum() == 0
        assert np.abs(seen - tries * law).max() < 5 * np.sqrt(tries * law.max())


def test_matrix_of_billions_of_rows_is_drawn_without_replacement():
    sizes = [3 * 10**9, 10**9, 4 * 10**9 + 1]
    drawn = np.array([communication_matrix(sizes, 4, seed) for seed in range(400)])
    assert (drawn.sum(axis=2) == sizes).all()
    assert np.ptp(drawn.sum(axis=1)) == 1
    total, shard = sum(sizes), sum(sizes) / 4
    for i, size in enumerate(sizes):  # with replacement the variance would be up to twice as large
        variance = shard * (size / total) * (1 - size / total) * (total - shard) / (total - 1)
        assert 0.85 < drawn[:, i].var(axis=0).mean() / variance < 1.15
