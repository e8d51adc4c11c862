import random

import pytest

from quarry.llm.mixture import mix_sources, source_targets
from texts import documents, prose


def targets_by_hand(sizes, weights, most):
    order = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, free, left = {}, set(order), sum(sizes.values())
    while free:
        unit = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * unit > most * sizes[s]}
        if not full:
            return target | {s: weight[s] * unit for s in free}
        target |= {s: most * sizes[s] for s in full}
        left -= sum(target[s] for s in full)
        free -= full
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100}, {"a": 10, "b": 1, "B": 2, "é": 900, None: 50}, {"a": 0, "b": 7}, {"a": 5}])
def test_targets(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in source_targets(table, (1, 2, 3), 3).collect()}
    assert got == pytest.approx(targets_by_hand(sizes, (1, 2, 3), 3))


def test_mix_meets_targets(spark):
    rng = random.Random(3)
    texts = [prose(rng, rng.randrange(1, 60)) for _ in range(900)] + [None, "", "  "]
    docs = documents(spark, texts, ["hot"] * 7 + ["b", "c", None])
    rows = mix_sources(docs).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    assert all(r["size"] == len((texts[r.doc_id] or "").split()) for r in rows)
    assert all(r.taken == r.copies * r["size"] <= 3 * r["size"] for r in rows)
    taken, target = {}, {}
    for r in rows:
        source = r.doc_id % 10 if r.doc_id % 10 > 6 else 0
        taken[source] = taken.get(source, 0) + r.taken
        target[source] = r.target
    assert all(abs(taken[s] - target[s]) <= 60 for s in taken)
    assert {(r.doc_id, r.taken) for r in mix_sources(docs.repartition(5)).collect()} == {(r.doc_id, r.taken) for r in rows}


def test_long_documents_are_drawn_more_often(spark):
    texts = ["word " * (2000 if i % 2 else 20) for i in range(2000)]
    rows = mix_sources(documents(spark, texts, ["a", "a", "b", "b"]), weights=(1, 3)).collect()
    half = [r for r in rows if r.target < r.source_size]
    long, short = ([r.copies for r in half if r["size"] == n] for n in (2000, 20))
    assert sum(long) / len(long) > sum(short) / len(short) + 0.2
    assert abs(sum(r.taken for r in half) - half[0].target) <= 2000


def test_no_documents(spark):
    assert mix_sources(documents(spark, ["x"]).limit(0)).count() == 0
