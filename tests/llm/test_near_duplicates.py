import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import near_duplicates as near_duplicates_module
from quarry.llm.components import connected_components
from quarry.llm.near_duplicates import near_duplicates, text_shingles, tree_nodes
from texts import documents, prose


def groups_by_hand(texts, words):
    sets = [text_shingles(t, words) if (t or "").split() else set() for t in texts]
    name = list(range(len(texts)))

    def root(i):
        while name[i] != i:
            i = name[i]
        return i

    for i in range(len(texts)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                name[b] = a
    return [(len(sets[i]), root(i)) for i in range(len(texts))]


def edited(rng, text, changes):
    words = text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("words", [2, 5])
def test_matches_all_pairs(spark, words):
    rng = random.Random(words)
    texts = []
    for _ in range(40):
        base = prose(rng, rng.randrange(20, 200), 5000)
        texts += [base] + [edited(rng, base, rng.randrange(0, 7)) for _ in range(rng.randrange(6))]
    texts += [None, "", " \n", "One two", "one  TWO", "two one", "one", "É a b c d e f", "é a b c d e f", texts[0].upper()]
    rng.shuffle(texts)
    rows = near_duplicates(documents(spark, texts), words=words).collect()
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in rows}
    assert len(rows) == len(texts)
    assert [got[i] for i in range(len(texts))] == groups_by_hand(texts, words)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_one_large_dense_group(spark):
    """More near copies than one node compares at once, all edits of one text."""
    rng = random.Random(6)
    base = prose(rng, 400, 10**6)
    texts = [edited(rng, base, 2) for _ in range(1500)] + [prose(rng, 100, 10**6) for _ in range(50)]
    got = {r.doc_id: r.component_id for r in near_duplicates(documents(spark, texts)).collect()}
    assert {got[i] for i in range(1500)} == {0}
    assert all(got[i] == i for i in range(1500, 1550))


def test_large_group_around_one_text(spark, monkeypatch):
    """Edits that are alike to one text but not to each other, in nodes that stay large."""
    monkeypatch.setattr(near_duplicates_module, "ROUNDS", 1)
    monkeypatch.setattr(near_duplicates_module, "NODE_ROWS", 32)
    monkeypatch.setattr(near_duplicates_module, "ANCHORS", 1)
    rng = random.Random(8)
    base = prose(rng, 300, 10**6)
    texts = [base] + [edited(rng, base, 5) for _ in range(600)]
    got = near_duplicates(documents(spark, texts)).collect()
    assert [r.doc_id for r in got if r.component_id != 0] == []


def test_pairs_in_a_crowded_family_meet(spark, monkeypatch):
    """Pairs at the threshold, in nodes that branch in every round because all sketches are similar."""
    monkeypatch.setattr(near_duplicates_module, "NODE_ROWS", 32)
    rng = np.random.default_rng(4)
    rows, shared = [], rng.integers(0, 1 << 16, 128)
    for pair in range(500):
        own = np.tile(shared, (2, 1))
        apart = rng.permutation(128)[:25]
        own[0, apart[:12]], own[1, apart[12:]] = rng.integers(0, 1 << 16, 12), rng.integers(0, 1 << 16, 13)
        rows += [(2 * pair + i, bytearray(own[i].astype("<u2").tobytes())) for i in range(2)]
    nodes = tree_nodes(spark.createDataFrame(rows, "doc_id long, tokens binary"))
    met = nodes.groupBy("node", F.expr("doc_id div 2 as pair")).agg(F.countDistinct("doc_id").alias("docs")).where("docs = 2")
    assert met.select("pair").distinct().count() >= 499


def test_a_linked_group_branches_no_further(spark, monkeypatch):
    """Documents enter few nodes once they are linked, and still meet the similar ones that are not."""
    monkeypatch.setattr(near_duplicates_module, "NODE_ROWS", 32)
    rng = np.random.default_rng(5)
    rows, shared = [], rng.integers(0, 1 << 16, 128)
    for doc in range(400):
        own = shared.copy()
        own[rng.permutation(128)[:6]] = rng.integers(0, 1 << 16, 6)
        rows.append((doc, 0 if doc < 390 else doc, bytearray(own.astype("<u2").tobytes())))
    nodes = tree_nodes(spark.createDataFrame(rows, "doc_id long, component long, tokens binary")).toPandas()
    assert len(nodes) < 30 * len(rows)
    with_linked = nodes[nodes.node.isin(nodes.node[nodes.doc_id < 390])]
    assert set(range(390, 400)) <= set(with_linked.doc_id)


def test_no_documents(spark):
    assert near_duplicates(documents(spark, ["x"]).limit(0)).count() == 0


def test_components_of_a_chain(spark):
    links = spark.range(1, 100).selectExpr("id as a", "id + 1 as b").union(spark.sql("select 500L, 400L"))
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 1 for i in range(1, 101)} | {400: 400, 500: 400}
