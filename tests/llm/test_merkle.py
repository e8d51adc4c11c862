import hashlib

import pytest
from pyspark.sql import functions as F

from quarry.llm.merkle import prove_rows
from texts import SCHEMA

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    values = (None if row[c] is None else str(row[c]) for c in COLUMNS)
    return sha(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def tree(nodes):
    """The root of a list of nodes, and each one's siblings with their side."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, merged = [], []
        for i in range(0, len(nodes), 2):
            pair = nodes[i:i + 2]
            for side, other in ((0, 1), (1, 0)):
                for m in members[i + side] if side < len(pair) else ():
                    paths[m].append((pair[other] if other < len(pair) else None, side))
            above.append(sha(*pair))
            merged.append(sum(members[i:i + 2], []))
        nodes, members = above, merged
    return nodes[0], paths


def by_hand(rows, later):
    langs = sorted({r["lang"] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    order = {lang: sorted((i for i, r in enumerate(rows) if r["lang"] == lang),
                          key=lambda i: (rows[i]["doc_id"] is not None, rows[i]["doc_id"] or 0, leaf(rows[i]))) for lang in langs}
    below = {lang: tree([leaf(rows[i]) for i in order[lang]]) for lang in langs}
    root, above = tree([below[lang][0] for lang in langs])
    out = []
    for lang, top in zip(langs, above):
        for i, path in zip(order[lang], below[lang][1]):
            folded = leaf({**rows[i], "n_chars": later[i]})
            for other, side in path + top:
                folded = sha(other, folded) if side and other else sha(folded, other or "")
            proof = sha(*(other or "" for other, _ in path + top))
            out.append((rows[i]["doc_id"], leaf(rows[i]), below[lang][0], root, proof, folded, folded == root))
    return out


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 33, None: 1, "": 2, "é": 3}, {"a": 70, "b": 32, "c": 1100, "Z": 31},
                                   {f"l{i}": 1 + i % 3 for i in range(40)}, {None: 64}])
def test_matches_a_tree_built_by_hand(spark, sizes):
    rows, later = [], []
    for lang, n in sizes.items():
        for _ in range(n):
            i = len(rows)
            rows.append({"doc_id": None if i == 7 else i * 37 % 5000 if i % 11 else 3, "lang": lang, "source": ["s", None, ""][i % 3],
                         "text": [None, "", "é:1-", "long " * 3000][i % 4], "n_chars": None if i % 5 == 0 else i})
            later.append(None if i % 5 == 0 else i + (i % 7 == 0))
    data = spark.createDataFrame([(r["doc_id"], r["text"], r["lang"], r["source"], r["n_chars"], n, "x") for r, n in zip(rows, later)],
                                 SCHEMA + ", n_now long, tree string").repartition(3)
    got = [tuple(r) for r in prove_rows(data, "doc_id", "lang", COLUMNS, {"n_chars": "n_now"}).collect()]
    assert sorted(got, key=str) == sorted(by_hand(rows, later), key=str)


def test_many_nodes_climb_by_shuffle_joins(spark, monkeypatch):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("string").alias("lang"))
    few = sorted(map(tuple, prove_rows(rows, "doc_id", "lang", ["doc_id"]).collect()))
    monkeypatch.setattr("quarry.llm.merkle.BROADCAST_NODES", 3)
    assert sorted(map(tuple, prove_rows(rows, "doc_id", "lang", ["doc_id"]).collect())) == few
    assert all(r[-1] for r in few)


def test_repeated_rows_and_no_rows(spark):
    rows = spark.createDataFrame([(1, "x", "en", "a", 1)] * 3, SCHEMA)
    assert [r.verified for r in prove_rows(rows, "doc_id", "lang", COLUMNS).collect()] == [True] * 3
    assert prove_rows(rows.limit(0), "doc_id", "lang", COLUMNS).count() == 0
