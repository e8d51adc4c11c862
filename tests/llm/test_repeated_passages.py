import random

import pytest

from quarry.llm import repeated_passages
from quarry.llm.repeated_passages import cut_repeated_passages
from texts import documents


def by_hand(texts, length):
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        own = [data[i:i + length] for i in range(len(data) - length + 1)]
        for i, string in enumerate(own):
            if string in seen:
                gone[i:i + length] = b"\1" * length
        seen.update(own)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_matches_all_strings(spark, seed):
    rng = random.Random(seed)
    noise = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    pool = [noise(rng.randrange(30, 400)) for _ in range(30)]
    texts = []
    for _ in range(150):
        parts = [noise(rng.randrange(80))]
        for _ in range(rng.randrange(4)):
            piece = rng.choice(pool)
            a = rng.randrange(len(piece))
            parts += [piece[a:a + rng.randrange(20, 300)], noise(rng.randrange(60))]
        texts.append("".join(parts))
    texts += [None, "", "x" * 49, "x" * 50, "x" * 51, "x" * 3000, "x" * 49 + "y", "ab" * 400, "b" + "ab" * 90,
              texts[0], texts[0], texts[5] + texts[9], "é" * 200]
    rows = cut_repeated_passages(documents(spark, texts).repartition(3)).collect()
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows}
    assert len(rows) == len(texts)
    for i, want in enumerate(by_hand(texts, 50)):
        assert got[i] == want, i


def test_texts_are_never_shuffled(spark, monkeypatch):
    texts = [f"{i % 7} " * 40 for i in range(40)]
    docs = documents(spark, texts).select("doc_id", "text").unionAll(spark.createDataFrame([(None, "x" * 60)], "doc_id long, text string"))
    whole = {(r.doc_id, r.n_removed, bytes(r.kept)) for r in cut_repeated_passages(docs).collect()}
    monkeypatch.setattr(repeated_passages, "BROADCAST_DOCS", 10)
    monkeypatch.setattr(repeated_passages, "stored", lambda df, name: df.localCheckpoint())
    cut = cut_repeated_passages(docs)
    plan = cut._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "hashpartitioning" not in plan
    rows = cut.collect()
    assert len(rows) == 41 and {(r.doc_id, r.n_removed, bytes(r.kept)) for r in rows} == whole


def test_no_documents(spark):
    assert cut_repeated_passages(documents(spark, ["x"]).limit(0)).count() == 0
