import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm.gru import AttentiveGRU
from quarry.llm.toxicity import add_toxicity, fit_model, train_toxicity
from texts import documents, prose


def test_gradients_match_differences():
    rng = np.random.default_rng(2)
    net = AttentiveGRU(features=3, hidden=4)
    net.weights = {k: v.astype(np.float64) + rng.normal(0, 0.1, v.shape) for k, v in net.weights.items()}
    x, y = rng.normal(size=(6, 3, 5)), np.array([0, 1, 1, 0, 1.0])
    mask = (np.arange(6)[:, None] < [6, 1, 3, 6, 2]).astype(float)
    _, grads = net.gradients(x, mask, y)
    for name, weight in net.weights.items():
        for at in list(np.ndindex(weight.shape))[::5]:
            weight[at] += 1e-5
            up = net.gradients(x, mask, y)[0]
            weight[at] -= 2e-5
            down = net.gradients(x, mask, y)[0]
            weight[at] += 1e-5
            assert grads[name][at] == pytest.approx((up - down) / 2e-5, abs=1e-6), name


def test_finds_held_out_toxic_documents(spark, sf_dir):
    """Labels of a third of the documents are kept from the training."""
    where = os.path.join(os.path.dirname(sf_dir), "sf0.1")
    docs = spark.read.parquet(f"{where}/documents.parquet")
    labels = spark.read.parquet(f"{where}/labels.parquet")
    model = train_toxicity(docs, labels.where("doc_id % 3 != 0"))
    scored = add_toxicity(docs.select("doc_id", "text"), model).join(labels.where("doc_id % 3 = 0"), "doc_id")
    right = scored.groupBy("toxic").agg(F.avg((F.col("toxicity") >= 0.7).cast("int")).alias("flagged")).collect()
    flagged = {r.toxic: r.flagged for r in right}
    assert flagged[1] > 0.9 and flagged[0] < 0.02


def test_odd_rows(spark):
    rng = random.Random(4)
    texts = [prose(rng, 40) + (" vile" if i % 2 else "") for i in range(200)]
    model = fit_model(texts, np.arange(200) % 2)
    odd = [None, "", " \n", "w", "x" * 100_000, "fine " * 50_000 + "vile", texts[0], texts[0]]
    got = {r.doc_id: r for r in add_toxicity(documents(spark, odd), model).collect()}
    assert len(got) == len(odd) and all(0 <= r.toxicity <= 1 for r in got.values())
    assert got[0].toxicity == got[1].toxicity == got[2].toxicity == 0
    assert got[5].toxicity > 0.7 and got[6].toxicity == got[7].toxicity < 0.7
    assert got[6].text == texts[0]
    assert add_toxicity(documents(spark, odd).limit(0), model).count() == 0
    with pytest.raises(ValueError, match="Text"):
        add_toxicity(documents(spark, odd), model, "Text")


def test_without_toxic_labels():
    assert fit_model(["a b", "c"], np.zeros(2, int)).score(np.frombuffer(b"a b", np.uint8), np.array([0, 3])) < 0.1
    assert fit_model([], np.zeros(0, int)).score(np.frombuffer(b"a b", np.uint8), np.array([0, 3])) < 0.1
