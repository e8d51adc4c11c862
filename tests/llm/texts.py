"""Small corpora for the tests; all texts are made up."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng: random.Random, words: int, vocabulary: int = 400) -> str:
    out = []
    for _ in range(words):
        out.append(f"{'ABcdéß'[rng.randrange(6)]}w{rng.randrange(vocabulary)}")
        if rng.random() < 0.08:
            out.append("\n" if rng.random() < 0.5 else " \t ")
    return " ".join(out)


def documents(spark, texts, sources=None):
    rows = [(i, t, "en", (sources or ["a", "b", None])[i % len(sources or "abc")], None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)
