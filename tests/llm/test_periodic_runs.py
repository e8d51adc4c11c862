import hashlib
import random

import numpy as np
import pytest

from quarry.llm.periodic_runs import find_periodic_runs, segment_runs, summarise_runs
from texts import documents, prose


def all_runs(words, repeats=3, length=24):
    """Every lag against every word."""
    found, taken = [], set()
    for q in range(1, len(words) // repeats + 1):
        i = 0
        while i + q < len(words):
            n = 0
            while i + n + q < len(words) and words[i + n] == words[i + n + q]:
                n += 1
            if n and n + q >= max(length, repeats * q) and (i, n + q) not in taken:
                found.append((i, n + q, q))
                taken.add((i, n + q))
            i += n + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def folded(text):
    words = (text or "").split()
    gone = {i for s, n, q in all_runs(words) for i in range(s + q, s + n)}
    return all_runs(words), " ".join(w for i, w in enumerate(words) if i not in gone)


def looped(rng, words, period, length):
    return [words[rng.randrange(len(words))] for _ in range(period)] * (length // period + 1)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_matches_every_lag_and_word(spark, seed):
    rng = random.Random(seed)
    letters = ["a", "b", "é", "A"][:2 + seed % 3]
    texts = [None, "", " \n", "a", "a " * 23, "a " * 24, "a\tb\n" * 12, "a b c " * 7 + "x", "w " * 3000]
    for _ in range(150):
        parts = []
        for _ in range(rng.randrange(1, 6)):
            parts += looped(rng, letters, rng.randrange(1, 12), rng.randrange(1, 60))[:rng.randrange(1, 60)]
            parts += prose(rng, rng.randrange(8)).split()
        texts.append(" ".join(parts))
    texts += [prose(rng, 3000, 20), " ".join(prose(rng, 90).split() * 5), texts[-1], texts[-1]]
    rows = find_periodic_runs(documents(spark, texts).repartition(3)).collect()
    got = {r.doc_id: ([tuple(run) for run in r.runs], r.collapsed) for r in rows}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert got[i] == folded(text), i


@pytest.mark.parametrize("pairs", [1, 50])
def test_lags_scanned_in_parts_find_the_same_runs(monkeypatch, pairs):
    monkeypatch.setattr("quarry.llm.periodic_runs.PAIRS", pairs)
    rng = random.Random(5)
    for _ in range(60):
        words = sum((looped(rng, [1, 2, 3], rng.randrange(1, 9), 50)[:rng.randrange(60)] for _ in range(4)), [])
        assert segment_runs(np.array(words, dtype=np.uint64), 3, 24) == all_runs(words)


def test_no_documents(spark):
    assert find_periodic_runs(documents(spark, ["x"]).limit(0)).count() == 0


def test_summary_names_the_run_with_most_periods(spark):
    rows = summarise_runs(find_periodic_runs(documents(spark, ["x " + "a b " * 12 + "c d " * 12 + "e " * 23, None]))).collect()
    got = {r.doc_id: tuple(r)[1:] for r in rows}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got[0] == (2, 1, 24, 2, 12000, sha("1,24,2\n25,24,2\n"), sha("x a b c d " + " ".join("e" * 23)))
    assert got[1] == (0, None, None, None, None, sha(""), sha(""))
