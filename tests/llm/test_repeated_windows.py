import random
from collections import Counter

import pytest

from quarry.llm.repeated_windows import cut_repeated_windows, part_lengths
from texts import documents, prose


def by_hand(texts, length):
    split = [(t or "").encode().split() for t in texts]
    windows = [[tuple(w[i:i + length]) for i in range(len(w) - length + 1)] for w in split]
    uses = Counter(x for own in windows for x in own)
    out = []
    for words, own in zip(split, windows):
        gone = {i + k for i, x in enumerate(own) if uses[x] > 1 for k in range(length)}
        out.append((len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return out


@pytest.mark.parametrize(("seed", "length"), [(1, 35), (2, 35), (3, 7), (4, 1)])
def test_matches_all_windows(spark, seed, length):
    rng = random.Random(seed)
    pool = [prose(rng, rng.randrange(20, 200)).split() for _ in range(20)]
    texts = []
    for _ in range(120):
        parts = [prose(rng, rng.randrange(40))]
        for _ in range(rng.randrange(4)):
            piece = rng.choice(pool)
            a = rng.randrange(len(piece))
            parts += [rng.choice([" ", "\n", "\t "]).join(piece[a:a + rng.randrange(20, 120)]), prose(rng, rng.randrange(30))]
        texts.append(" ".join(parts))
    texts += [None, "", " \n", "a " * 34, "b " * 35, "c " * 36, "d e " * 40, prose(rng, 5000, 9), texts[0], texts[0], texts[3] + " x"]
    rows = cut_repeated_windows(documents(spark, texts).repartition(3), length).collect()
    got = {r.doc_id: tuple(r)[1:] for r in rows}
    assert len(rows) == len(texts)
    for i, want in enumerate(by_hand(texts, length)):
        assert got[i] == want, i


def test_repeated_rows_lose_what_they_share(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = spark.createDataFrame([(1, text), (1, text), (1, text + " x"), (None, "y " * 20), (None, None)], "doc_id long, text string")
    assert sorted(r.n_removed for r in cut_repeated_windows(rows).collect()) == [0, 0, 40, 40, 40]


def test_parts_double_up_to_the_window():
    assert part_lengths(35) == [9, 18, 35]
    assert part_lengths(5) == [5]


def test_no_documents(spark):
    assert cut_repeated_windows(documents(spark, ["x"]).limit(0)).count() == 0
