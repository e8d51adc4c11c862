"""Randomised check of the whole-word counters against a tokenising formulation."""

from __future__ import annotations

import random
import unicodedata

from quarry.functions.text import NEGATIVE_WORDS, POSITIVE_WORDS, sentiment_lexicon


def _is_word_char(ch: str) -> bool:
    return ch == "_" or unicodedata.category(ch).startswith("L") or unicodedata.category(ch) == "Nd"


def _tokens(text: str) -> list[str]:
    out, cur = [], []
    for ch in text:
        if _is_word_char(ch):
            cur.append(ch)
        elif cur:
            out.append("".join(cur))
            cur = []
    if cur:
        out.append("".join(cur))
    return out


def _texts(n: int, seed: int = 7) -> list[str]:
    # Generated texts: list words, their fragments and extensions, other scripts,
    # digits, underscores, punctuation and emoji glued in random ways.
    rng = random.Random(seed)
    pieces = list(POSITIVE_WORDS + NEGATIVE_WORDS) + ["GREAT", "Clean", "lovely", "uncomfortably", "badge",
                                                      "poorly", "great2", "_love", "amor", "точно", "好",
                                                      "éclat", "x", "9"]
    seps = [" ", "  ", ",", ".", "!", "-", "_", "\n", "\t", "😀", "é", "", "'", "2"]
    return ["".join(rng.choice(pieces) + rng.choice(seps) for _ in range(rng.randint(0, 8))) for _ in range(n)]


def test_whole_word_counts_match_tokenising(spark):
    texts = _texts(400)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, c string")
    s = sentiment_lexicon("c")
    got = {r.i: (r.p, r.n) for r in df.select("i", s["positive_words"].alias("p"),
                                               s["negative_words"].alias("n")).collect()}
    for i, text in enumerate(texts):
        toks = _tokens(text.lower())
        pos = 1 + sum(1 for t in toks if t in POSITIVE_WORDS)
        neg = 1 + sum(1 for t in toks if t in NEGATIVE_WORDS)
        assert got[i] == (pos, neg), repr(text)
