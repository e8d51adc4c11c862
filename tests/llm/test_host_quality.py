import random
import re
from collections import Counter

from quarry.llm.host_quality import judge_by_host
from texts import documents, prose


def by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    grams = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    covered = {j for i in range(len(words) - 4) if grams[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered))


def test_measures(spark):
    rng = random.Random(1)
    texts = [prose(rng, rng.randrange(80), 3) for _ in range(60)] + [
        None, "", " \n\n ", "one", "a b c d e f a b c d e f", "x\ny\nx\nx\n", "#|<> é\x0b*\x1c$  & %", "\n", "end",
        "a b c d e " * 30000, "last\n", "last"]
    rows = judge_by_host(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = by_hand(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, texts[r.doc_id]
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (r.kept and r.base_failed)


def test_bad_host_goes_and_small_host_is_spared(spark):
    good = " ".join(f"word{i}" for i in range(30))
    texts = [good] * 200 + ["spam"] * 90 + [good] * 10 + ["spam", good]
    sources = ["good"] * 200 + ["bad"] * 100 + ["small"] * 2
    kept = {r.doc_id: r.kept for r in judge_by_host(documents(spark, texts, sources)).collect()}
    assert all(kept[i] for i in range(200))
    assert not any(kept[i] for i in range(200, 300))
    assert kept[301] and not kept[300]


def test_no_documents(spark):
    assert judge_by_host(documents(spark, ["x"]).limit(0)).count() == 0
