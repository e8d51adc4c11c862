import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from quarry.llm.packing import pack_documents
from texts import documents, prose


def test_every_token_lies_in_one_piece(spark):
    rng = random.Random(8)
    texts = [prose(rng, int(rng.paretovariate(0.8)) % 3000) for _ in range(300)] + [
        None, "", "don't we'll '' !!'s  x\n\n y \t", "a<|endoftext|>b", "日本語 ñ 12٣", "z" * 30000]
    pieces = pack_documents(documents(spark, texts).repartition(2)).toPandas()
    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for doc_id, own in pieces.groupby("doc_id"):
        own = own.sort_values("start")
        ids = np.concatenate([np.frombuffer(b, "<u4") for b in own["ids"]])
        assert ids.tolist() == [*encoder.encode(texts[doc_id] or "", add_special_tokens=False).ids, 0]
        assert own["start"].tolist() == [0, *own["length"].cumsum()[:-1]]
        assert set(own["doc_tokens"]) == {len(ids)}
    assert pieces["doc_id"].nunique() == len(texts)
    gaps = 0
    for _, own in pieces.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]]
        gaps += own["length"].sum() < own["window"].iloc[0]
    assert gaps <= 2  # one for each task
    assert pieces.groupby("step_group").apply(
        lambda own: own.groupby("sequence_id")["window"].first().sum()).max() <= 64 * 1024


@pytest.mark.parametrize("rows", [0, 1])
def test_few_documents(spark, rows):
    assert pack_documents(documents(spark, [""]).limit(rows)).count() == rows
