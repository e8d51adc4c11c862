"""Score documents for toxicity with a recurrent network over overlapping windows.

Every word enters the network as two numbers learnt from labelled documents:
how much more often the word itself, and its most telling run of five
characters, occur in toxic than in clean documents.  The character input
recognises inflected and compounded insults that the word input never saw.
The network reads windows of 32 words that overlap by half, over the whole
text; a document scores as its worst window.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.bytescan import IS_SPACE, lower_ascii, mix, substring_hashes, text_slices, word_bounds
from quarry.llm.gru import AttentiveGRU

WINDOW = 32
STRIDE = 16
BUCKETS = 1 << 20
GRAM = 5
TRAIN_PER_CLASS = 4000


@dataclass
class Tokens:
    """The words of many texts and their places in the two evidence tables."""

    firsts: np.ndarray
    words: np.ndarray
    grams: np.ndarray
    gram_firsts: np.ndarray


def tokenise(data: np.ndarray, offsets: np.ndarray) -> Tokens:
    data = lower_ascii(data)
    starts, ends, firsts = word_bounds(data, offsets)
    words = (substring_hashes(data, starts, ends) % np.uint64(BUCKETS)).astype(np.int32)
    # Character runs include the white space before a word, which marks its beginning.
    padded = np.concatenate([[32], np.where(IS_SPACE[data], 32, data), [32] * GRAM]).astype(np.uint64)
    grams = np.zeros(len(data) + 1, dtype=np.uint64)
    for k in range(GRAM):
        grams = grams * np.uint64(0x100000001B3) + padded[k:k + len(grams)] + np.uint64(1)
    return Tokens(firsts, words, (mix(grams) % np.uint64(BUCKETS)).astype(np.int32), starts)


def _presence(tokens: list[Tokens], part: str) -> np.ndarray:
    """In how many of the texts each bucket occurs; one ``Tokens`` per text."""
    seen = np.zeros(BUCKETS, dtype=np.float32)
    for t in tokens:
        seen[np.unique(getattr(t, part))] += 1
    return seen


def evidence(toxic: list[Tokens], clean: list[Tokens]) -> tuple[np.ndarray, np.ndarray]:
    """Log odds of toxic against clean texts, per word and per character run; 0 for unseen ones."""
    share = len(toxic) / max(len(clean), 1)
    return tuple(np.log((_presence(toxic, part) + 1) / (share * _presence(clean, part) + 1))
                 for part in ("words", "grams"))


def word_inputs(tokens: Tokens, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """(2, words): the evidence of each word and of its strongest character run."""
    if not len(tokens.words):
        return np.zeros((2, 0), dtype=np.float32)
    runs = np.maximum.reduceat(tables[1][tokens.grams], tokens.gram_firsts)
    return np.stack([tables[0][tokens.words], runs]).astype(np.float32)


def windows(inputs: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All overlapping windows as (steps, features, windows), their mask, and each one's text."""
    lengths = np.diff(firsts)
    counts = np.where(lengths > 0, np.maximum(-(-(lengths - WINDOW) // STRIDE), 0) + 1, 0)
    text = np.repeat(np.arange(len(lengths)), counts)
    turn = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = firsts[:-1][text] + turn * STRIDE + np.arange(WINDOW)[:, None]
    mask = at < firsts[1:][text]
    x = inputs[:, np.where(mask, at, 0)] * mask
    return np.ascontiguousarray(x.transpose(1, 0, 2)), mask.astype(np.float32), text


@dataclass
class ToxicityModel:
    tables: tuple[np.ndarray, np.ndarray]
    network: AttentiveGRU

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The worst window's probability for each text; 0 for a text without words."""
        tokens = tokenise(data, offsets)
        x, mask, text = windows(word_inputs(tokens, self.tables), tokens.firsts)
        scores = np.zeros(len(offsets) - 1)
        if len(text):
            np.maximum.at(scores, text, 1 / (1 + np.exp(-self.network.logits(x, mask).astype(np.float64))))
        return scores


def fit_model(texts: list[str], labels: np.ndarray, seed: int = 7) -> ToxicityModel:
    """Train on whole labelled texts.

    The network must not see evidence that a text gave about itself, so each
    half of the texts is read with the tables of the other half.  A toxic text
    teaches through its most telling window; a clean one through its most
    suspicious and its first.  Without both classes every score is near 0.
    """
    docs = [tokenise(data, offsets) for text in texts for _, data, offsets in text_slices(pa.array([text]))]
    half = np.random.default_rng(seed).permutation(len(docs)) % 2
    pick = lambda wanted, label: [d for d, ok in zip(docs, wanted & (labels == label), strict=True) if ok]
    network = AttentiveGRU(features=2, seed=seed)
    everyone = np.ones(len(docs), dtype=bool)
    tables = evidence(pick(everyone, 1), pick(everyone, 0))
    if len(set(labels.tolist())) < 2:
        network.weights["out"][:] = 0
        network.weights["bias"][:] = -5
        return ToxicityModel(tables, network)
    shown = []
    for side in (0, 1):
        other = evidence(pick(half != side, 1), pick(half != side, 0))
        for d, label, ok in zip(docs, labels, half == side, strict=True):
            if ok and len(d.words):
                x, mask, _ = windows(word_inputs(d, other), d.firsts)
                worst = int(x.max(axis=1).sum(axis=0).argmax()) if x.shape[2] else 0
                shown += [(x[:, :, w].copy(), mask[:, w].copy(), label) for w in ([worst] if label else [worst, 0])]
    x, mask, y = (np.stack(part, axis=-1) for part in zip(*shown, strict=True))
    network.fit(x, mask, y.astype(np.float32))
    return ToxicityModel(tables, network)


def train_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic",
                   per_class: int = TRAIN_PER_CLASS) -> ToxicityModel:
    """Fit on a sample of at most ``per_class`` toxic and as many clean labelled documents.

    ``labels`` has doc_id and the label (1 or 0; other rows are ignored).
    """
    sampled = None
    for value in (0, 1):
        one = labels.where(F.col(label) == value).select("doc_id", F.lit(value).alias("is_toxic"))
        one = one.orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        sampled = one if sampled is None else sampled.unionAll(one)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((i, t or "", y) for b in batches for i, t, y in zip(*(c.to_pylist() for c in b.columns), strict=True))
        if rows:
            model = fit_model([t for _, t, _ in rows], np.array([y for _, _, y in rows]))
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], names=["model"])

    # The sample is bounded, so one task holds it; the driver only sees the finished model.
    rows = docs.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")
    fitted = rows.repartition(1).mapInArrow(fit, "model binary").first()
    return pickle.loads(fitted["model"]) if fitted else fit_model([], np.zeros(0, dtype=int))


def add_toxicity(docs: DataFrame, model: ToxicityModel, score_col: str = "toxicity") -> DataFrame:
    """Add the score (0 to 1) of the whole text to every row; NULL and empty texts score 0."""
    if score_col.lower() in (c.lower() for c in docs.columns):
        raise ValueError(f"the input already has a column named {score_col}")
    sent = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index("text")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(at), max_bytes=1 << 20):
                own = batch.slice(first, len(offsets) - 1)
                yield pa.RecordBatch.from_arrays(
                    [*own.columns, pa.array(sent.value.score(data, offsets))], names=[*batch.schema.names, score_col])

    return docs.mapInArrow(scan, T.StructType([*docs.schema.fields, T.StructField(score_col, T.DoubleType())]))
