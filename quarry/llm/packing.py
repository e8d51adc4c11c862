"""Pack tokenised documents into fixed-size context windows of several lengths.

Each document is encoded and closed with an end token.  Whole long windows are
cut from it directly; the remainder goes to the smallest context tier that
holds it.  A long remainder opens a long window whose gap is filled from the
shorter tiers, first with whole pieces and then with a part of one.  Short
tiers fill windows of their own size.  Only the last window of a task can have
a gap.  Windows are dealt into step groups of equal token count, each with a
similar share of costly (long-document) windows.

Every task packs its own input partition, so nothing is shuffled.
"""

from __future__ import annotations

import base64
import os
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from quarry.llm.bytescan import release_memory

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
TIERS = (256, 512, 1024)
STEP_TOKENS = 64 * 1024
STEPS_AT_ONCE = 4

SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, "
          "offset long, window int, step_group long")


@lru_cache(maxsize=1)
def load_encoding(path: str):
    """A byte-level BPE encoder from a file of base64 tokens and their ranks."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: len(ranks)})


class Packer:
    """Packs pieces (document number, start, length) into the windows of one task."""

    def __init__(self, tiers: tuple[int, ...] = TIERS):
        self.tiers = sorted(tiers)
        self.waiting = {t: deque() for t in self.tiers[:-1]}
        self.tokens = dict.fromkeys(self.waiting, 0)
        self.full: list[tuple[int, list[tuple]]] = []

    def add(self, doc, length: int) -> None:
        long = self.tiers[-1]
        start = 0
        while length - start >= long:
            self.full.append((long, [(doc, start, long)]))
            start += long
        rest = length - start
        if not rest:
            return
        tier = next(t for t in self.tiers if rest <= t)
        if tier == long:
            self.full.append((long, self.fill([(doc, start, rest)], long - rest)))
        else:
            self.waiting[tier].append((doc, start, rest))
            self.tokens[tier] += rest
            # Half of a long queue leaves in windows of its own; the rest stays to fill gaps.
            if self.tokens[tier] > 64 * tier:
                for _ in range(32):
                    window, gap = [], tier
                    while gap:
                        window.append(self.take(tier, gap))
                        gap -= window[-1][2]
                    self.full.append((tier, window))

    def take(self, tier: int, most: int) -> tuple:
        """The next waiting piece of a tier, cut to ``most`` tokens."""
        doc, start, length = self.waiting[tier].popleft()
        part = min(length, most)
        if part < length:
            self.waiting[tier].appendleft((doc, start + part, length - part))
        self.tokens[tier] -= part
        return doc, start, part

    def fill(self, window: list[tuple], gap: int) -> list[tuple]:
        """Fill the gap of a long window with whole short pieces, then with a part of one."""
        for tier, queue in reversed(self.waiting.items()):
            while queue and queue[0][2] <= gap:
                window.append(self.take(tier, gap))
                gap -= window[-1][2]
        if gap and any(self.waiting.values()):
            window.append(self.take(next(t for t, queue in self.waiting.items() if queue), gap))
        return window

    def finish(self) -> None:
        """Pack what still waits into long windows; only the last can have a gap."""
        while any(self.waiting.values()):
            self.full.append((self.tiers[-1], self.fill([], self.tiers[-1])))


def deal_steps(windows: list, tier: int) -> list[list]:
    """Split windows of one length into steps of ``STEP_TOKENS`` with similar attention cost."""
    windows = sorted(windows, key=lambda pieces: -sum(p[2] ** 2 for p in pieces))
    steps = max(1, -(-len(windows) * tier // STEP_TOKENS))
    dealt = [[] for _ in range(steps)]
    for i, window in enumerate(windows):
        turn, at = divmod(i, steps)
        dealt[at if turn % 2 == 0 else steps - 1 - at].append(window)
    return dealt


def _pack_partition(batches: Iterator[pa.RecordBatch], vocabulary: str, tiers: tuple[int, ...],
                    end_id: int) -> Iterator[pa.RecordBatch]:
    encoding = load_encoding(vocabulary)
    packer = Packer(tiers)
    base = TaskContext.get().partitionId() << 40
    sequence = step = base
    ready = {t: [] for t in tiers}

    def rows(last: bool) -> Iterator[pa.RecordBatch]:
        nonlocal sequence, step
        for tier, pieces in packer.full:
            ready[tier].append(pieces)
        packer.full.clear()
        for tier, windows in ready.items():
            chunk = STEPS_AT_ONCE * STEP_TOKENS // tier
            while len(windows) >= chunk or last and windows:
                out = []
                for group in deal_steps(windows[:chunk], tier):
                    for pieces in group:
                        offset = 0
                        for (doc_id, ids), start, length in pieces:
                            out.append((doc_id, start, length, ids[start:start + length].tobytes(), len(ids),
                                        sequence, offset, tier, step))
                            offset += length
                        sequence += 1
                    step += 1
                del windows[:chunk]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), TYPES, strict=True)], names=NAMES)

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            ids = encoding.encode_to_numpy(text.as_py() or "", allowed_special="all")
            ids = np.append(ids, end_id).astype("<u4")
            packer.add((doc_id, ids), len(ids))
            if len(packer.full) >= 256:
                yield from rows(last=False)
        release_memory()
    packer.finish()
    yield from rows(last=True)


TYPES = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
NAMES = [column.split()[0] for column in SCHEMA.split(", ")]


def pack_documents(docs: DataFrame, vocabulary: str | None = None, tiers: tuple[int, ...] = TIERS,
                   end_id: int = 0) -> DataFrame:
    """Pack every document into windows of at most ``max(tiers)`` tokens.

    Returns one row per piece: doc_id, start (the document's tokens before
    it), length, ids (little-endian unsigned 32-bit), doc_tokens (end token
    included), sequence_id, offset in the sequence, window (the sequence's
    full length) and step_group.  A NULL or empty text is its end token alone.
    Repeated rows are packed separately; other columns are ignored; an empty
    table gives no rows.  ``vocabulary`` is a rank file that every executor can
    open, by default ``byte_bpe_50k.tiktoken`` in the folder ``TOKENIZER_DIR``.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    tiers = tuple(sorted(tiers))
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _pack_partition(batches, path, tiers, end_id), SCHEMA)
