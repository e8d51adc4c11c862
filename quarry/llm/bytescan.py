"""Vectorised scans of Arrow text columns: words, lines and their 64-bit hashes.

All helpers work on the UTF-8 bytes of many documents at once.  A word is a
run of bytes other than ASCII white space (``[^\\x20\\x09-\\x0D]+``), which
never splits a multi-byte character.  Hashes are polynomial sums over random
byte values modulo 2**64, computed from one prefix sum, so that any substring
costs the same.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_VALUES = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_TO_LOWER = np.arange(256, dtype=np.uint8)
_TO_LOWER[ord("A"):ord("Z") + 1] += 32


def release_memory() -> None:
    """Hand freed memory back to the system; a reused worker would keep what its largest batch took."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about ``max_bytes``.

    Yields the first row's index, the bytes, and the offsets of its texts
    (one more than there are texts).  NULL counts as empty; a single text
    longer than ``max_bytes`` forms a run of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last
    release_memory()


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z in lower case and every other byte as it is."""
    return _TO_LOWER[data]


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and for each text the index of its first word (one entry more)."""
    inside = ~IS_SPACE[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    filled = offsets[:-1][np.diff(offsets) > 0]
    opens[filled] = inside[filled]
    last = offsets[1:][np.diff(offsets) > 0] - 1
    closes[last] = inside[last]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.ones((2, size), dtype=np.uint64)
    up[1:] = np.uint64(_BASE)
    down[1:] = np.uint64(pow(_BASE, -1, 1 << 64))
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``values[start:end]``; equal runs of 64-bit values give equal hashes."""
    size = max(SLICE_BYTES, 1 << int(len(values)).bit_length())
    up, down = _powers(size)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[np.minimum(starts, size - 1)])


def substring_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each substring ``data[start:end]``; equal bytes give equal hashes."""
    return run_hashes(_BYTE_VALUES[data], starts, ends)


def ngram_hashes(words: np.ndarray, firsts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``n`` consecutive words of a text.

    ``firsts`` is the word index per text from ``word_bounds``.  Returns the
    hashes and the index of each one's first word; none spans two texts.
    """
    if len(words) < n:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    grams = words[:len(words) - n + 1].copy()
    for k in range(1, n):
        grams = grams * np.uint64(0x100000001B3 * 2 + 1) + words[k:len(words) - n + 1 + k]
    ends = np.repeat(firsts[1:], np.diff(firsts))
    at = np.flatnonzero(np.arange(len(grams)) + n <= ends[:len(grams)])
    return mix(grams[at]), at
