"""Find and fold passages that repeat themselves: words that come again at a fixed distance.

A word of a run of ``repeats`` periods occurs at least ``repeats`` times in it.
So a word that is rarer than that within its segment lies in no run there and
splits the segment.  The parts are counted anew, until nothing splits any more.

The surviving segments are scanned lag by lag.  A run with period q holds a
whole block of words, at a multiple of the block's length, that equals the
words q further on.  Comparing the hashes of such blocks takes n log n steps
for all lags together; the blocks that match are then extended word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.bytescan import run_hashes, substring_hashes, text_slices, word_bounds

PAIRS = 1 << 20


def split_at_rare_words(words: np.ndarray, segment: np.ndarray, repeats: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last word (exclusive) of the segments in which every word occurs ``repeats`` times or more.

    ``segment`` numbers the text of each word, in ascending order.
    """
    words = np.unique(words, return_inverse=True)[1]
    at = np.arange(len(words))
    while len(at):
        key = segment.astype(np.int64) * (int(words.max()) + 1) + words
        _, group, uses = np.unique(key, return_inverse=True, return_counts=True)
        stay = uses[group] >= repeats
        at, words, segment = at[stay], words[stay], segment[stay]
        opens = np.ones(len(at), dtype=bool)
        opens[1:] = (np.diff(at) > 1) | (np.diff(segment) > 0)
        segment = np.cumsum(opens) - 1
        size = np.bincount(segment)
        long = size[segment] >= length if len(at) else stay[:0]
        if stay.all() and long.all():
            first = np.flatnonzero(opens)
            return at[first], at[first] + size
        at, words, segment = at[long], words[long], segment[long]
    return at, at


def matching_blocks(words: np.ndarray, lags: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(lag, start) of all aligned blocks that equal the words one lag further on."""
    count = np.maximum((len(words) - lags) // blocks, 0)
    lag, block = np.repeat(lags, count), np.repeat(blocks, count)
    start = (np.arange(len(lag)) - np.repeat(np.cumsum(count) - count, count)) * block
    same = run_hashes(words, start, start + block) == run_hashes(words, start + lag, start + lag + block)
    return lag[same], start[same]


def agreement(words: np.ndarray, at: int, lag: int, step: int) -> int:
    """How many words in a row, from ``at`` on in the direction of ``step``, equal the one a lag further on."""
    done, width = 0, 64
    while True:
        if step > 0:
            a, b = words[at + done:at + done + width], words[at + done + lag:at + done + lag + width]
            a = a[:len(b)]
        else:
            stop = at - done + 1
            low = max(stop - width, 0)
            a, b = words[low:max(stop, 0)][::-1], words[low + lag:max(stop, 0) + lag][::-1]
        differ = np.flatnonzero(a != b)
        if len(differ):
            return done + int(differ[0])
        done += len(a)
        if len(a) < width:
            return done
        width *= 2


def segment_runs(words: np.ndarray, repeats: int, length: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of the maximal runs of one segment, by start, then period."""
    runs, longest = [], len(words) // repeats
    lags = np.arange(1, longest + 1)
    # The least number of words in a row that equal the one a lag further on, and the block they must hold.
    blocks = (np.maximum(length, repeats * lags) - lags + 1) // 2
    part = np.cumsum(len(words) // blocks + 1) // PAIRS
    for number in np.unique(part):
        now = part == number
        lag, start = matching_blocks(words, lags[now], blocks[now])
        end = start + lag + blocks[lag - 1]

        def known(first: int, size: int, period: int) -> np.ndarray:
            return (start >= first) & (end <= first + size) & (lag % period == 0)

        for run in runs:
            fresh = ~known(*run)
            lag, start, end = lag[fresh], start[fresh], end[fresh]
        while len(lag):  # lags ascend, so a run is first met with its smallest period
            q, s = int(lag[0]), int(start[0])
            first = s - agreement(words, s - 1, q, -1) if s else 0
            size = s - first + agreement(words, s, q, 1) + q
            if size >= max(length, repeats * q):
                runs.append((first, size, q))
                fresh = ~known(first, size, q)
            else:
                fresh = ~((lag == q) & (start >= first) & (end <= first + size))
            lag, start, end = lag[fresh], start[fresh], end[fresh]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def find_periodic_runs(docs: DataFrame, repeats: int = 3, length: int = 24) -> DataFrame:
    """The periodic runs of each whole text, and the text with every run folded to its first period.

    A run is a longest stretch of words in which words one period apart are
    equal, with its smallest period, at least ``repeats`` periods and
    ``length`` words.  Words are white-space separated and compared as they
    are.  Returns per input row: doc_id, n_words, runs (start, length, period,
    by start, then period; starts count words from 0) and collapsed (the words
    that stay, joined by one space).  A word goes if it lies in any run after
    that run's first period.

    NULL texts and texts without words have no runs and an empty ``collapsed``.
    Repeated rows each give their own row.  Other columns are ignored.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                starts, ends, firsts = word_bounds(data, offsets)
                words = substring_hashes(data, starts, ends)
                text = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
                found = [[] for _ in range(len(offsets) - 1)]
                for a, b in zip(*split_at_rare_words(words, text, repeats, length), strict=True):
                    base = int(a - firsts[text[a]])
                    found[text[a]] += [(base + s, n, q) for s, n, q in segment_runs(words[a:b], repeats, length)]
                collapsed = []
                for i, runs in enumerate(found):
                    own = data[offsets[i]:offsets[i + 1]].tobytes().split()
                    if runs:
                        keep = np.ones(len(own), dtype=bool)
                        for s, n, q in runs:
                            keep[s + q:s + n] = False
                        own = [own[k] for k in np.flatnonzero(keep)]
                    collapsed.append(b" ".join(own))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(found)), pa.array(np.diff(firsts)),
                     pa.array([[dict(zip(("start", "length", "period"), r, strict=True)) for r in runs] for runs in found], RUNS),
                     pa.array(collapsed, pa.binary()).cast(pa.string())],
                    names=["doc_id", "n_words", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, n_words long, runs array<struct<start long, length long, period long>>, collapsed string")


RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def summarise_runs(found: DataFrame) -> DataFrame:
    """One short row per row of ``find_periodic_runs``, to compare corpora without their texts.

    Returns doc_id, n_runs, the start, length, period and exponent_milli (1000
    times length by period, rounded down) of the run with the most periods,
    ties to the smallest start and period, and SHA-256 digests: runs_sha256 of
    the lines ``start,length,period`` and collapsed_sha256 of the text left.
    Without runs the four numbers are NULL.
    """
    best = F.expr("array_max(transform(runs, r -> struct(r.length / r.period as periods, -r.start as s, -r.period as q, r.length as n)))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.s")).alias("start"), F.col("best.n").alias("length"),
        (-F.col("best.q")).alias("period"), F.expr("1000 * best.n div -best.q").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
