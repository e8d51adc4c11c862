"""Remove passages whose words stand anywhere else in the corpus, by level-wise doubling.

A window of ``length`` words can only be repeated if every part of it is.  So
the corpus is first searched for short repeated parts, and only windows whose
part is repeated are looked at again with a part of twice that length, until no
window is left or the part is the whole window:

1. each window is represented by its part with the least hash, so that equal
   windows choose equal parts, and neighbouring windows mostly the same one;
   a stretch of windows with one common part makes one row;
2. parts that occur once settle their windows: they are not repeated;
3. stretches that occur twice as a whole settle theirs too: all are repeated;
4. the windows in between go on to the next level, with one example of each
   repeated stretch that they may share a window with.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.bytescan import mix, run_hashes, substring_hashes, text_slices, word_bounds
from quarry.llm.phrases import rolling_hashes, sliding_min
from quarry.llm.tables import stored

FIRST_PART = 10
BROADCAST_BYTES = 64 << 20
PLACE = np.uint64((1 << 24) - 1)
STRETCH = "doc_id long, text_key long, windows long, part long, whole long, uses long"


def part_lengths(length: int) -> list[int]:
    """The lengths of the levels: each about twice the one before, the last one ``length``."""
    levels = [length]
    while levels[0] > FIRST_PART:
        levels.insert(0, -(-levels[0] // 2))
    return levels


def marked(ranges: list[np.ndarray], firsts: np.ndarray, extra: int = 0) -> np.ndarray:
    """Which words lie in the ranges (start in the text, and in the lower half their number) or ``extra`` words after."""
    edges = np.zeros(int(firsts[-1]) + 1, dtype=np.int32)
    text = np.repeat(np.arange(len(ranges)), [len(r) for r in ranges])
    packed = np.concatenate([*ranges, np.zeros(0, np.int64)])
    start = firsts[text] + (packed >> 32)
    np.add.at(edges, start, 1)
    np.add.at(edges, start + (packed & 0xFFFFFFFF) + extra, -1)
    return np.cumsum(edges[:-1]) > 0


def stretches(words: np.ndarray, firsts: np.ndarray, alive: np.ndarray, part: int,
              length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of ``alive`` windows with one common least part: first window, one past the last, and both hashes."""
    if len(words) < length:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    hashes = rolling_hashes(words, part)
    placed = (hashes & ~PLACE) | (np.arange(len(hashes), dtype=np.uint64) & PLACE)
    least = sliding_min(placed, length - part + 1)
    ends = np.repeat(firsts[1:], np.diff(firsts))
    alive = alive[:len(least)] & (np.arange(len(least)) + length <= ends[:len(least)])
    new = np.ones(len(least), dtype=bool)
    new[1:] = (least[1:] != least[:-1]) | (ends[1:len(least)] != ends[:len(least) - 1]) | (alive[1:] != alive[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(least))
    first, last = first[alive[first]], last[alive[first]]
    return first, last, mix(least[first] & ~PLACE), run_hashes(words, first, last + length - 1)


def merge_equal(least: np.ndarray, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The part of each stretch, and for how many it stands (2 for more).

    Of equal stretches the first one stands for all.  The others are settled, so
    they get parts of their own, and no group outgrows the number of scans.
    """
    order = np.lexsort((whole, least))
    again = np.zeros(len(order), dtype=bool)
    again[1:] = (least[order[1:]] == least[order[:-1]]) & (whole[order[1:]] == whole[order[:-1]])
    uses = np.ones(len(order), dtype=np.int64)
    uses[order[again]] = 2
    uses[order[:-1][again[1:]]] = 2
    least = least.copy()
    least[order[again]] = mix(whole[order[again]] + np.flatnonzero(again).astype(np.uint64))
    return least, uses


def scan_level(docs: DataFrame, part: int, length: int) -> DataFrame:
    """One row per stretch of the windows in ``open`` (all windows, if there is no such column)."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = batch.column(0), batch.column(1).to_numpy()
            for row, data, offsets in text_slices(batch.column(2)):
                starts, ends, firsts = word_bounds(data, offsets)
                words = substring_hashes(data, starts, ends)
                alive = np.ones(len(words), dtype=bool)
                if batch.num_columns == 4:
                    alive = marked([r.values.to_numpy() for r in batch.column(3)[row:row + len(offsets) - 1]], firsts)
                first, last, least, whole = stretches(words, firsts, alive, part, length)
                least, uses = merge_equal(least, whole)
                text = np.searchsorted(firsts, first, side="right") - 1
                windows = (first - firsts[text]) << 32 | (last - first)
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(row + text)), pa.array(keys[row + text]), pa.array(windows),
                     pa.array(least.astype(np.int64)), pa.array(whole.astype(np.int64)), pa.array(uses)],
                    names=["doc_id", "text_key", "windows", "part", "whole", "uses"])

    return docs.mapInArrow(scan, STRETCH)


def judge_stretches(found: DataFrame) -> DataFrame:
    """(doc_id, text_key, windows, repeated, open) of the stretches whose part occurs twice.

    ``repeated``: the whole stretch occurs twice.  ``open``: the next level has
    to look at it.  Of equal repeated stretches one stays open, as long as other
    stretches with the same part may share some of its windows.
    """
    same_part, same_words = Window.partitionBy("part"), Window.partitionBy("part", "whole")
    place = F.xxhash64("doc_id", "text_key", "windows")
    return (found.withColumns({"parts": F.sum("uses").over(same_part),
                               "mixed": F.min("whole").over(same_part) != F.max("whole").over(same_part)})
            .where("parts > 1")
            .withColumns({"repeated": F.sum("uses").over(same_words) > 1, "example": F.min(place).over(same_words) == place})
            .select("doc_id", "text_key", "windows", "repeated", (~F.col("repeated") | (F.col("mixed") & F.col("example"))).alias("open")))


def per_text(judged: DataFrame, name: str) -> DataFrame:
    """(of_doc, of_text, ``name``): the windows of each text as one array, broadcast if all arrays are small."""
    rows = stored(judged.groupBy(F.col("doc_id").alias("of_doc"), F.col("text_key").alias("of_text")).agg(
        F.collect_list("windows").alias(name)), name)
    size = rows.agg(F.sum(F.size(name) * 8 + 64)).first()[0] or 0
    return F.broadcast(rows) if size <= BROADCAST_BYTES else rows


def repeated_windows(docs: DataFrame, length: int) -> DataFrame:
    """(of_doc, of_text, repeated): packed ranges of windows that occur twice, per text of (doc_id, text_key, text)."""
    rows, settled = docs, []
    for part in part_lengths(length):
        judged = stored(judge_stretches(scan_level(rows, part, length)), "judged_stretches")
        settled.append(judged.where("repeated"))
        if part == length or judged.where("not repeated").isEmpty():
            break
        rows = docs.join(per_text(judged.where("open"), "open"), same_text()).select("doc_id", "text_key", "text", "open")
    return per_text(reduce(DataFrame.unionAll, settled), "repeated")


def same_text():
    return (F.col("text_key") == F.col("of_text")) & F.col("doc_id").eqNullSafe(F.col("of_doc"))


def cut_repeated_windows(docs: DataFrame, length: int = 35) -> DataFrame:
    """What is left of each text without the words of repeated windows: doc_id, n_words, n_removed, kept.

    A window is ``length`` words in a row of one text.  It is repeated if the
    same words start at any other place, in this text or another; all its
    places lose their words.  Words are white-space separated and compared as
    they are; ``kept`` joins the others by one space.

    One row per input row.  Repeated rows are texts of their own, so both lose
    what they share.  NULL texts have no words, and texts shorter than
    ``length`` words lose none.  Other columns are ignored.
    """
    docs = docs.select("doc_id", F.xxhash64("text").bitwiseAND(0xFFFFFFFF).alias("text_key"), "text")
    found = repeated_windows(docs, length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept = [], [], []
            for text, ranges in zip(batch.column(1), batch.column(2), strict=True):
                words = (text.as_py() or "").encode().split()
                total.append(len(words))
                if ranges.is_valid:
                    gone = marked([ranges.values.to_numpy()], np.array([0, len(words)]), length - 1)
                    words = [words[i] for i in np.flatnonzero(~gone)]
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept"])

    return docs.join(found, same_text(), "left").select("doc_id", "text", "repeated").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept string")
