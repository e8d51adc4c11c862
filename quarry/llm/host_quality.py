"""Quality rules judged per host: a host that mostly fails takes its documents down.

Every document is measured by simple text rules.  Failures are added up per
host, and each host's failure rate is shrunk towards the corpus rate with a
beta prior fitted to all hosts, so that a host with two documents isn't
condemned for one bad page.  The verdict on the host returns to its documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.bytescan import IS_SPACE, mix, ngram_hashes, substring_hashes, text_slices, word_bounds
from quarry.session import cut_lineage

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_IS_SYMBOL = np.zeros(256, dtype=bool)
_IS_SYMBOL[list(b"#*$%&|<>")] = True


def _sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate(([0], np.cumsum(flags)))
    return sums[offsets[1:]] - sums[offsets[:-1]]


def _seen_before(keys: np.ndarray) -> np.ndarray:
    """For each key, whether an earlier position holds the same key."""
    order = np.argsort(keys, kind="stable")
    again = np.zeros(len(keys), dtype=bool)
    again[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    return again


def measure(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The ``MEASURES`` of each text, from the concatenated bytes of many."""
    texts = len(offsets) - 1
    starts, ends, firsts = word_bounds(data, offsets)
    chars = ((data & 0xC0) != 0x80) & ~IS_SPACE[data]
    words = substring_hashes(data, starts, ends)
    text_of_word = np.repeat(np.arange(texts), np.diff(firsts))

    breaks = np.flatnonzero(data == 10)
    lines = np.unique(np.concatenate((offsets[:-1], breaks + 1)))
    lines = lines[lines < len(data)]
    text_of_line = np.searchsorted(offsets, lines, side="right") - 1
    stops = np.append(breaks, len(data))[np.searchsorted(breaks, lines)]
    stops = np.minimum(stops, offsets[text_of_line + 1])
    filled = np.searchsorted(starts, lines) < np.searchsorted(starts, stops)
    lines, stops, text_of_line = lines[filled], stops[filled], text_of_line[filled]
    line_keys = mix(substring_hashes(data, lines, stops) + mix(text_of_line.astype(np.uint64) + np.uint64(1)))
    repeated_lines = np.bincount(text_of_line[_seen_before(line_keys)], minlength=texts)

    grams, at = ngram_hashes(words, firsts, 5)
    keys = mix(grams + mix(text_of_word[at].astype(np.uint64) + np.uint64(1)))
    again = _seen_before(keys)
    again |= _seen_before(keys[::-1])[::-1]
    cover = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(cover, at[again], 1)
    np.add.at(cover, at[again] + 5, -1)
    repeated_words = np.bincount(text_of_word[np.cumsum(cover[:-1]) > 0], minlength=texts)
    return [np.diff(firsts), _sums(chars, offsets), _sums(_IS_SYMBOL[data], offsets), repeated_lines, repeated_words]


def measure_texts(docs: DataFrame, host: str) -> DataFrame:
    """(doc_id, host, and the rule measures of the whole text); NULL texts measure 0."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(2)):
                own = batch.slice(first, len(offsets) - 1)
                yield pa.RecordBatch.from_arrays(
                    [own.column(0), own.column(1), *[pa.array(m, pa.int64()) for m in measure(data, offsets)]],
                    names=["doc_id", "host", *MEASURES])

    return docs.select("doc_id", F.col(host).cast("string").alias("host"), "text").mapInArrow(
        scan, "doc_id long, host string, " + ", ".join(f"{m} long" for m in MEASURES))


def shrunk_rates(hosts: DataFrame) -> DataFrame:
    """Add ``rate``, the posterior mean failure rate, to a table (host, docs, failures).

    The prior's mean is the corpus rate; its weight comes from how much more
    the hosts' rates vary than chance alone explains, between 1 document and
    10,000.
    """
    fit = hosts.agg(F.sum("failures").alias("failures"), F.sum("docs").alias("docs"),
                    F.var_samp(F.col("failures") / F.col("docs")).alias("spread"),
                    F.avg(1 / F.col("docs")).alias("noise")).first()
    mean = fit["failures"] / fit["docs"] if fit["docs"] else 0.0
    between = max((fit["spread"] or 0.0) - mean * (1 - mean) * (fit["noise"] or 0.0), 1e-9)
    weight = min(max(mean * (1 - mean) / between - 1, 1.0), 1e4)
    return hosts.withColumn("rate", (F.col("failures") + F.lit(mean * weight)) / (F.col("docs") + F.lit(weight)))


def judge_by_host(docs: DataFrame, host: str = "source", max_rate: float = 0.5) -> DataFrame:
    """Measures and verdict per document: doc_id, the measures, base_failed, host_rate, kept.

    A document fails by itself (``base_failed``) with fewer than 10 words, or
    with more than a fifth of its words in repeated 5-word windows.  A host's
    failures also count documents that are mostly symbols or repeated lines.
    ``kept`` is false for documents that fail and for all documents of a host
    whose shrunk failure rate is above ``max_rate``.  NULL hosts form one host;
    repeated rows count each; NULL and empty texts fail; other columns are
    ignored.
    """
    short = F.col("n_words") < 10
    repetitive = 100 * F.col("n_repeat_words") > 20 * F.col("n_words")
    measured = cut_lineage(measure_texts(docs, host)).withColumn("base_failed", short | repetitive)
    noisy = (F.col("n_symbols") > F.col("n_words")) | (5 * F.col("n_dup_lines") > F.col("n_words"))
    hosts = shrunk_rates(measured.groupBy("host").agg(
        F.count(F.lit(1)).alias("docs"), F.count_if(F.col("base_failed") | noisy).alias("failures")))
    verdicts = hosts.select(F.col("host").alias("judged"), F.col("rate").alias("host_rate"))
    return measured.join(verdicts, F.col("host").eqNullSafe(F.col("judged")), "left").select(
        "doc_id", *MEASURES, "base_failed", "host_rate",
        (~F.col("base_failed") & (F.col("host_rate") <= F.lit(max_rate))).alias("kept"))
