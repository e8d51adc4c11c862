"""Remove passages that an earlier document already has, byte for byte.

The texts are parsed into overlapping phrases at rolling-hash triggers.  A
trigger depends only on the string around it, so a repeated string of the
asked length lies in phrases with the same trigger, and the corpus never has
to be sorted as a whole:

1. the triggers that occur in several documents are marked in a bit table of
   fixed size;
2. only phrases with a marked trigger are exchanged, equal ones of a task once;
3. the phrases of a trigger are broken into all their strings, whose sorted
   order shows for each one the first document that has it;
4. the covered stretches return to their documents and are cut out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quarry.llm.bytescan import mix, substring_hashes, text_slices
from quarry.llm.phrases import phrases, rolling_hashes
from quarry.llm.tables import stored
from quarry.operators.joins import join_in_parts

TABLE_BITS = 28
BUCKET_BITS = 8
BROADCAST_DOCS = 1_000_000


def _blobs(bucket: np.ndarray, name: str, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per bucket with each column's values as bytes; rows must be sorted by bucket."""
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
    ends = np.append(cuts[1:], len(bucket))
    arrays = [pa.array(bucket[cuts].astype(np.int32))]
    arrays += [pa.array([v[a:b].tobytes() for a, b in zip(cuts, ends, strict=True)], pa.binary()) for v in columns.values()]
    return pa.RecordBatch.from_arrays(arrays, names=[name, *columns])


def _by_bucket(batches: Iterator[pa.RecordBatch], kinds: list) -> Iterator[tuple]:
    """Undo ``_blobs`` for rows sorted by bucket: the bucket and its joined columns."""
    def joined() -> tuple:
        return bucket, *(np.frombuffer(b"".join(p), dtype=k) for p, k in zip(parts, kinds, strict=True))

    bucket, parts = None, None
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if row[0] != bucket:
                if parts:
                    yield joined()
                bucket, parts = row[0], [[] for _ in kinds]
            for part, blob in zip(parts, row[1:], strict=True):
                part.append(blob)
    if parts:
        yield joined()


def _exchange(rows: DataFrame, name: str) -> DataFrame:
    return rows.repartition(name).sortWithinPartitions(name)


def shared_triggers(docs: DataFrame, length: int) -> np.ndarray:
    """A table of 2**TABLE_BITS bits, set for triggers that occur in two documents or more.

    Other triggers may share a set bit, which costs work but changes no result.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, data, offsets in text_slices(batch.column(1)):
                text, _, _, trigger = phrases(data, offsets, length)
                order = np.lexsort((text, trigger))
                text, trigger = text[order], trigger[order]
                again = trigger[1:] == trigger[:-1]
                keep = np.append(True, ~(again & (text[1:] == text[:-1])))[:len(trigger)]  # once a document
                trigger = trigger[keep]
                found.append(trigger[np.append([True, True], trigger[2:] != trigger[:-2])[:len(trigger)]])  # twice at most
            trigger = np.sort(np.concatenate(found)) if found else np.zeros(0, np.uint64)
            if len(trigger):
                # 40 bits tell triggers apart: those of the bucket and 32 more.
                yield _blobs((trigger >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), "bucket",
                             {"triggers": (trigger >> np.uint64(32 - BUCKET_BITS)).astype("<u4")})

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, trigger in _by_bucket(batches, ["<u4"]):
            trigger = np.sort(trigger)
            bits = np.zeros(1 << (TABLE_BITS - BUCKET_BITS), dtype=bool)
            bits[trigger[1:][trigger[1:] == trigger[:-1]] >> np.uint32(32 - TABLE_BITS + BUCKET_BITS)] = True
            yield pa.RecordBatch.from_arrays(
                [pa.array([bucket], pa.int32()), pa.array([np.packbits(bits).tobytes()], pa.binary())], names=["bucket", "bits"])

    table = np.zeros((1 << BUCKET_BITS, 1 << (TABLE_BITS - BUCKET_BITS - 3)), dtype=np.uint8)
    parts = _exchange(docs.mapInArrow(scan, "bucket int, triggers binary"), "bucket").mapInArrow(mark, "bucket int, bits binary")
    for row in parts.toLocalIterator():  # one row per bucket, 2**TABLE_BITS bits in all
        table[row["bucket"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return table.ravel()


def gather(data: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The concatenation of all ``data[first:first + size]``."""
    return data[np.repeat(first - (np.cumsum(size) - size), size) + np.arange(int(size.sum()))]


def covered_stretches(doc: np.ndarray, start: np.ndarray, strings: np.ndarray, text: np.ndarray,
                      length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which bytes of the phrases are covered by strings that a smaller doc_id has too.

    ``strings`` counts each phrase's strings of ``length`` bytes and ``text``
    joins the phrases.  Returns (doc, start, end) of each run of such strings.
    """
    phrase = np.repeat(np.arange(len(doc)), strings)
    inside = np.arange(len(phrase)) - np.repeat(np.cumsum(strings) - strings, strings)
    size = strings + length - 1
    key = rolling_hashes(text, length)[np.repeat(np.cumsum(size) - size, strings) + inside]
    order = np.argsort(key, kind="stable")
    heads = np.flatnonzero(np.append(True, key[order[1:]] != key[order[:-1]]))
    first_doc = np.empty(len(key), dtype=np.int64)
    first_doc[order] = np.repeat(np.minimum.reduceat(doc[phrase[order]], heads), np.diff(np.append(heads, len(key))))
    hit = np.flatnonzero(first_doc < doc[phrase])
    breaks = np.flatnonzero((np.diff(hit) != 1) | (np.diff(phrase[hit]) != 0)) + 1
    begin, end = hit[np.append(0, breaks)[:len(hit)]], hit[np.append(breaks - 1, len(hit) - 1)[:len(hit)]]
    return doc[phrase[begin]], start[phrase[begin]] + inside[begin], start[phrase[end]] + inside[end] + length


def repeated_spans(docs: DataFrame, length: int = 50) -> DataFrame:
    """(doc_id, starts, ends): the byte ranges to remove, as little-endian 64-bit numbers.

    A byte goes if it lies in a string of ``length`` bytes that also starts in
    a document with a smaller doc_id.  Ranges are maximal and in order.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    sent = docs.sparkSession.sparkContext.broadcast(shared_triggers(docs, length))
    groups = np.uint64(1 << BUCKET_BITS)

    def stretches(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
        group = (mix(doc.astype(np.uint64)) % groups).astype(np.int64)
        order = np.argsort(group, kind="stable")
        return _blobs(group[order], "part", {"docs": doc[order], "starts": start[order], "ends": end[order]})

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = sent.value
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, data, offsets in text_slices(batch.column(1)):
                text, first, last, trigger = phrases(data, offsets, length)
                bit = (trigger >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
                marked = np.flatnonzero(table[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8) & 1)
                if not len(marked):
                    continue
                text, first, last, trigger = (c[marked] for c in (text, first, last, trigger))
                doc, start = ids[row + text], first - offsets[text]
                # Of equal phrases only those of the smallest document need an answer from others.
                same = substring_hashes(data, first, last + length - 1)
                order = np.lexsort((doc, same))
                heads = np.flatnonzero(np.append(True, same[order[1:]] != same[order[:-1]]))
                least = np.repeat(doc[order[heads]], np.diff(np.append(heads, len(order))))
                known = order[doc[order] > least]
                empty = pa.array([b""], pa.binary())
                if len(known):
                    done = stretches(doc[known], start[known], (last - first + start + length - 1)[known])
                    for i in range(done.num_rows):
                        one = done.slice(i, 1)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([-1 - one.column(0)[0].as_py()], pa.int32()), *one.columns[1:], empty], names=NAMES)
                asked = order[doc[order] == least]
                asked = asked[np.argsort(trigger[asked], kind="stable")]
                bucket = (trigger[asked] >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
                strings = (last - first)[asked]
                joined = gather(data, first[asked], strings + length - 1)
                out = _blobs(bucket, "bucket", {"docs": doc[asked], "starts": start[asked], "ends": strings})
                cuts = np.append(np.flatnonzero(np.diff(bucket, prepend=-1)), len(bucket))
                at = np.append(0, np.cumsum(strings + length - 1))[cuts]
                texts = [joined[a:b].tobytes() for a, b in zip(at, at[1:])]
                yield pa.RecordBatch.from_arrays([*out.columns, pa.array(texts, pa.binary())], names=NAMES)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, doc, start, strings, text in _by_bucket(batches, ["<i8", "<i8", "<i8", "u1"]):
            if bucket < 0:  # answered where it was found
                yield stretches(doc, start, strings)
            else:
                found = covered_stretches(doc, start, strings, text, length)
                if len(found[0]):
                    yield stretches(*found)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, doc, start, end in _by_bucket(batches, ["<i8"] * 3):
            order = np.lexsort((start, doc))
            doc, start, end = doc[order], start[order], end[order]
            turn = np.cumsum(np.append(False, doc[1:] != doc[:-1])).astype(np.int64) << 40
            reach = np.maximum.accumulate(turn + end)
            new = np.append(True, (turn + start)[1:] > reach[:-1])
            first = np.flatnonzero(new)
            stop = (reach - turn)[np.append(first[1:] - 1, len(doc) - 1)]
            doc, start = doc[first], start[first]
            cuts = np.flatnonzero(np.append(True, doc[1:] != doc[:-1]))
            pairs = list(zip(cuts, np.append(cuts[1:], len(doc)), strict=True))
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[cuts]), *(pa.array([v[a:b].tobytes() for a, b in pairs], pa.binary()) for v in (start, stop))],
                names=["doc_id", "starts", "ends"])

    fields = "docs binary, starts binary, ends binary"
    asked = _exchange(docs.mapInArrow(scan, f"bucket int, {fields}, texts binary"), "bucket")
    found = _exchange(asked.mapInArrow(answer, f"part int, {fields}"), "part")
    return found.mapInArrow(merge, "doc_id long, starts binary, ends binary")


NAMES = ["bucket", "docs", "starts", "ends", "texts"]


def cut_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """What is left of each text after ``repeated_spans``: doc_id, n_bytes, n_removed, n_spans, kept (bytes).

    One row per input row.  NULL texts are empty; texts shorter than ``length``
    and rows without doc_id lose nothing.  Repeats within one document stay,
    and so do repeated rows, as their doc_id is the same.  A cut may fall
    inside a multi-byte character, so ``kept`` is binary.
    """
    spans = stored(repeated_spans(docs, length), "repeated_spans").withColumnRenamed("doc_id", "of_doc")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, starts, ends in zip(*(c.to_pylist() for c in batch.columns[1:]), strict=True):
                data = (text or "").encode()
                starts, ends = (np.frombuffer(b or b"", dtype="<i8") for b in (starts, ends))
                kept = b"".join(data[a:b] for a, b in zip([0, *ends], [*starts, len(data)], strict=True))
                rows.append((len(data), len(data) - len(kept), len(starts), kept))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 4, types, strict=True))],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = join_in_parts(docs.select("doc_id", "text"), spans, "doc_id", "of_doc", max_rows=BROADCAST_DOCS)
    return joined.select("doc_id", "text", "starts", "ends").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
