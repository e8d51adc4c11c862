"""Write and read WARC archives of gzip members, one record each.

The reader splits archives by byte ranges.  A task looks for the gzip magic in
its range, accepts a candidate only if it decompresses to a WARC header, and
then reads member after member: all records that start inside its range, the
last one to its end even if that lies beyond.

Archives are opened through ``pyarrow.fs`` by URI, so that they can lie in any
store that every executor reaches.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import cut_lineage

MAGIC = b"\x1f\x8b\x08"
SPLIT_BYTES = 16 << 20
CHUNK = 64 << 10
BATCH_BYTES = 16 << 20
RECORDS = ("record_id string, record_type string, target_uri string, refers_to string, date string, "
           "payload_digest string, payload_bytes long, payload binary")


def mark_revisits(pages: DataFrame, id_col: str, payload_col: str, least_bytes: int = 1000) -> DataFrame:
    """Add ``digest`` and ``refers_to``: the largest id with an equal payload, NULL for that row itself.

    Payloads shorter than ``least_bytes`` refer to nothing.  NULL is empty.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    hashed = pages.withColumn("digest", F.sha1(payload)).withColumn("long_enough", F.length(payload) >= least_bytes)
    first = (hashed.where("long_enough").groupBy("digest")
             .agg(F.max(id_col).alias("first_seen"), F.count(F.lit(1)).alias("n")).where("n > 1")
             .select(F.col("digest").alias("first_digest"), "first_seen"))
    # Building on the side with one row per payload spares sorting the payloads.
    return (hashed.join(first.hint("shuffle_hash"), F.col("digest") == F.col("first_digest"), "left")
            .withColumn("refers_to", F.when(F.col("first_seen") != F.col(id_col), F.col("first_seen")))
            .drop("first_digest", "first_seen", "long_enough"))


def record_member(record_id: str, uri: str, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One record as a gzip member of its own: a response, or a revisit without the payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>",
            f"WARC-Date: {date}", f"WARC-Target-URI: {uri}",
            f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to:
        head[4:4] = ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                     f"WARC-Refers-To: <{refers_to}>"]
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + pack.flush()


def write_archives(records: DataFrame, folder: str, date: str) -> DataFrame:
    """Write (record_id, target_uri, payload, digest, refers_to) to archives; returns (path, size).

    Each task writes one archive under a new name, and only finished tasks
    report theirs, so that tasks may run twice.  NULL payloads are empty.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        path = f"{path}/{uuid.uuid4().hex}.warc.gz"
        store.create_dir(path.rpartition("/")[0], recursive=True)
        with store.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for row in zip(*batch.columns, strict=True):
                    record_id, uri, payload, digest, refers_to = (x.as_py() for x in row)
                    clean = " ".join((uri or "").split())  # a line break would end the header
                    out.write(record_member(record_id, clean, payload or b"", digest, refers_to, date))
            size = out.tell()
        yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([size])], names=["path", "size"])

    rows = records.select("record_id", "target_uri", F.col("payload").cast("binary"), "digest", "refers_to")
    return cut_lineage(rows.mapInArrow(write, "path string, size long").where("size > 0"))


def first_record(archive, start: int, end: int) -> int | None:
    """Where the first record at or after ``start`` and before ``end`` begins."""
    at, held = start, b""
    while at < end:
        archive.seek(at)
        held = archive.read(CHUNK + 4096)
        hit = held.find(MAGIC)
        while 0 <= hit < CHUNK and at + hit < end:
            try:
                if zlib.decompressobj(31).decompress(held[hit:hit + 4096], 64).startswith(b"WARC/1."):
                    return at + hit
            except zlib.error:
                pass
            hit = held.find(MAGIC, hit + 1)
        at += CHUNK
    return None


def members(archive, start: int, end: int) -> Iterator[bytes]:
    """The decompressed members that start in [start, end); the first must start at ``start``."""
    at, held = start, b""
    archive.seek(start)
    while at < end:
        unpack, parts = zlib.decompressobj(31), []
        size = 0
        while not unpack.eof:
            held = held or archive.read(CHUNK)
            if not held:
                if size:
                    raise EOFError("the archive ends inside a record")
                return
            parts.append(unpack.decompress(held))
            size += len(held) - len(unpack.unused_data)
            held = unpack.unused_data
        at += size
        yield b"".join(parts)


def parse_record(raw: bytes) -> tuple:
    """A record's fields in the order of ``RECORDS``; the digest is checked where the payload is there."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = int(http.rpartition(b"Content-Length: ")[2].split(b"\r\n")[0])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    if fields["WARC-Type"] == "response" and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"{fields['WARC-Record-ID']}: the payload doesn't match its digest")
    refers_to = fields.get("WARC-Refers-To")
    return (fields["WARC-Record-ID"][1:-1], fields["WARC-Type"], fields.get("WARC-Target-URI"),
            refers_to and refers_to[1:-1], fields["WARC-Date"], digest, length, payload)


def read_archives(archives: DataFrame, folder: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """All records of the archives (path, size), with the columns of ``RECORDS``."""
    types = [pa.string()] * 6 + [pa.int64(), pa.binary()]
    names = [c.split()[0] for c in RECORDS.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        rows, held = [], 0
        for batch in batches:
            for path, start, end in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                with store.open_input_file(path) as archive:
                    at = first_record(archive, start, end)
                    for raw in members(archive, at, end) if at is not None else ():
                        rows.append(parse_record(raw))
                        held += len(raw)
                        if held > BATCH_BYTES:
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)], names=names)
                            rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)], names=names)

    start = F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(split_bytes).cast("long")))
    ranges = archives.select("path", start.alias("start"), "size").select(
        "path", "start", F.least(F.col("start") + split_bytes, "size").alias("end"))
    tasks = max(1, min(ranges.count(), 10_000))
    return ranges.repartition(tasks, "path", "start").mapInArrow(read, RECORDS)
