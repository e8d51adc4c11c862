import gzip
import hashlib
import random

from pyspark.sql import functions as F

from quarry.llm.warc import mark_revisits, read_archives, write_archives


def test_round_trip_over_small_ranges(spark, tmp_path):
    rng = random.Random(5)
    bodies = ["".join(chr(rng.randrange(32, 900)) for _ in range(rng.randrange(3000))) for _ in range(60)]
    pages = [(i, f"http://x/{i}\n y", bodies[i % 40]) for i in range(80)] + [
        (80, None, None), (81, "u", ""), (82, "u", "é" * 500), (83, "u", "é" * 500), (84, "u", "é" * 499),
        (85, "u", "é" * 499), (86, "u", "HTTP/1.1 200 OK\r\n\r\nWARC/1.1\r\n\r\n" * 9)]
    table = spark.createDataFrame(pages, "id long, url string, html string").repartition(3)
    marked = mark_revisits(table, "id", "html")
    archives = write_archives(marked.select(
        F.col("id").cast("string").alias("record_id"), F.col("url").alias("target_uri"),
        F.col("html").alias("payload"), "digest", F.col("refers_to").cast("string").alias("refers_to")),
        f"file://{tmp_path}/w", "2024-01-01T00:00:00Z")
    paths = [r.path for r in archives.collect()]
    assert all(gzip.open(p).read(5) == b"WARC/" for p in paths)
    got = {int(r.record_id): r for r in read_archives(archives, f"file://{tmp_path}/w", split_bytes=700).collect()}
    assert len(got) == len(pages)
    largest = {}
    for i, _, html in pages:
        largest[html] = i
    for i, url, html in pages:
        data, r = (html or "").encode(), got[i]
        revisit = len(data) >= 1000 and largest[html] != i
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", str(largest[html])) if revisit else ("response", None))
        assert bytes(r.payload) == (b"" if revisit else data)
        assert r.target_uri == " ".join((url or "").split())


def test_no_pages(spark, tmp_path):
    records = spark.createDataFrame(
        [], "record_id string, target_uri string, payload string, digest string, refers_to string")
    archives = write_archives(records, f"file://{tmp_path}/none", "2024-01-01T00:00:00Z")
    assert read_archives(archives, f"file://{tmp_path}/none").count() == 0
