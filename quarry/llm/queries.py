"""Each operator applied to its whole table: functions of (spark, folder of tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.host_quality import judge_by_host
from quarry.llm.mixture import mix_sources
from quarry.llm.near_duplicates import near_duplicates
from quarry.llm.packing import pack_documents
from quarry.llm.pivot_search import quantise, top_products
from quarry.llm.repeated_passages import cut_repeated_passages
from quarry.llm.repeated_windows import cut_repeated_windows
from quarry.llm.sharding import shuffle_into_shards
from quarry.llm.toxicity import add_toxicity, train_toxicity
from quarry.llm.warc import mark_revisits, read_archives, write_archives
from quarry.session import read_table, work_dir

WARC_DATE = "2024-01-01T00:00:00Z"


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best inner products for every fiftieth vector, against all others."""
    vectors = quantise(read_table(spark, root, "embeddings"), "vec_id", "embedding")
    return top_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all web pages as WARC records, equal payloads once, and list what the archives hold."""
    folder = work_dir(spark, "page-archives")
    pages = mark_revisits(read_table(spark, root, "pages"), "page_id", "html")
    name = lambda c: F.concat(F.lit("urn:page:"), F.col(c).cast("string"))
    archives = write_archives(pages.select(
        F.coalesce(name("page_id"), F.lit("urn:page:")).alias("record_id"), F.col("url").alias("target_uri"),
        F.col("html").alias("payload"), "digest", name("refers_to").alias("refers_to")), folder, WARC_DATE)
    number = lambda c: F.expr(f"try_cast(substring_index({c}, ':', -1) as bigint)")
    return read_archives(archives, folder).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"))


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """All documents with their group of near copies, by pairs of neighbouring words."""
    return near_duplicates(read_table(spark, root, "documents"), words=2, percent=80)


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and host-level verdicts of all documents; their source is the host."""
    return judge_by_host(read_table(spark, root, "documents"), "source")


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources at weights 1, 2, 3 takes."""
    return mix_sources(read_table(spark, root, "documents"), (1, 2, 3), max_repeats=3)


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents, from a model that never saw the held-out third of the labels."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train_toxicity(docs, read_table(spark, root, "labels").where(~held_out))
    return add_toxicity(docs.select("doc_id", "text"), model, "score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents shuffled into eight shards of equal row counts."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = read_table(spark, root, "documents").select(
        "doc_id", (F.length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shuffle_into_shards(rows, "doc_id", shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def pack_windows(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into windows of 256, 512 and 1024 tokens, one row per piece."""
    return pack_documents(read_table(spark, root, "documents")).withColumn(
        "ids_crc32", F.crc32("ids")).drop("ids").select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "window", "step_group")


def cut_passages(spark: SparkSession, root: str) -> DataFrame:
    """What all documents lose when every 50-byte string stays only in the first document that has it."""
    return cut_repeated_passages(read_table(spark, root, "documents"), length=50).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def cut_windows(spark: SparkSession, root: str) -> DataFrame:
    """What all documents lose when no 35 words in a row may stand at two places."""
    return cut_repeated_windows(read_table(spark, root, "documents"), length=35).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
