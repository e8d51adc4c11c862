"""Landing exported files: fixed-schema reads with a quarantine side output.

Files are read with a declared schema (never inferred) in PERMISSIVE mode.
Records that do not fit the schema - wrong field count, a value of the wrong
type, broken JSON - are not dropped or repaired: they are split off with
their raw text and source file into a quarantine table, and the well-formed
rows continue unchanged.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.dates import as_timestamp
from quarry.sources.tables import append_table, register_table

CORRUPT = "_corrupt_record"
SOURCE_FILE = "_source_file"

LINEAGE_FIELDS = [
    T.StructField("raw_file_path", T.StringType()),
    T.StructField("ingestion_timestamp", T.TimestampType()),
    T.StructField("source_system", T.StringType()),
]


def _text(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType()) for n in names]


# Bronze listings: all text except the coordinates, plus lineage.
BRONZE_LISTINGS_SCHEMA = T.StructType(
    _text("id", "name", "host_id", "host_name", "neighbourhood_group", "neighbourhood")
    + [T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType())]
    + _text("room_type", "price", "minimum_nights", "number_of_reviews", "last_review", "reviews_per_month",
            "calculated_host_listings_count", "availability_365")
    + LINEAGE_FIELDS)

BRONZE_REVIEWS_SCHEMA = T.StructType(
    _text("listing_id", "id", "date", "reviewer_id", "reviewer_name", "comments") + LINEAGE_FIELDS)

BRONZE_CALENDAR_SCHEMA = T.StructType(
    _text("listing_id", "date", "available", "price", "adjusted_price", "minimum_nights", "maximum_nights")
    + LINEAGE_FIELDS)

BRONZE_LISTINGS_COMMENTS = {
    "id": "Listing id as exported (digits)",
    "price": "Nightly price text as exported, e.g. $1,250.00",
    "last_review": "Date of the latest review, yyyy-MM-dd as exported",
    "raw_file_path": "Path of the landed export file",
    "ingestion_timestamp": "When the row was landed (UTC)",
    "source_system": "System that produced the export",
}

QUARANTINE_SCHEMA = T.StructType([T.StructField("raw_record", T.StringType()),
                                  T.StructField("source_file", T.StringType()),
                                  T.StructField("quarantined_at", T.TimestampType())])


@dataclass(frozen=True)
class Landing:
    """Where a landing job writes: the table, its quarantine, and an optional catalog name."""

    table_path: str
    quarantine_path: str
    table_name: str | None = None


def read_with_quarantine(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "json",
                         options: Mapping[str, str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Read ``path`` with ``schema``; return (well-formed rows, quarantined raw records)."""
    full = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType())])
    reader = (spark.read.format(fmt).schema(full).option("mode", "PERMISSIVE")
              .option("columnNameOfCorruptRecord", CORRUPT))
    if fmt == "csv":
        # An unquoted empty field is NULL and a quoted one ("") the empty string:
        # the NUL sentinel keeps the two apart.
        reader = (reader.option("header", True).option("multiLine", True).option("escape", '"')
                  .option("nullValue", "\u0000"))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    raw = reader.load(path).withColumn(SOURCE_FILE, F.input_file_name())
    good = raw.where(F.col(CORRUPT).isNull()).drop(CORRUPT)
    # The fallback references every column, so the scan parses whole records
    # (with column pruning, a record is only checked against the columns read).
    every = F.to_json(F.struct(*[F.col(f.name) for f in schema.fields]))
    bad = raw.where(F.col(CORRUPT).isNotNull()).select(
        F.coalesce(F.col(CORRUPT), every).alias("raw_record"),
        F.col(SOURCE_FILE).alias("source_file"),
        F.current_timestamp().alias("quarantined_at"))
    return good, bad


def land(good: DataFrame, schema: T.StructType, now: dt.datetime | None, source: str) -> DataFrame:
    """Bronze rows with lineage: present values kept, else the file read, ``now`` and ``source``."""
    data_cols = [f.name for f in schema.fields if f.name not in ("raw_file_path", "ingestion_timestamp",
                                                                   "source_system")]
    return good.select(
        *data_cols,
        F.coalesce(F.col("raw_file_path"), F.col(SOURCE_FILE)).alias("raw_file_path"),
        F.coalesce(F.col("ingestion_timestamp"), as_timestamp(now)).alias("ingestion_timestamp"),
        F.coalesce(F.col("source_system"), F.lit(source)).alias("source_system"))


def bronze_ingest(spark: SparkSession, src: str, schema: T.StructType, landing: Landing,
                  now: dt.datetime | None = None, source: str = "export", fmt: str = "json",
                  comments: Mapping[str, str] | None = None) -> DataFrame:
    """Land exported files at ``src`` in the bronze table; quarantine unreadable records.

    The bronze table is declared (with column comments) if it does not exist
    and the landed rows are appended.  Returns the bronze table's rows.
    """
    good, bad = read_with_quarantine(spark, src, schema, fmt)
    landed = land(good, schema, now, source)
    if landing.table_name:
        register_table(spark, landing.table_name, landing.table_path, comments=comments,
                       schema=spark.createDataFrame([], schema))
    append_table(landed, landing.table_path)
    append_table(bad, landing.quarantine_path)
    return spark.read.schema(schema).parquet(landing.table_path)


def read_quarantine(spark: SparkSession, landing: Landing) -> DataFrame:
    """The quarantined records of a landing."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(landing.quarantine_path)
