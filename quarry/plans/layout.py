"""File-layout rewrites and exports of the rental tables.

- ``cluster_listings`` rewrites silver listings partitioned by borough with
  rows near in price, reviews and coordinates in the same files (Z-order);
- ``compact_reviews`` rewrites silver reviews into fewer, larger files;
- ``export_gold_files`` exports the gold hosts table as CSV and JSON lines.

Each rewrite writes to a new destination and keeps every row unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import medallion as m
from quarry.session import read_table, work_dir
from quarry.sources.tables import cluster_table, compact_table, write_csv, write_json

CLUSTER_COLUMNS = ("price", "number_of_reviews", "latitude", "longitude")
CLUSTER_OUTPUT = ["id", "host_id", "neighbourhood_group", "neighbourhood", "room_type", "price",
                  "number_of_reviews", "latitude", "longitude", "availability_365"]
EXPORT_COLUMNS = ["host_id", "host_name", "total_listings", "total_reviews", "total_revenue_estimate",
                  "host_tier"]


def cluster_listings(silver: DataFrame, dest: str, cols: Sequence[str] = CLUSTER_COLUMNS) -> DataFrame:
    """Silver listings rewritten at ``dest``, partitioned by borough, Z-ordered on ``cols``."""
    return cluster_table(silver.select(*CLUSTER_OUTPUT), cols, dest, partition_by=["neighbourhood_group"])


def cluster_listings_job(spark: SparkSession, root: str) -> DataFrame:
    silver = m.silver_listings(read_table(spark, root, "listings"))
    return cluster_listings(silver, work_dir(spark, "silver_listings_clustered"))


def compact_reviews(silver: DataFrame, dest: str, rows_per_file: int = 100_000) -> DataFrame:
    """Silver reviews rewritten at ``dest`` in files of at most ``rows_per_file`` rows,
    each file covering a narrow range of review dates."""
    return compact_table(silver, dest, rows_per_file, order_by=["review_date"])


def compact_reviews_job(spark: SparkSession, root: str) -> DataFrame:
    silver = m.silver_reviews(read_table(spark, root, "reviews"))
    return compact_reviews(silver, work_dir(spark, "silver_reviews_compacted"))


def export_gold_files(hosts: DataFrame, csv_dest: str, json_dest: str) -> DataFrame:
    """Export the gold hosts rows as CSV with a header and as JSON lines, replacing
    earlier exports; returns the exported rows."""
    rows = hosts.select(*EXPORT_COLUMNS)
    write_csv(rows, csv_dest)
    write_json(rows, json_dest)
    return rows


def export_gold_files_job(spark: SparkSession, root: str) -> DataFrame:
    hosts = m.gold_hosts_job(spark, root)
    base = work_dir(spark, "gold_exports")
    return export_gold_files(hosts, f"{base}/hosts_csv", f"{base}/hosts_json")
