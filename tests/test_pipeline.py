from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from oracle import rows_of

from quarry.operators.history import build_history
from quarry.plans import layout
from quarry.plans import medallion as m
from quarry.session import read_table
from quarry.sources.tables import cluster_table, read_csv, read_stored, replace_table


def test_history_merge_equals_full_rebuild(spark, sf_dir):
    bronze = read_table(spark, sf_dir, "listings")
    cut = bronze.selectExpr("percentile_approx(ingestion_timestamp, 0.5)").first()[0]
    early = bronze.where(bronze.ingestion_timestamp <= cut)
    late = bronze.where(bronze.ingestion_timestamp > cut)
    merged = m.listing_history(late, m.listing_history(early))
    full = m.listing_history(bronze)
    assert sorted(rows_of(merged), key=str) == sorted(rows_of(full), key=str)


def test_history_versions_from_invented_snapshots(spark):
    t = [dt.datetime(2024, 1, d) for d in range(1, 6)]
    snaps = spark.createDataFrame(
        [(1, "a", t[0]), (1, "a", t[1]), (1, "b", t[2]), (1, None, t[3]), (1, None, t[4]), (2, "x", t[0])],
        "id long, v string, ts timestamp")
    got = sorted(((r.id, r.v, r.valid_from.day, r.valid_to.day if r.valid_to else None, r.is_current)
                  for r in build_history(snaps, "id", ["v"], "ts").collect()), key=str)
    assert got == sorted([(1, None, 4, None, True), (1, "a", 1, 3, False), (1, "b", 3, 4, False),
                          (2, "x", 1, None, True)], key=str)


def test_cluster_and_compact_keep_rows(spark, sf_dir):
    silver = m.silver_listings(read_table(spark, sf_dir, "listings"))
    dest = tempfile.mkdtemp(prefix="cl-") + "/t"
    clustered = layout.cluster_listings(silver, dest)
    assert sorted(rows_of(clustered), key=str) == sorted(rows_of(silver.select(*layout.CLUSTER_OUTPUT)), key=str)
    assert os.path.isdir(dest) and any(n.startswith("neighbourhood_group=") for n in os.listdir(dest))
    reviews = m.silver_reviews(read_table(spark, sf_dir, "reviews"))
    cdest = tempfile.mkdtemp(prefix="co-") + "/t"
    compacted = layout.compact_reviews(reviews, cdest, rows_per_file=5000)
    assert sorted(rows_of(compacted), key=str) == sorted(rows_of(reviews), key=str)
    files = [n for n in os.listdir(cdest) if n.endswith(".parquet")]
    n = reviews.count()
    bound = -(-n // 5000)
    assert len(files) <= 2 * bound
    assert all(spark.read.parquet(os.path.join(cdest, f)).count() <= 5000 for f in files)


def test_exports_round_trip(spark, sf_dir):
    hosts = m.gold_hosts(m.silver_listings(read_table(spark, sf_dir, "listings")))
    base = tempfile.mkdtemp(prefix="ex-")
    rows = layout.export_gold_files(hosts, f"{base}/csv", f"{base}/json")
    schema = rows.schema
    from_csv = read_csv(spark, f"{base}/csv", schema)
    from_json = spark.read.schema(schema).json(f"{base}/json")
    expected = sorted(rows_of(rows), key=str)
    assert sorted(rows_of(from_csv), key=str) == expected
    assert sorted(rows_of(from_json), key=str) == expected


def test_clustering_narrows_file_ranges(spark, sf_dir):
    from pyspark.sql import functions as F

    silver = m.silver_listings(read_table(spark, sf_dir, "listings")).select(*layout.CLUSTER_OUTPUT)
    dest = tempfile.mkdtemp(prefix="zc-") + "/t"
    layout.cluster_listings(silver, dest)
    clustered = spark.read.parquet(dest)
    files = clustered.select(F.input_file_name().alias("f")).distinct().count()
    rnd = tempfile.mkdtemp(prefix="zr-") + "/t"
    silver.repartition(files).write.parquet(rnd)

    def mean_width(df, col):
        per_file = df.groupBy(F.input_file_name()).agg((F.max(col) - F.min(col)).alias("w"))
        return per_file.agg(F.avg("w")).first()[0]

    random_layout = spark.read.parquet(rnd)
    assert mean_width(clustered, "latitude") < mean_width(random_layout, "latitude")
    assert mean_width(clustered, "price") < mean_width(random_layout, "price")


def test_partitioned_tables_tell_empty_text_from_null(spark, tmp_path):
    # Made-up boroughs.
    rows = [(None, 1, 1.0), ("", 2, 2.0), ("Queens", 3, 3.0), ("a/b=c", 4, 4.0)]
    df = spark.createDataFrame(rows, "borough string, n int, price double")
    replaced = replace_table(df, str(tmp_path / "replaced"), ["borough"])
    clustered = cluster_table(df, ["price"], str(tmp_path / "clustered"), ["borough"])
    for stored in (replaced, clustered, read_stored(spark, [str(tmp_path / "replaced")])):
        assert sorted(stored.columns) == sorted(df.columns)
        assert sorted(map(tuple, stored.select(*df.columns).collect()), key=lambda r: r[1]) == rows
