from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from oracle import assert_rows_equal, rows_of
from quarry.plans import medallion as m
from quarry.plans import views as v
from quarry.session import WAREHOUSE_SETTING, read_table, table_path

REPORTS = {
    "gold_top_neighborhoods": m.top_neighbourhoods_job,
    "gold_host_performance_dashboard": m.host_performance_job,
    "gold_seasonal_trends": m.seasonal_trends_job,
}


@pytest.fixture
def catalog(spark):
    """A database of its own for the views of one test."""
    before = spark.catalog.currentDatabase()
    spark.sql("CREATE DATABASE views_test")
    spark.catalog.setCurrentDatabase("views_test")
    yield
    spark.catalog.setCurrentDatabase(before)
    spark.sql("DROP DATABASE views_test CASCADE")


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_views_equal_the_reports(spark, request, catalog, folder):
    root = request.getfixturevalue(folder)
    spark.range(1).createOrReplaceTempView("gold_listings")  # must not stand in for the stored table
    try:
        first, second = (rows_of(v.publish_gold_views_job(spark, root)) for _ in range(2))
    finally:
        spark.catalog.dropTempView("gold_listings")
    assert first == second and [name for name, _ in first] == list(REPORTS)
    for name, rows in first:
        report = REPORTS[name](spark, root)
        assert spark.table(name).dtypes == report.dtypes
        assert spark.table(name).count() == rows
        assert_rows_equal(rows_of(spark.table(name)), rows_of(report))
    assert not any(t.isTemporary for t in spark.catalog.listTables() if t.name in REPORTS)


def test_views_follow_a_replaced_table(spark, sf_dir, odd_dir, catalog, tmp_path):
    spark.conf.set(WAREHOUSE_SETTING, str(tmp_path))
    try:
        v.publish_gold_views_job(spark, sf_dir)
        name = "gold_host_performance_dashboard"
        before = spark.table(name).count()
        fewer = m.gold_hosts(m.silver_listings(read_table(spark, sf_dir, "listings").limit(20)))
        m._stored(spark, fewer, "gold_hosts", sf_dir)
        assert 0 < spark.table(name).count() == fewer.count() < before
        m.gold_hosts_job(spark, odd_dir)  # of another source: the views stay as they are
        assert spark.table(name).count() == fewer.count()
    finally:
        spark.conf.unset(WAREHOUSE_SETTING)


def test_views_without_rows_exist(spark, sf_dir, catalog):
    folders = {}
    for table, rows in v.gold_tables(spark, sf_dir).items():
        folders[table] = table_path(spark, table, sf_dir)
        m.store_counted(rows.where(F.rand() > 2), folders[table], table)
    assert rows_of(v.publish_gold_views(spark, folders, sf_dir)) == [(name, 0) for name in REPORTS]
