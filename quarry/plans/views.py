"""Persistent business views over the stored gold tables, for analysts who query by name.

The views live in the session's catalog; with a metastore they outlast the
session.  They read the gold tables through views that follow each new
version, so a replaced gold table shows without creating anything again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import medallion as m
from quarry.session import newest_folders, read_table, table_path
from quarry.sources.views import in_catalog, point_view

TOP_NEIGHBORHOODS_VIEW = """
SELECT neighbourhood_group, neighbourhood, room_type, price_category, total_listings, avg_price, total_reviews,
       avg_reviews_per_month, active_listings,
       rank() OVER (PARTITION BY neighbourhood_group ORDER BY avg_price DESC NULLS LAST) AS price_rank,
       rank() OVER (PARTITION BY neighbourhood_group ORDER BY total_reviews DESC NULLS LAST) AS popularity_rank
FROM {gold_listings} WHERE total_listings >= 10
"""

HOST_DASHBOARD_VIEW = """
SELECT host_id, host_name, host_tier, total_listings, total_reviews, avg_listing_price, total_revenue_estimate,
       CASE WHEN total_reviews > 100 AND avg_rating >= 4.5 THEN 'Top Performer'
            WHEN total_reviews > 50 AND avg_rating >= 4.0 THEN 'Good Performer'
            WHEN total_reviews > 10 THEN 'Emerging' ELSE 'New' END AS performance_category
FROM {gold_hosts} WHERE total_listings >= 1
"""

SEASONAL_TRENDS_VIEW = """
SELECT season, year, avg(avg_price) AS seasonal_avg_price, avg(occupancy_rate) AS seasonal_occupancy,
       sum(total_bookings) AS seasonal_bookings, count(DISTINCT date) AS days_in_season
FROM {gold_daily_market} GROUP BY season, year
"""

VIEWS = {
    "gold_top_neighborhoods": TOP_NEIGHBORHOODS_VIEW,
    "gold_host_performance_dashboard": HOST_DASHBOARD_VIEW,
    "gold_seasonal_trends": SEASONAL_TRENDS_VIEW,
}


def gold_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The gold tables that the views need, as they follow from the bronze tables under ``root``."""
    silver = m.silver_listings(read_table(spark, root, "listings"))
    market = m.gold_daily_market(m.silver_calendar(read_table(spark, root, "listing_calendar")),
                                 m.silver_reviews(read_table(spark, root, "reviews")))
    return {"gold_listings": m.gold_listings(silver), "gold_hosts": m.gold_hosts(silver), "gold_daily_market": market}


def publish_gold_views(spark: SparkSession, folders: dict[str, str], source: str) -> DataFrame:
    """Create or replace the business views over the gold tables stored in ``folders``.

    Returns view_name and row_count, the rows that each view gives when queried by name.
    """
    for table, folder in folders.items():
        point_view(spark, table, folder, source)
    names = {table: in_catalog(spark, table) for table in folders}
    for view, text in VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {in_catalog(spark, view)} AS {text.format(**names)}")
    counts = [(view, spark.table(in_catalog(spark, view)).count()) for view in VIEWS]
    return spark.createDataFrame(counts, "view_name string, row_count long")


def publish_gold_views_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the views over the newest gold tables; those not stored yet are built first."""
    folders = {}
    for table, rows in gold_tables(spark, root).items():
        kept = newest_folders(spark, table, root)
        folders[table] = kept[-1] if kept else table_path(spark, table, root)
        if not kept:
            m.store_counted(rows, folders[table], table)
    return publish_gold_views(spark, folders, root)
