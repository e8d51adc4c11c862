"""Is a home priced like its neighbours?  Each listing beside the nearest ones of its room type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.nearest import nearest_neighbours
from quarry.plans.medallion import typed_listings
from quarry.session import cut_lineage, read_table


def priced_listings(bronze: DataFrame) -> DataFrame:
    """(id, room_type, price, lat, lon) of the latest snapshot of each listing that has all of them."""
    whole = typed_listings(bronze).where(
        "id is not null and price > 0 and latitude is not null and longitude is not null and room_type is not null")
    latest = whole.groupBy("id").agg(F.max_by(
        F.struct("room_type", "price", F.col("latitude").alias("lat"), F.col("longitude").alias("lon")), "ingestion_timestamp").alias("v"))
    return latest.select("id", "v.*")


def comparable_listings(bronze: DataFrame, k: int = 10) -> DataFrame:
    """Each listing's price against the mean of the ``k`` nearest listings of the same room type.

    Returns id, room_type, price, comparables (their number), avg_comparable_price,
    price_ratio (above 1: dearer than its surroundings) and farthest_m.  The last
    three are NULL for a listing that is the only one of its room type.
    """
    listings = cut_lineage(priced_listings(bronze))
    near = nearest_neighbours(listings, k, "room_type")
    prices = listings.select(F.col("id").alias("neighbour"), F.col("price").cast("double").alias("near_price"))
    means = near.join(prices, "neighbour").groupBy("id").agg(
        F.count(F.lit(1)).cast("int").alias("near"), F.avg("near_price").alias("avg_comparable_price"), F.max("metres").alias("farthest_m"))
    return listings.join(means, "id", "left").select(
        "id", "room_type", "price", F.coalesce("near", F.lit(0)).alias("comparables"), "avg_comparable_price",
        (F.col("price").cast("double") / F.col("avg_comparable_price")).alias("price_ratio"), "farthest_m")


def comparable_listings_job(spark: SparkSession, root: str) -> DataFrame:
    return comparable_listings(read_table(spark, root, "listings"))


COMPARABLE_LISTINGS_SQL = r"""
WITH typed AS (
  SELECT TRY_CAST(id AS BIGINT) AS id, room_type, latitude, longitude, ingestion_timestamp,
         TRY_CAST(trim(regexp_replace(price, '[$,]', '', 'g')) AS DECIMAL(10,2)) AS price
  FROM listings WHERE id IS NOT NULL AND regexp_full_match(price, '\s*[$,0-9.]+\s*')),
l AS (
  SELECT id, room_type, price, latitude, longitude FROM typed
  WHERE id IS NOT NULL AND price > 0 AND latitude IS NOT NULL AND longitude IS NOT NULL AND room_type IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingestion_timestamp DESC) = 1),
d AS (
  SELECT a.id, b.price, b.id AS other,
         CAST(round(2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(a.latitude - b.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(a.longitude - b.longitude) / 2), 2))))) AS INT) AS m
  FROM l a JOIN l b ON a.room_type = b.room_type AND a.id <> b.id),
n AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY id ORDER BY m, other) <= 10),
s AS (SELECT id, count(*) AS c, avg(CAST(price AS DOUBLE)) AS p, max(m) AS far FROM n GROUP BY id)
SELECT l.id, room_type, price, CAST(coalesce(c, 0) AS INT) AS comparables, p AS avg_comparable_price,
       CAST(price AS DOUBLE) / p AS price_ratio, far AS farthest_m
FROM l LEFT JOIN s USING (id)
"""
