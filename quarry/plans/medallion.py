"""Rental-market medallion pipeline: bronze text -> typed silver -> gold aggregates.

Bronze keeps the exported text as delivered.  Silver steps are narrow
transformations (filter + typed projection, no shuffle) that turn money,
counters and dates into typed columns with ``try_*`` casts, so a malformed
value becomes NULL instead of failing the job.  Gold steps are single
aggregations with partial (map-side) aggregation, so a professional host with
a large share of all listings, or a listing with a tenth of all reviews, is
pre-aggregated in every task before the shuffle.

Two variants exist for listings and reviews: the full silver step (price
validation, experience level, quality score, location cluster, lexicon
sentiment) and a simpler one (tiered substring sentiment, price band only)
that feeds the host-tenure and histogram reports.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import as_date, as_timestamp, calendar_features, is_weekend, parse_date, season
from quarry.functions.labels import bucketize, sort_by_category
from quarry.functions.text import (
    char_length,
    clean_money,
    is_digits,
    is_money_text,
    sentiment_lexicon,
    sentiment_category,
    sentiment_tiered,
)
from quarry.session import REPORT_DATE, REPORT_NOW, newest_folders, read_table, table_path
from quarry.sources.tables import read_back, read_stored, replace_table, write_counted
from quarry.sources.views import follow_table

PROCESSING_VERSION = "v1.0"

# Nightly price bands: upper bounds (exclusive) and labels; the rest is Luxury.
PRICE_BOUNDS = (50, 150, 300)
PRICE_LABELS = ("Budget", "Mid-range", "Premium")
PRICE_TOP = "Luxury"
PRICE_BANDS = PRICE_LABELS + (PRICE_TOP,)

# Quality score weights: reviews, reviews per month, availability.
QUALITY_WEIGHTS = (Decimal("0.3"), Decimal("0.4"), Decimal("0.3"))
# Host performance score weights: total reviews, mean rating, mean quality.
PERFORMANCE_WEIGHTS = (Decimal("0.3"), Decimal("0.4"), Decimal("0.3"))
# Share of nightly price kept as revenue in the revenue estimate.
REVENUE_SHARE = Decimal("0.7")

# Location clusters: (label, lat low, lat high, lon low, lon high), open bounds.
LOCATION_BOXES = (
    ("Manhattan", 40.7, 40.8, -74.0, -73.9),
    ("Brooklyn", 40.6, 40.7, -74.0, -73.8),
)
LOCATION_DEFAULT = "Other"

SEASON_ORDER = ("Spring", "Summer", "Fall", "Winter")

GOLD_LISTING_KEYS = ["neighbourhood_group", "neighbourhood", "room_type", "price_category"]

log = logging.getLogger(__name__)
HOST_KEYS = ["host_id", "host_name"]


def _bronze(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# ------------------------------------------------------------ column rules

def price_category(price: Column) -> Column:
    """<50 Budget, <150 Mid-range, <300 Premium, else (NULL too) Luxury."""
    return bucketize(price, list(PRICE_BOUNDS), list(PRICE_LABELS), PRICE_TOP)


def experience_level(reviews: Column) -> Column:
    """0 New, <10 Beginner, <50 Experienced, else (NULL too) Expert."""
    return (F.when(reviews == 0, "New").when(reviews < 10, "Beginner")
            .when(reviews < 50, "Experienced").otherwise("Expert"))


def weighted_score(parts: list[Column], weights, precision: int = 5, scale: int = 2) -> Column:
    """Decimal weighted sum of the unrounded parts, rounded half up once; NULL if a part is NULL or it overflows."""
    total = None
    for part, weight in zip(parts, weights):
        term = F.lit(weight) * part.cast("decimal(24,10)")
        total = term if total is None else total + term
    return F.round(total, scale).try_cast(f"decimal({precision},{scale})")


def label_regions(lat: Column, lon: Column, boxes=LOCATION_BOXES, default: str = LOCATION_DEFAULT) -> Column:
    """Label a point by the first open (label, lat low, lat high, lon low, lon high)
    box containing it; ``default`` otherwise (NULL coordinates included)."""
    expr = None
    for label, lat_lo, lat_hi, lon_lo, lon_hi in boxes:
        inside = (lat > lat_lo) & (lat < lat_hi) & (lon > lon_lo) & (lon < lon_hi)
        expr = F.when(inside, label) if expr is None else expr.when(inside, label)
    return F.lit(default) if expr is None else expr.otherwise(default)


def _typed_listing_columns() -> dict[str, Column]:
    return {
        "id": F.col("id").try_cast("bigint"),
        "host_id": F.col("host_id").try_cast("bigint"),
        "price": clean_money("price"),
        "minimum_nights": F.col("minimum_nights").try_cast("int"),
        "number_of_reviews": F.col("number_of_reviews").try_cast("int"),
        "last_review": parse_date("last_review"),
        "reviews_per_month": F.col("reviews_per_month").try_cast("decimal(5,2)"),
        "calculated_host_listings_count": F.col("calculated_host_listings_count").try_cast("int"),
        "availability_365": F.col("availability_365").try_cast("int"),
    }


LISTING_BASE_COLS = ["id", "name", "host_id", "host_name", "neighbourhood_group", "neighbourhood",
                     "latitude", "longitude", "room_type", "price", "minimum_nights", "number_of_reviews",
                     "last_review", "reviews_per_month", "calculated_host_listings_count", "availability_365"]


# ------------------------------------------------------------------ silver

def typed_listings(bronze: DataFrame) -> DataFrame:
    """The bronze rows that the silver listings keep, with their columns typed."""
    return bronze.where(F.col("id").isNotNull() & is_money_text("price")).withColumns(_typed_listing_columns())


def silver_listings(bronze: DataFrame, now: dt.datetime | None = REPORT_NOW) -> DataFrame:
    """Typed listings with price band, experience level, quality score and cluster.

    Keeps rows with an id and a price made only of ``$``, ``,``, digits and
    dots; such a price that is still not a number (``1.2.3``) stays as NULL.
    """
    typed = typed_listings(bronze)
    ts = as_timestamp(now)
    return typed.select(
        *LISTING_BASE_COLS,
        (F.col("availability_365") > 0).alias("is_active"),
        price_category(F.col("price")).alias("price_category"),
        experience_level(F.col("number_of_reviews")).alias("experience_level"),
        weighted_score([F.col("number_of_reviews"), F.col("reviews_per_month"), F.col("availability_365")],
                       QUALITY_WEIGHTS).alias("listing_quality_score"),
        label_regions(F.col("latitude"), F.col("longitude")).alias("location_cluster"),
        ts.alias("created_at"), ts.alias("updated_at"),
        F.lit(PROCESSING_VERSION).alias("processing_version"))


def silver_listings_basic(bronze: DataFrame, now: dt.datetime | None = REPORT_NOW) -> DataFrame:
    """Typed listings with active flag and price band; rows need a raw id and price."""
    kept = bronze.where(F.col("id").isNotNull() & F.col("price").isNotNull())
    typed = kept.withColumns(_typed_listing_columns())
    ts = as_timestamp(now)
    return typed.select(
        *LISTING_BASE_COLS,
        (F.col("availability_365") > 0).alias("is_active"),
        price_category(F.col("price")).alias("price_category"),
        ts.alias("created_at"), ts.alias("updated_at"))


def silver_reviews(bronze: DataFrame, now: dt.datetime | None = REPORT_NOW) -> DataFrame:
    """Typed reviews with lexicon sentiment, review quality and calendar features."""
    kept = bronze.where(F.col("listing_id").isNotNull() & F.col("id").isNotNull()
                        & F.col("comments").isNotNull())
    review_date = parse_date("date")
    length = char_length("comments")
    sentiment = sentiment_lexicon("comments")
    typed = kept.select(
        F.col("listing_id").try_cast("bigint").alias("listing_id"),
        F.col("reviewer_id").try_cast("bigint").alias("reviewer_id"),
        "reviewer_name", "comments",
        F.col("id").try_cast("bigint").alias("review_id"),
        review_date.alias("review_date"),
        length.alias("review_length"),
        sentiment["positive_words"].alias("positive_words"),
        sentiment["negative_words"].alias("negative_words"),
        sentiment["sentiment_score"].alias("sentiment_score"))
    ts = as_timestamp(now)
    d = F.col("review_date")
    return typed.select(
        "*",
        sentiment_category(F.col("sentiment_score")).alias("sentiment_category"),
        F.when(F.col("review_length") > 100, "Detailed").when(F.col("review_length") > 20, "Standard")
        .otherwise("Brief").alias("review_quality"),
        F.year(d).alias("review_year"), F.month(d).alias("review_month"),
        F.quarter(d).alias("review_quarter"), F.dayofweek(d).alias("day_of_week"),
        is_weekend(d).alias("is_weekend_review"),
        F.datediff(d, d).alias("days_since_listing"),
        ts.alias("created_at"), ts.alias("updated_at"),
        F.lit(PROCESSING_VERSION).alias("processing_version"))


def silver_reviews_basic(bronze: DataFrame, now: dt.datetime | None = REPORT_NOW) -> DataFrame:
    """Typed reviews with tiered substring sentiment; comments may be NULL."""
    kept = bronze.where(F.col("listing_id").isNotNull() & F.col("id").isNotNull())
    ts = as_timestamp(now)
    return kept.select(
        F.col("listing_id").try_cast("bigint").alias("listing_id"),
        F.col("reviewer_id").try_cast("bigint").alias("reviewer_id"),
        "reviewer_name", "comments",
        F.col("id").try_cast("bigint").alias("review_id"),
        parse_date("date").alias("review_date"),
        char_length("comments").alias("review_length"),
        sentiment_tiered("comments").alias("sentiment_score"),
        ts.alias("created_at"), ts.alias("updated_at"))


def parse_available(col: Column) -> Column:
    """``t``/``true`` -> true, ``f``/``false`` -> false (any case, padded); else NULL."""
    v = F.lower(F.trim(col))
    return F.when(v.isin("t", "true"), True).when(v.isin("f", "false"), False)


def silver_calendar(bronze: DataFrame, now: dt.datetime | None = REPORT_NOW) -> DataFrame:
    """One typed row per (listing, night): the latest scrape wins.

    The latest snapshot is chosen with ``max_by`` in an aggregate, so repeated
    scrapes are reduced map-side before the shuffle.
    """
    valid = bronze.where(is_digits("listing_id") & F.col("date").rlike(r"^\d{4}-\d{2}-\d{2}$"))
    typed = valid.select(
        F.col("listing_id").try_cast("bigint").alias("listing_id"),
        parse_date("date").alias("date"),
        F.struct(parse_available(F.col("available")).alias("available"),
                 clean_money("price").alias("price"),
                 clean_money("adjusted_price").alias("adjusted_price"),
                 F.col("minimum_nights").try_cast("int").alias("minimum_nights"),
                 F.col("maximum_nights").try_cast("int").alias("maximum_nights")).alias("v"),
        "ingestion_timestamp").where(F.col("date").isNotNull() & F.col("listing_id").isNotNull())
    latest = typed.groupBy("listing_id", "date").agg(F.max_by("v", "ingestion_timestamp").alias("v"))
    return latest.select(
        "listing_id", "date", "v.available", "v.price", "v.adjusted_price", "v.minimum_nights",
        "v.maximum_nights", is_weekend(F.col("date")).alias("is_weekend"),
        season(F.col("date")).alias("season"), as_timestamp(now).alias("created_at"))


# -------------------------------------------------------------------- gold

def _listing_metrics() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_listings"),
        F.avg("price").alias("avg_price"),
        F.percentile_approx("price", 0.5, 10000).alias("median_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("minimum_nights").alias("avg_minimum_nights"),
        F.avg("availability_365").alias("avg_availability"),
        F.sum("number_of_reviews").alias("total_reviews"),
        F.avg("reviews_per_month").alias("avg_reviews_per_month"),
        F.count_if(F.col("is_active")).alias("active_listings"),
    ]


def gold_listings(silver: DataFrame, now: dt.datetime | None = REPORT_NOW) -> DataFrame:
    """Market aggregates per (borough, neighbourhood, room type, price band).

    ``median_price`` is ``percentile_approx`` with accuracy 10000: always a
    price of the group, within n/10000 ranks of the true median.
    """
    agg = silver.groupBy(*GOLD_LISTING_KEYS).agg(
        *_listing_metrics(), F.avg("listing_quality_score").alias("avg_quality_score"))
    return agg.select(
        *GOLD_LISTING_KEYS, "total_listings", "avg_price", "median_price", "min_price", "max_price",
        "avg_minimum_nights", "avg_availability", "total_reviews", "avg_reviews_per_month",
        "active_listings", "avg_quality_score",
        (F.col("max_price") - F.col("min_price")).alias("price_volatility"),
        as_timestamp(now).alias("last_updated"))


def gold_listings_basic(silver_basic: DataFrame, now: dt.datetime | None = REPORT_NOW) -> DataFrame:
    """Aggregates per (borough, neighbourhood, room type) with a price-band histogram.

    The histogram is built inside the same aggregate (one ``count_if`` per
    band into a map), so every band appears, zeros included.
    """
    keys = GOLD_LISTING_KEYS[:3]
    histogram = F.map_from_arrays(
        F.array(*[F.lit(b) for b in PRICE_BANDS]),
        F.array(*[F.count_if(F.col("price_category") == b) for b in PRICE_BANDS]))
    agg = silver_basic.groupBy(*keys).agg(*_listing_metrics(), histogram.alias("price_distribution"))
    return agg.withColumn("last_updated", as_timestamp(now))


def _host_core() -> list[Column]:
    revenue = F.col("price") * F.col("availability_365") * F.lit(REVENUE_SHARE)
    return [
        F.count(F.lit(1)).alias("total_listings"),
        F.sum("number_of_reviews").alias("total_reviews"),
        F.avg("price").alias("avg_listing_price"),
        F.avg("reviews_per_month").alias("avg_rating"),
        F.round(F.sum(revenue), 2).try_cast("decimal(15,2)").alias("total_revenue_estimate"),
    ]


def host_tier(listings: Column) -> Column:
    """>= 10 listings Professional, >= 3 Experienced, else Casual."""
    return F.when(listings >= 10, "Professional").when(listings >= 3, "Experienced").otherwise("Casual")


def superhost_candidate(reviews: Column, rating: Column) -> Column:
    """Reviews > 50 and rating >= 4.8; NULL when either input is NULL."""
    return F.when(reviews.isNull() | rating.isNull(), F.lit(None).cast("boolean")) \
        .otherwise((reviews > 50) & (rating >= 4.8))


def gold_hosts(silver: DataFrame, now: dt.datetime | None = REPORT_NOW) -> DataFrame:
    """Per-host portfolio metrics, tier, superhost flag and performance score.

    Hosts are (host_id, host_name) exactly as spelled.  ``avg_rating`` is the
    mean reviews per month; the name is kept for continuity with the reports.
    """
    agg = silver.groupBy(*HOST_KEYS).agg(
        *_host_core(),
        F.avg("listing_quality_score").alias("avg_quality_score"),
        F.count_distinct("neighbourhood").alias("neighbourhood_diversity"),
        F.count_distinct("room_type").alias("room_type_diversity"))
    score = weighted_score([F.col("total_reviews"), F.col("avg_rating"), F.col("avg_quality_score")],
                           PERFORMANCE_WEIGHTS)
    return agg.select(
        *HOST_KEYS, "total_listings", "total_reviews", "avg_listing_price", "avg_rating",
        "total_revenue_estimate", "avg_quality_score", "neighbourhood_diversity", "room_type_diversity",
        host_tier(F.col("total_listings")).alias("host_tier"),
        superhost_candidate(F.col("total_reviews"), F.col("avg_rating")).alias("superhost_candidate"),
        score.alias("performance_score"),
        as_timestamp(now).alias("last_updated"))


def gold_host_tenure(silver_basic: DataFrame, as_of: dt.date = REPORT_DATE,
                     now: dt.datetime | None = REPORT_NOW) -> DataFrame:
    """Host totals, tier, superhost flag and whole years since the earliest review."""
    agg = silver_basic.groupBy(*HOST_KEYS).agg(*_host_core(), F.min("last_review").alias("first_review"))
    years = F.floor(F.datediff(as_date(as_of), F.col("first_review")) / F.lit(365))
    return agg.select(
        *HOST_KEYS, "total_listings", "total_reviews", "avg_listing_price", "avg_rating",
        "total_revenue_estimate", host_tier(F.col("total_listings")).alias("host_tier"),
        superhost_candidate(F.col("total_reviews"), F.col("avg_rating")).alias("superhost_candidate"),
        years.alias("years_active"), as_timestamp(now).alias("last_updated"))


def gold_daily_reviews(silver_reviews_df: DataFrame, now: dt.datetime | None = REPORT_NOW) -> DataFrame:
    """Daily review activity and mean sentiment with calendar features."""
    agg = silver_reviews_df.groupBy("review_date").agg(
        F.count_distinct("listing_id").alias("active_listings"),
        F.avg("sentiment_score").alias("avg_sentiment"),
        F.count(F.lit(1)).alias("total_reviews"),
        F.avg("review_length").alias("avg_review_length"))
    return agg.select("*", *[c.alias(n) for n, c in calendar_features("review_date").items()],
                      as_timestamp(now).alias("last_updated"))


def gold_market_insights(silver_listings_df: DataFrame, silver_reviews_df: DataFrame,
                         now: dt.datetime | None = REPORT_NOW) -> DataFrame:
    """Three KPI rows: mean price, mean availability, mean review sentiment."""
    listing_kpis = silver_listings_df.agg(
        F.round(exact_mean("price"), 2).cast("decimal(15,2)").alias("average_price"),
        F.round(F.avg("availability_365"), 2).cast("decimal(15,2)").alias("average_availability"))
    review_kpis = silver_reviews_df.agg(
        F.round(F.avg("sentiment_score"), 2).cast("decimal(15,2)").alias("average_sentiment"))
    levels = {"average_price": "strategic", "average_availability": "operational",
              "average_sentiment": "customer"}
    rows = (listing_kpis.unpivot([], ["average_price", "average_availability"], "metric_name", "metric_value")
            .unionByName(review_kpis.unpivot([], ["average_sentiment"], "metric_name", "metric_value")))
    level = None
    for name, lvl in levels.items():
        cond = F.col("metric_name") == name
        level = F.when(cond, lvl) if level is None else level.when(cond, lvl)
    return rows.select(
        "metric_name", "metric_value", F.lit("market").alias("metric_dimension"),
        F.lit("current").alias("comparison_period"),
        F.lit(Decimal("0.00")).cast("decimal(5,2)").alias("change_percentage"),
        F.lit("stable").alias("trend_direction"), level.alias("insight_level"),
        as_timestamp(now).alias("generated_at"))


def gold_daily_market(calendar: DataFrame, reviews: DataFrame,
                      now: dt.datetime | None = REPORT_NOW) -> DataFrame:
    """Daily market series: listings, price, bookings, occupancy, reviews, new listings.

    Three per-date aggregates (calendar, reviews, first-seen listings) are
    joined on the date: each side has one row per date, so the joins are
    small whatever the number of listings.
    """
    daily = calendar.groupBy("date").agg(
        F.count(F.lit(1)).alias("total_active_listings"),
        F.round(exact_mean("price"), 2).cast("decimal(10,2)").alias("avg_price"),
        F.count_if(F.col("available") == F.lit(False)).alias("total_bookings"),
        F.count("available").alias("known_nights"),
        (F.max("price") - F.min("price")).alias("price_volatility"))
    review_counts = (reviews.where(F.col("review_date").isNotNull())
                     .groupBy(F.col("review_date").alias("date")).agg(F.count(F.lit(1)).alias("n_reviews")))
    first_seen = (calendar.groupBy("listing_id").agg(F.min("date").alias("date"))
                  .groupBy("date").agg(F.count(F.lit(1)).alias("new_listings")))
    joined = daily.join(review_counts, "date", "left").join(first_seen, "date", "left")
    occupancy = F.round(F.try_divide(F.lit(100.0) * F.col("total_bookings"), F.col("known_nights")), 2)
    per_listing = F.round(F.coalesce(F.col("n_reviews"), F.lit(0)) / F.col("total_active_listings"), 2)
    feats = calendar_features("date")
    return joined.select(
        "date", feats["year"].alias("year"), feats["month"].alias("month"),
        feats["quarter"].alias("quarter"), feats["day_of_week"].alias("day_of_week"),
        feats["is_weekend"].alias("is_weekend"), feats["season"].alias("season"),
        "total_active_listings", "avg_price", "total_bookings",
        occupancy.cast("decimal(5,2)").alias("occupancy_rate"),
        per_listing.cast("decimal(10,2)").alias("avg_reviews_per_day"),
        F.coalesce(F.col("new_listings"), F.lit(0)).cast("long").alias("new_listings"),
        F.col("price_volatility").cast("decimal(11,2)").alias("price_volatility"),
        as_timestamp(now).alias("last_updated"))


# ---------------------------------------------------------------- reports

def bronze_profile(bronze: DataFrame) -> DataFrame:
    """Rows, distinct listings and hosts, and NULL-or-empty prices of bronze listings."""
    return bronze.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct("id").alias("unique_listings"),
        F.count_distinct("host_id").alias("unique_hosts"),
        F.count_if(F.col("price").isNull() | (F.col("price") == "")).alias("missing_prices"))


def gold_reconciliation(gold: DataFrame) -> DataFrame:
    """Gold rows, listings covered and the unweighted mean of the mean prices."""
    return gold.agg(
        F.count(F.lit(1)).alias("gold_rows"),
        F.sum("total_listings").alias("listings_covered"),
        F.avg("avg_price").alias("mean_of_avg_price"))


def top_neighbourhoods(gold: DataFrame, min_listings: int = 10) -> DataFrame:
    """Gold segments with at least ``min_listings`` listings, ranked in their borough.

    The windows run over gold rows (one per segment), not over listings.
    """
    kept = gold.where(F.col("total_listings") >= min_listings)
    by_price = Window.partitionBy("neighbourhood_group").orderBy(F.col("avg_price").desc_nulls_last())
    by_reviews = Window.partitionBy("neighbourhood_group").orderBy(F.col("total_reviews").desc_nulls_last())
    return kept.select(
        *GOLD_LISTING_KEYS, "total_listings", "avg_price", "total_reviews", "avg_reviews_per_month",
        "active_listings", F.rank().over(by_price).alias("price_rank"),
        F.rank().over(by_reviews).alias("popularity_rank"))


def host_performance(hosts: DataFrame) -> DataFrame:
    """Hosts with listings and a performance category, by estimated revenue."""
    r, a = F.col("total_reviews"), F.col("avg_rating")

    def test(cond):
        return F.coalesce(cond, F.lit(False))

    category = (F.when(test((r > 100) & (a >= 4.5)), "Top Performer")
                .when(test((r > 50) & (a >= 4.0)), "Good Performer")
                .when(test(r > 10), "Emerging").otherwise("New"))
    return (hosts.where(F.col("total_listings") >= 1)
            .select(*HOST_KEYS, "host_tier", "total_listings", "total_reviews", "avg_listing_price",
                    "total_revenue_estimate", category.alias("performance_category"))
            .orderBy(F.col("total_revenue_estimate").desc_nulls_last()))


def seasonal_trends(daily_market: DataFrame) -> DataFrame:
    """Per (season, calendar year): mean daily price and occupancy, bookings, days."""
    agg = daily_market.groupBy("season", "year").agg(
        F.avg("avg_price").alias("seasonal_avg_price"),
        F.avg("occupancy_rate").alias("seasonal_occupancy"),
        F.sum("total_bookings").alias("seasonal_bookings"),
        F.count_distinct("date").alias("days_in_season"))
    return agg.orderBy("year", sort_by_category("season", SEASON_ORDER))


def borough_summary(silver: DataFrame) -> DataFrame:
    """Per borough: listings, mean price, mean reviews per month, active listings."""
    return silver.groupBy("neighbourhood_group").agg(
        F.count(F.lit(1)).alias("total_listings"),
        F.avg("price").alias("avg_price"),
        F.avg("reviews_per_month").alias("avg_reviews_per_month"),
        F.count_if(F.col("is_active")).alias("active_listings"))


def priciest_segments(gold: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` gold segments with the highest mean price, numbered 1..k."""
    order = [F.col("avg_price").desc()] + [F.col(c).asc_nulls_first() for c in GOLD_LISTING_KEYS]
    kept = gold.where((F.col("total_listings") > 0) & F.col("avg_price").isNotNull())
    top = kept.orderBy(*order).limit(k)
    # The window sees only the k rows kept by the top-k.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("position"), *GOLD_LISTING_KEYS,
                      "total_listings", "avg_price", "total_reviews")


def host_tier_summary(hosts: DataFrame) -> DataFrame:
    """Hosts and mean estimated revenue per host tier."""
    return hosts.groupBy("host_tier").agg(F.count(F.lit(1)).alias("host_count"),
                                          F.avg("total_revenue_estimate").alias("avg_revenue"))


def recent_review_trend(daily: DataFrame, as_of: dt.date = REPORT_DATE, days: int = 30) -> DataFrame:
    """Daily reviews and sentiment from ``days`` before ``as_of`` onward (no upper bound)."""
    return (daily.where(F.col("review_date") >= F.date_sub(as_date(as_of), days))
            .select("review_date", "total_reviews", "avg_sentiment"))


def join_key_audit(left: DataFrame, left_key: str, right: DataFrame, right_key: str) -> DataFrame:
    """NULL, duplicate and unmatched keys on each side of a join, as two rows.

    Keys are counted per side first (partial aggregation handles hot keys),
    then the two count tables are full-outer-joined on the key; the join keeps
    the aggregation's hash partitioning, so no further shuffle is needed.  The
    NULL-key rows of each side stay unmatched and are counted as NULL keys.
    One aggregate then yields every figure for both sides.
    """
    lc = left.groupBy(F.col(left_key).alias("k")).agg(F.count(F.lit(1)).alias("nl"))
    rc = right.groupBy(F.col(right_key).alias("rk")).agg(F.count(F.lit(1)).alias("nr"))
    j = lc.join(rc, lc["k"] == rc["rk"], "full")
    key_null = F.coalesce(F.col("k"), F.col("rk")).isNull()

    def side(n: str, other: str):
        present = F.col(n).isNotNull() & ~key_null
        unmatched = present & F.col(other).isNull()
        return [
            F.coalesce(F.sum(n), F.lit(0)).cast("long"),
            F.coalesce(F.sum(F.when(key_null, F.col(n))), F.lit(0)).cast("long"),
            F.count_if(present),
            F.count_if(present & (F.col(n) > 1)),
            F.coalesce(F.sum(F.when(unmatched, F.col(n))), F.lit(0)).cast("long"),
            F.count_if(unmatched),
        ]

    names = ["rows", "null_keys", "distinct_keys", "duplicate_keys", "unmatched_rows", "unmatched_keys"]
    lcols = [c.alias(f"l_{m}") for c, m in zip(side("nl", "nr"), names)]
    rcols = [c.alias(f"r_{m}") for c, m in zip(side("nr", "nl"), names)]
    wide = j.agg(*lcols, *rcols)
    rows = F.array(
        F.struct(F.lit("left").alias("side"), *[F.col(f"l_{m}").alias(m) for m in names]),
        F.struct(F.lit("right").alias("side"), *[F.col(f"r_{m}").alias(m) for m in names]))
    return wide.select(F.inline(rows))


# ------------------------------------------------------------ stored tables

# Partitioning of each stored table (empty: unpartitioned).
TABLE_PARTITIONS = {
    "silver_listings": ["neighbourhood_group"],
    "silver_reviews": ["review_date"],
    "gold_listings": ["neighbourhood_group"],
    "gold_daily_reviews": ["year", "month"],
    "gold_daily_market": ["year", "month"],
}


def store(df: DataFrame, path: str, table: str, reread: bool = True) -> DataFrame:
    """Replace the table ``table`` at ``path``.

    With ``reread`` the stored rows are returned (read back with the written
    schema); otherwise the plan itself, which suits silver steps: they are
    narrow projections of bronze, cheaper to recompute than to list and read
    back a table with a folder per day.
    """
    return replace_table(df, path, TABLE_PARTITIONS.get(table, ()), reread=reread)


def store_counted(df: DataFrame, path: str, table: str) -> int:
    """Replace the table ``table`` at ``path``; return and log the rows written."""
    rows = write_counted(df, path, TABLE_PARTITIONS.get(table, ()))
    log.info("wrote %d rows to %s at %s", rows, table, path)
    return rows


def _stored(spark: SparkSession, df: DataFrame, table: str, root: str) -> DataFrame:
    path = table_path(spark, table, root)
    store_counted(df, path, table)
    follow_table(spark, table, path, root)
    return df if table.startswith("silver") else read_back(spark, path, df, partition_by=TABLE_PARTITIONS.get(table, ()))


def exact_mean(col: str) -> Column:
    """Mean of a decimal column as exact sum over count (scale kept, no early rounding)."""
    return F.sum(col) / F.count(col).cast("decimal(20,0)")


# ----------------------------------------------------------- entry points
#
# Silver jobs write their table.  Gold jobs compute the silver step in the same
# plan (it is a narrow projection of bronze) and write only their own table.

def _silver_listings(spark: SparkSession, root: str) -> DataFrame:
    return silver_listings(_bronze(spark, root, "listings"))


def _silver_listings_basic(spark: SparkSession, root: str) -> DataFrame:
    return silver_listings_basic(_bronze(spark, root, "listings"))


def _silver_reviews(spark: SparkSession, root: str) -> DataFrame:
    return silver_reviews(_bronze(spark, root, "reviews"))


def _silver_calendar(spark: SparkSession, root: str) -> DataFrame:
    return silver_calendar(_bronze(spark, root, "listing_calendar"))


def silver_listings_job(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, _silver_listings(spark, root), "silver_listings", root)


def silver_listings_basic_job(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, _silver_listings_basic(spark, root), "silver_listings_basic", root)


def silver_reviews_job(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, _silver_reviews(spark, root), "silver_reviews", root)


def silver_reviews_basic_job(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, silver_reviews_basic(_bronze(spark, root, "reviews")), "silver_reviews_basic", root)


def silver_calendar_job(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, _silver_calendar(spark, root), "silver_calendar", root)


def gold_listings_job(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, gold_listings(_silver_listings(spark, root)), "gold_listings", root)


def gold_listings_basic_job(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, gold_listings_basic(_silver_listings_basic(spark, root)), "gold_listings_basic", root)


def gold_hosts_job(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, gold_hosts(_silver_listings(spark, root)), "gold_hosts", root)


def gold_host_tenure_job(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, gold_host_tenure(_silver_listings_basic(spark, root)), "gold_host_tenure", root)


def gold_daily_reviews_job(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, gold_daily_reviews(_silver_reviews(spark, root)), "gold_daily_reviews", root)


def gold_market_insights_job(spark: SparkSession, root: str) -> DataFrame:
    insights = gold_market_insights(_silver_listings(spark, root), _silver_reviews(spark, root))
    return _stored(spark, insights, "gold_market_insights", root)


def gold_daily_market_job(spark: SparkSession, root: str) -> DataFrame:
    daily = gold_daily_market(_silver_calendar(spark, root), _silver_reviews(spark, root))
    return _stored(spark, daily, "gold_daily_market", root)


def kept_table(spark: SparkSession, root: str, job: Callable[[SparkSession, str], DataFrame]) -> DataFrame:
    """The newest version of the job's table built from ``root`` in the warehouse; the job runs if there is none."""
    folders = newest_folders(spark, job.__name__.removesuffix("_job"), root)
    return read_stored(spark, folders) if folders else job(spark, root)


def bronze_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return bronze_profile(_bronze(spark, root, "listings"))


def gold_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    return gold_reconciliation(kept_table(spark, root, gold_listings_job))


def top_neighbourhoods_job(spark: SparkSession, root: str) -> DataFrame:
    return top_neighbourhoods(kept_table(spark, root, gold_listings_job))


def host_performance_job(spark: SparkSession, root: str) -> DataFrame:
    return host_performance(kept_table(spark, root, gold_hosts_job))


def seasonal_trends_job(spark: SparkSession, root: str) -> DataFrame:
    return seasonal_trends(kept_table(spark, root, gold_daily_market_job))


def borough_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return borough_summary(_silver_listings(spark, root))


def priciest_segments_job(spark: SparkSession, root: str) -> DataFrame:
    return priciest_segments(kept_table(spark, root, gold_listings_job))


def host_tier_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return host_tier_summary(kept_table(spark, root, gold_hosts_job))


def recent_review_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return recent_review_trend(kept_table(spark, root, gold_daily_reviews_job))


def join_key_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return join_key_audit(_bronze(spark, root, "reviews"), "listing_id", _bronze(spark, root, "listings"), "id")


# --------------------------------------------------------- version history

HISTORY_ATTRS = ["host_id", "name", "room_type", "price", "availability_365", "number_of_reviews"]


def listing_snapshots(bronze: DataFrame) -> DataFrame:
    """Typed tracked attributes of every bronze snapshot with a digits-only id."""
    kept = bronze.where(is_digits("id"))
    return kept.select(
        F.col("id").try_cast("bigint").alias("id"),
        F.col("host_id").try_cast("bigint").alias("host_id"),
        "name", "room_type", clean_money("price").alias("price"),
        F.col("availability_365").try_cast("int").alias("availability_365"),
        F.col("number_of_reviews").try_cast("int").alias("number_of_reviews"),
        "ingestion_timestamp").where(F.col("id").isNotNull())


def listing_history(bronze: DataFrame, history: DataFrame | None = None,
                    earlier: DataFrame | None = None) -> DataFrame:
    """Type 2 history of each listing: one row per version with validity bounds.

    With an existing ``history``, the new snapshots ``bronze`` are merged into
    it: only the listings that have new snapshots are rebuilt.  Pass the
    snapshots seen before as ``earlier`` if new ones may be older than those.
    """
    from quarry.operators.history import build_history, merge_history

    snaps = listing_snapshots(bronze)
    if history is None:
        return build_history(snaps, "id", HISTORY_ATTRS, "ingestion_timestamp")
    seen = None if earlier is None else listing_snapshots(earlier)
    return merge_history(history, snaps, "id", HISTORY_ATTRS, "ingestion_timestamp", seen)


def listing_history_scd2_job(spark: SparkSession, root: str) -> DataFrame:
    """Type 2 version history of every listing across the bronze snapshots, stored as a table."""
    history = listing_history(_bronze(spark, root, "listings"))
    return replace_table(history, table_path(spark, "listing_history", root))


# ------------------------------------------------------ data-quality audits

def host_name_variants(bronze: DataFrame) -> DataFrame:
    """Host ids exported under more than one name spelling.

    Per non-NULL host id: the number of listing rows, of distinct raw names,
    and of distinct names once case and runs of whitespace are normalised
    (lower-cased, trimmed, inner whitespace collapsed).  Only hosts with more
    than one raw spelling are kept: these split one host into several rows of
    the gold hosts table, which groups by (host_id, host_name) as spelled.
    """
    normalised = F.lower(F.trim(F.regexp_replace(F.col("host_name"), r"\s+", " ")))
    return (bronze.where(F.col("host_id").isNotNull())
            .groupBy("host_id").agg(
                F.count(F.lit(1)).alias("listing_rows"),
                F.count_distinct("host_name").alias("raw_names"),
                F.count_distinct(normalised).alias("normalised_names"))
            .where(F.col("raw_names") > 1))


def host_name_variants_job(spark: SparkSession, root: str) -> DataFrame:
    return host_name_variants(_bronze(spark, root, "listings"))


def review_ingestion_lag(bronze: DataFrame, late_days: int = 30) -> DataFrame:
    """Per review month: reviews with a parseable date, how many were landed more
    than ``late_days`` days after the review date, and the largest lag in days.

    Late landings matter for the daily gold table: a day's figures keep
    changing while such reviews arrive.
    """
    review_date = parse_date("date")
    lag = F.datediff(F.to_date("ingestion_timestamp"), review_date)
    return (bronze.where(review_date.isNotNull())
            .groupBy(F.trunc(review_date, "month").alias("review_month")).agg(
                F.count(F.lit(1)).alias("reviews"),
                F.count_if(lag > late_days).alias("late_reviews"),
                F.max(lag).alias("max_lag_days")))


def review_ingestion_lag_job(spark: SparkSession, root: str) -> DataFrame:
    return review_ingestion_lag(_bronze(spark, root, "reviews"))


def calendar_rescrape_conflicts(bronze: DataFrame) -> DataFrame:
    """(listing, night) pairs scraped more than once with different raw prices.

    Per pair with a digits-only listing id and a yyyy-MM-dd date: the number of
    scrapes, of distinct raw prices, and the raw price of the latest scrape -
    the one the silver calendar keeps.
    """
    valid = bronze.where(is_digits("listing_id") & F.col("date").rlike(r"^\d{4}-\d{2}-\d{2}$"))
    grouped = valid.groupBy(F.col("listing_id").try_cast("bigint").alias("listing_id"),
                            parse_date("date").alias("date")).agg(
        F.count(F.lit(1)).alias("scrapes"),
        F.count_distinct("price").alias("distinct_prices"),
        F.max_by("price", "ingestion_timestamp").alias("latest_price"))
    return grouped.where(F.col("distinct_prices") > 1)


def calendar_rescrape_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    return calendar_rescrape_conflicts(_bronze(spark, root, "listing_calendar"))
