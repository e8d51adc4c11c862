"""DuckDB SQL stating what the medallion jobs return, over the bronze tables.

Each constant is a complete query over the raw tables (``listings``,
``reviews``, ``listing_calendar``) with the silver and gold steps written as
common table expressions.  Tests compare the Spark jobs with these queries.
The report instant is 2024-05-15 00:00:00.
"""

from __future__ import annotations

_NOW = "TIMESTAMP '2024-05-15 00:00:00'"


def _int(x: str, t: str = "INTEGER") -> str:
    return (f"CASE WHEN regexp_full_match({x}, '\\s*[+-]?[0-9]+\\s*') "
            f"THEN TRY_CAST(trim({x}, ' \t\n\r') AS {t}) END")


def _dec(x: str, p: int, s: int) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)\\s*') "
            f"THEN TRY_CAST(trim({x}, ' \t\n\r') AS DECIMAL({p},{s})) END")


def _money(x: str) -> str:
    return _dec(f"trim(regexp_replace({x}, '[$,]', '', 'g'), ' ')", 10, 2)


def _date(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') " \
           f"THEN TRY_CAST(TRY_STRPTIME({x}, '%Y-%m-%d') AS DATE) END"


def _season(d: str) -> str:
    return (f"CASE WHEN month({d}) IN (12, 1, 2) THEN 'Winter' WHEN month({d}) IN (3, 4, 5) THEN 'Spring' "
            f"WHEN month({d}) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END")


def _mean2(x: str, p: int) -> str:
    """Mean of a 2-place decimal rounded half up to 2 places, in exact integer cents."""
    cents = f"CAST(sum({x}) * 100 AS HUGEINT)"
    n = f"count({x})"
    return (f"CAST(CAST(sign({cents}) * ((2 * abs({cents}) + {n}) // (2 * {n})) AS DOUBLE) / 100 "
            f"AS DECIMAL({p},2))")


_PRICE_BAND = ("CASE WHEN price < 50 THEN 'Budget' WHEN price < 150 THEN 'Mid-range' "
               "WHEN price < 300 THEN 'Premium' ELSE 'Luxury' END")

_TYPED_LISTINGS = f"""
  SELECT {_int('id', 'BIGINT')} AS id, name, {_int('host_id', 'BIGINT')} AS host_id, host_name,
         neighbourhood_group, neighbourhood, latitude, longitude, room_type, {_money('price')} AS price,
         {_int('minimum_nights')} AS minimum_nights, {_int('number_of_reviews')} AS number_of_reviews,
         {_date('last_review')} AS last_review, {_dec('reviews_per_month', 5, 2)} AS reviews_per_month,
         {_int('calculated_host_listings_count')} AS calculated_host_listings_count,
         {_int('availability_365')} AS availability_365
  FROM listings"""

SILVER_LISTINGS_CTE = f"""
typed_listings AS ({_TYPED_LISTINGS}
  WHERE id IS NOT NULL AND regexp_full_match(price, '\\s*[$,0-9.]+\\s*')),
silver_listings AS (
  SELECT *, availability_365 > 0 AS is_active, {_PRICE_BAND} AS price_category,
         CASE WHEN number_of_reviews = 0 THEN 'New' WHEN number_of_reviews < 10 THEN 'Beginner'
              WHEN number_of_reviews < 50 THEN 'Experienced' ELSE 'Expert' END AS experience_level,
         TRY_CAST(round(0.3 * CAST(number_of_reviews AS DECIMAL(20,2)) + 0.4 * CAST(reviews_per_month AS DECIMAL(20,2))
                        + 0.3 * CAST(availability_365 AS DECIMAL(20,2)), 2) AS DECIMAL(5,2)) AS listing_quality_score,
         CASE WHEN latitude > 40.7 AND latitude < 40.8 AND longitude > -74.0 AND longitude < -73.9 THEN 'Manhattan'
              WHEN latitude > 40.6 AND latitude < 40.7 AND longitude > -74.0 AND longitude < -73.8 THEN 'Brooklyn'
              ELSE 'Other' END AS location_cluster,
         {_NOW} AS created_at, {_NOW} AS updated_at, 'v1.0' AS processing_version
  FROM typed_listings)
"""

SILVER_LISTINGS_BASIC_CTE = f"""
typed_listings_basic AS ({_TYPED_LISTINGS}
  WHERE id IS NOT NULL AND price IS NOT NULL),
silver_listings_basic AS (
  SELECT *, availability_365 > 0 AS is_active, {_PRICE_BAND} AS price_category,
         {_NOW} AS created_at, {_NOW} AS updated_at
  FROM typed_listings_basic)
"""

_POSITIVE = "('great', 'excellent', 'amazing', 'wonderful', 'perfect', 'awesome', 'fantastic', 'love', " \
            "'beautiful', 'clean', 'comfortable')"
_NEGATIVE = "('bad', 'terrible', 'awful', 'disappointing', 'dirty', 'uncomfortable', 'poor', 'horrible', 'worst')"

SILVER_REVIEWS_CTE = f"""
review_tokens AS (
  SELECT *, regexp_split_to_array(lower(comments), '[^\\p{{L}}\\p{{Nd}}_]+') AS tokens
  FROM reviews WHERE listing_id IS NOT NULL AND id IS NOT NULL AND comments IS NOT NULL),
review_scored AS (
  SELECT {_int('listing_id', 'BIGINT')} AS listing_id, {_int('reviewer_id', 'BIGINT')} AS reviewer_id,
         reviewer_name, comments, {_int('id', 'BIGINT')} AS review_id, {_date('date')} AS review_date,
         CAST(length(comments) AS INTEGER) AS review_length,
         CAST(1 + len(list_filter(tokens, lambda t: t IN {_POSITIVE})) AS INTEGER) AS positive_words,
         CAST(1 + len(list_filter(tokens, lambda t: t IN {_NEGATIVE})) AS INTEGER) AS negative_words
  FROM review_tokens),
review_scored2 AS (
  SELECT *, CASE WHEN positive_words > negative_words THEN 0.8 WHEN positive_words = negative_words THEN 0.5
                 ELSE 0.2 END::DOUBLE AS sentiment_score
  FROM review_scored),
silver_reviews AS (
  SELECT *, CASE WHEN sentiment_score >= 0.7 THEN 'Positive' WHEN sentiment_score >= 0.4 THEN 'Neutral'
                 ELSE 'Negative' END AS sentiment_category,
         CASE WHEN review_length > 100 THEN 'Detailed' WHEN review_length > 20 THEN 'Standard' ELSE 'Brief' END
             AS review_quality,
         CAST(year(review_date) AS INTEGER) AS review_year, CAST(month(review_date) AS INTEGER) AS review_month,
         CAST(quarter(review_date) AS INTEGER) AS review_quarter,
         CAST(dayofweek(review_date) + 1 AS INTEGER) AS day_of_week,
         dayofweek(review_date) IN (0, 6) AS is_weekend_review,
         CASE WHEN review_date IS NOT NULL THEN 0 END AS days_since_listing,
         {_NOW} AS created_at, {_NOW} AS updated_at, 'v1.0' AS processing_version
  FROM review_scored2)
"""

SILVER_REVIEWS_BASIC_CTE = f"""
silver_reviews_basic AS (
  SELECT {_int('listing_id', 'BIGINT')} AS listing_id, {_int('reviewer_id', 'BIGINT')} AS reviewer_id,
         reviewer_name, comments, {_int('id', 'BIGINT')} AS review_id, {_date('date')} AS review_date,
         CAST(length(comments) AS INTEGER) AS review_length,
         CASE WHEN contains(comments, 'great') OR contains(comments, 'excellent') OR contains(comments, 'amazing')
                   OR contains(comments, 'wonderful') OR contains(comments, 'perfect') THEN 0.8
              WHEN contains(comments, 'good') OR contains(comments, 'nice') OR contains(comments, 'clean')
                   OR contains(comments, 'comfortable') THEN 0.6
              WHEN contains(comments, 'okay') OR contains(comments, 'fine') OR contains(comments, 'average') THEN 0.4
              WHEN contains(comments, 'bad') OR contains(comments, 'terrible') OR contains(comments, 'awful')
                   OR contains(comments, 'disappointing') THEN 0.2
              ELSE 0.5 END::DOUBLE AS sentiment_score,
         {_NOW} AS created_at, {_NOW} AS updated_at
  FROM reviews WHERE listing_id IS NOT NULL AND id IS NOT NULL)
"""

SILVER_CALENDAR_CTE = f"""
calendar_typed AS (
  SELECT TRY_CAST(listing_id AS BIGINT) AS listing_id, {_date('date')} AS date,
         CASE WHEN lower(trim(available, ' \t\n\r')) IN ('t', 'true') THEN true
              WHEN lower(trim(available, ' \t\n\r')) IN ('f', 'false') THEN false END AS available,
         {_money('price')} AS price, {_money('adjusted_price')} AS adjusted_price,
         {_int('minimum_nights')} AS minimum_nights, {_int('maximum_nights')} AS maximum_nights,
         ingestion_timestamp
  FROM listing_calendar
  WHERE regexp_full_match(listing_id, '[0-9]+') AND regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')),
calendar_latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY listing_id, date ORDER BY ingestion_timestamp DESC) AS rn
                 FROM calendar_typed WHERE date IS NOT NULL AND listing_id IS NOT NULL) WHERE rn = 1),
silver_calendar AS (
  SELECT listing_id, date, available, price, adjusted_price, minimum_nights, maximum_nights,
         dayofweek(date) IN (0, 6) AS is_weekend, {_season('date')} AS season, {_NOW} AS created_at
  FROM calendar_latest)
"""

_LISTING_METRICS = """count(*) AS total_listings, CAST(avg(price) AS DECIMAL(14,6)) AS avg_price,
       quantile_disc(price, 0.5) AS median_price, min(price) AS min_price, max(price) AS max_price,
       avg(minimum_nights) AS avg_minimum_nights, avg(availability_365) AS avg_availability,
       sum(number_of_reviews) AS total_reviews, CAST(avg(reviews_per_month) AS DECIMAL(9,6)) AS avg_reviews_per_month,
       count(*) FILTER (WHERE is_active) AS active_listings"""

GOLD_LISTINGS_CTE = f"""
gold_listings AS (
  SELECT neighbourhood_group, neighbourhood, room_type, price_category, {_LISTING_METRICS},
         CAST(avg(listing_quality_score) AS DECIMAL(9,6)) AS avg_quality_score,
         max(price) - min(price) AS price_volatility, {_NOW} AS last_updated
  FROM silver_listings GROUP BY neighbourhood_group, neighbourhood, room_type, price_category)
"""

_HOST_CORE = """count(*) AS total_listings, sum(number_of_reviews) AS total_reviews,
         CAST(avg(price) AS DECIMAL(14,6)) AS avg_listing_price,
         CAST(avg(reviews_per_month) AS DECIMAL(9,6)) AS avg_rating,
         TRY_CAST(round(sum(price * availability_365 * 0.7), 2) AS DECIMAL(15,2)) AS total_revenue_estimate"""

_TIER = ("CASE WHEN total_listings >= 10 THEN 'Professional' WHEN total_listings >= 3 THEN 'Experienced' "
         "ELSE 'Casual' END")
_SUPERHOST = ("CASE WHEN total_reviews IS NULL OR avg_rating IS NULL THEN NULL "
              "ELSE total_reviews > 50 AND avg_rating >= 4.8 END")

GOLD_HOSTS_CTE = f"""
host_agg AS (
  SELECT host_id, host_name, {_HOST_CORE},
         CAST(avg(listing_quality_score) AS DECIMAL(9,6)) AS avg_quality_score,
         count(DISTINCT neighbourhood) AS neighbourhood_diversity, count(DISTINCT room_type) AS room_type_diversity
  FROM silver_listings GROUP BY host_id, host_name),
gold_hosts AS (
  SELECT host_id, host_name, total_listings, total_reviews, avg_listing_price, avg_rating, total_revenue_estimate,
         avg_quality_score, neighbourhood_diversity, room_type_diversity, {_TIER} AS host_tier,
         {_SUPERHOST} AS superhost_candidate,
         TRY_CAST(round(0.3 * CAST(total_reviews AS DECIMAL(24,10)) + 0.4 * CAST(avg_rating AS DECIMAL(24,10))
                        + 0.3 * CAST(avg_quality_score AS DECIMAL(24,10)), 2) AS DECIMAL(5,2)) AS performance_score,
         {_NOW} AS last_updated
  FROM host_agg)
"""

GOLD_DAILY_REVIEWS_CTE = f"""
gold_daily_reviews AS (
  SELECT review_date, count(DISTINCT listing_id) AS active_listings, avg(sentiment_score) AS avg_sentiment,
         count(*) AS total_reviews, avg(review_length) AS avg_review_length,
         CAST(year(review_date) AS INTEGER) AS year, CAST(month(review_date) AS INTEGER) AS month,
         CAST(quarter(review_date) AS INTEGER) AS quarter, CAST(dayofweek(review_date) + 1 AS INTEGER) AS day_of_week,
         dayofweek(review_date) IN (0, 6) AS is_weekend, {_season('review_date')} AS season, {_NOW} AS last_updated
  FROM silver_reviews GROUP BY review_date)
"""

GOLD_DAILY_MARKET_CTE = f"""
cal_daily AS (
  SELECT date, count(*) AS total_active_listings, {_mean2('price', 10)} AS avg_price,
         count(*) FILTER (WHERE available = false) AS total_bookings, count(available) AS known_nights,
         max(price) - min(price) AS price_volatility
  FROM silver_calendar GROUP BY date),
rev_daily AS (SELECT review_date AS date, count(*) AS n_reviews FROM silver_reviews
              WHERE review_date IS NOT NULL GROUP BY review_date),
first_seen AS (SELECT date, count(*) AS new_listings FROM
               (SELECT listing_id, min(date) AS date FROM silver_calendar GROUP BY listing_id) GROUP BY date),
gold_daily_market AS (
  SELECT c.date, CAST(year(c.date) AS INTEGER) AS year, CAST(month(c.date) AS INTEGER) AS month,
         CAST(quarter(c.date) AS INTEGER) AS quarter, CAST(dayofweek(c.date) + 1 AS INTEGER) AS day_of_week,
         dayofweek(c.date) IN (0, 6) AS is_weekend, {_season('c.date')} AS season,
         c.total_active_listings, c.avg_price, c.total_bookings,
         CAST(round(100.0 * c.total_bookings / nullif(c.known_nights, 0), 2) AS DECIMAL(5,2)) AS occupancy_rate,
         CAST(round(coalesce(r.n_reviews, 0) / c.total_active_listings, 2) AS DECIMAL(10,2)) AS avg_reviews_per_day,
         coalesce(f.new_listings, 0) AS new_listings, CAST(c.price_volatility AS DECIMAL(11,2)) AS price_volatility,
         {_NOW} AS last_updated
  FROM cal_daily c LEFT JOIN rev_daily r ON c.date = r.date LEFT JOIN first_seen f ON c.date = f.date)
"""

SILVER_LISTINGS_SQL = "WITH " + SILVER_LISTINGS_CTE + "SELECT * FROM silver_listings"
SILVER_LISTINGS_BASIC_SQL = "WITH " + SILVER_LISTINGS_BASIC_CTE + "SELECT * FROM silver_listings_basic"
SILVER_REVIEWS_SQL = ("WITH " + SILVER_REVIEWS_CTE + """
SELECT listing_id, reviewer_id, reviewer_name, comments, review_id, review_date, review_length, positive_words,
       negative_words, sentiment_score, sentiment_category, review_quality, review_year, review_month,
       review_quarter, day_of_week, is_weekend_review, days_since_listing, created_at, updated_at, processing_version
FROM silver_reviews""")
SILVER_REVIEWS_BASIC_SQL = "WITH " + SILVER_REVIEWS_BASIC_CTE + "SELECT * FROM silver_reviews_basic"
SILVER_CALENDAR_SQL = "WITH " + SILVER_CALENDAR_CTE + "SELECT * FROM silver_calendar"

GOLD_LISTINGS_SQL = "WITH " + SILVER_LISTINGS_CTE + "," + GOLD_LISTINGS_CTE + "SELECT * FROM gold_listings"

GOLD_LISTINGS_BASIC_SQL = "WITH " + SILVER_LISTINGS_BASIC_CTE + f"""
SELECT neighbourhood_group, neighbourhood, room_type, {_LISTING_METRICS},
       MAP {{'Budget': count(*) FILTER (WHERE price_category = 'Budget'),
            'Mid-range': count(*) FILTER (WHERE price_category = 'Mid-range'),
            'Premium': count(*) FILTER (WHERE price_category = 'Premium'),
            'Luxury': count(*) FILTER (WHERE price_category = 'Luxury')}} AS price_distribution,
       {_NOW} AS last_updated
FROM silver_listings_basic GROUP BY neighbourhood_group, neighbourhood, room_type
"""

GOLD_HOSTS_SQL = "WITH " + SILVER_LISTINGS_CTE + "," + GOLD_HOSTS_CTE + "SELECT * FROM gold_hosts"

GOLD_HOST_TENURE_SQL = "WITH " + SILVER_LISTINGS_BASIC_CTE + f""",
t AS (SELECT host_id, host_name, {_HOST_CORE}, min(last_review) AS first_review
      FROM silver_listings_basic GROUP BY host_id, host_name)
SELECT host_id, host_name, total_listings, total_reviews, avg_listing_price, avg_rating, total_revenue_estimate,
       {_TIER} AS host_tier, {_SUPERHOST} AS superhost_candidate,
       CAST(floor((DATE '2024-05-15' - first_review) / 365) AS BIGINT) AS years_active, {_NOW} AS last_updated
FROM t
"""

GOLD_DAILY_REVIEWS_SQL = ("WITH " + SILVER_REVIEWS_CTE + "," + GOLD_DAILY_REVIEWS_CTE
                          + "SELECT * FROM gold_daily_reviews")

GOLD_MARKET_INSIGHTS_SQL = "WITH " + SILVER_LISTINGS_CTE + "," + SILVER_REVIEWS_CTE + f""",
k AS (
  SELECT 'average_price' AS metric_name, {_mean2('price', 15)} AS metric_value,
         'strategic' AS insight_level FROM silver_listings
  UNION ALL
  SELECT 'average_availability', CAST(round(avg(availability_365), 2) AS DECIMAL(15,2)), 'operational'
  FROM silver_listings
  UNION ALL
  SELECT 'average_sentiment', CAST(round(avg(sentiment_score), 2) AS DECIMAL(15,2)), 'customer' FROM silver_reviews)
SELECT metric_name, metric_value, 'market' AS metric_dimension, 'current' AS comparison_period,
       CAST(0 AS DECIMAL(5,2)) AS change_percentage, 'stable' AS trend_direction, insight_level,
       {_NOW} AS generated_at
FROM k
"""

GOLD_DAILY_MARKET_SQL = ("WITH " + SILVER_CALENDAR_CTE + "," + SILVER_REVIEWS_CTE + "," + GOLD_DAILY_MARKET_CTE
                         + "SELECT * FROM gold_daily_market")

BRONZE_PROFILE_SQL = """
SELECT count(*) AS total_records, count(DISTINCT id) AS unique_listings, count(DISTINCT host_id) AS unique_hosts,
       count(*) FILTER (WHERE price IS NULL OR price = '') AS missing_prices
FROM listings
"""

GOLD_RECONCILIATION_SQL = "WITH " + SILVER_LISTINGS_CTE + "," + GOLD_LISTINGS_CTE + """
SELECT count(*) AS gold_rows, sum(total_listings) AS listings_covered,
       CAST(avg(avg_price) AS DECIMAL(18,10)) AS mean_of_avg_price
FROM gold_listings
"""

TOP_NEIGHBOURHOODS_SQL = "WITH " + SILVER_LISTINGS_CTE + "," + GOLD_LISTINGS_CTE + """
SELECT neighbourhood_group, neighbourhood, room_type, price_category, total_listings, avg_price, total_reviews,
       avg_reviews_per_month, active_listings,
       CAST(rank() OVER (PARTITION BY neighbourhood_group ORDER BY avg_price DESC NULLS LAST) AS INTEGER) AS price_rank,
       CAST(rank() OVER (PARTITION BY neighbourhood_group ORDER BY total_reviews DESC NULLS LAST) AS INTEGER)
           AS popularity_rank
FROM gold_listings WHERE total_listings >= 10
"""

HOST_PERFORMANCE_SQL = "WITH " + SILVER_LISTINGS_CTE + "," + GOLD_HOSTS_CTE + """
SELECT host_id, host_name, host_tier, total_listings, total_reviews, avg_listing_price, total_revenue_estimate,
       CASE WHEN coalesce(total_reviews > 100 AND avg_rating >= 4.5, false) THEN 'Top Performer'
            WHEN coalesce(total_reviews > 50 AND avg_rating >= 4.0, false) THEN 'Good Performer'
            WHEN coalesce(total_reviews > 10, false) THEN 'Emerging' ELSE 'New' END AS performance_category
FROM gold_hosts WHERE total_listings >= 1
"""

SEASONAL_TRENDS_SQL = ("WITH " + SILVER_CALENDAR_CTE + "," + SILVER_REVIEWS_CTE + "," + GOLD_DAILY_MARKET_CTE + """
SELECT season, year, CAST(avg(avg_price) AS DECIMAL(14,6)) AS seasonal_avg_price,
       CAST(avg(occupancy_rate) AS DECIMAL(9,6)) AS seasonal_occupancy, sum(total_bookings) AS seasonal_bookings,
       count(DISTINCT date) AS days_in_season
FROM gold_daily_market GROUP BY season, year
""")

BOROUGH_SUMMARY_SQL = "WITH " + SILVER_LISTINGS_CTE + """
SELECT neighbourhood_group, count(*) AS total_listings, CAST(avg(price) AS DECIMAL(14,6)) AS avg_price,
       CAST(avg(reviews_per_month) AS DECIMAL(9,6)) AS avg_reviews_per_month,
       count(*) FILTER (WHERE is_active) AS active_listings
FROM silver_listings GROUP BY neighbourhood_group
"""

PRICIEST_SEGMENTS_SQL = "WITH " + SILVER_LISTINGS_CTE + "," + GOLD_LISTINGS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY avg_price DESC, neighbourhood_group NULLS FIRST, neighbourhood NULLS FIRST,
                                     room_type NULLS FIRST, price_category NULLS FIRST) AS INTEGER) AS position,
       neighbourhood_group, neighbourhood, room_type, price_category, total_listings, avg_price, total_reviews
FROM gold_listings WHERE total_listings > 0 AND avg_price IS NOT NULL
ORDER BY position LIMIT 10
"""

HOST_TIER_SUMMARY_SQL = "WITH " + SILVER_LISTINGS_CTE + "," + GOLD_HOSTS_CTE + """
SELECT host_tier, count(*) AS host_count, CAST(avg(total_revenue_estimate) AS DECIMAL(19,6)) AS avg_revenue
FROM gold_hosts GROUP BY host_tier
"""

RECENT_REVIEW_TREND_SQL = "WITH " + SILVER_REVIEWS_CTE + "," + GOLD_DAILY_REVIEWS_CTE + """
SELECT review_date, total_reviews, avg_sentiment FROM gold_daily_reviews
WHERE review_date >= DATE '2024-05-15' - INTERVAL 30 DAY
"""

JOIN_KEY_AUDIT_SQL = """
WITH l AS (SELECT listing_id AS k, count(*) AS n FROM reviews GROUP BY listing_id),
r AS (SELECT id AS k, count(*) AS n FROM listings GROUP BY id)
SELECT 'left' AS side, (SELECT count(*) FROM reviews) AS rows,
       (SELECT count(*) FROM reviews WHERE listing_id IS NULL) AS null_keys,
       (SELECT count(*) FROM l WHERE k IS NOT NULL) AS distinct_keys,
       (SELECT count(*) FROM l WHERE k IS NOT NULL AND n > 1) AS duplicate_keys,
       (SELECT coalesce(sum(n), 0) FROM l WHERE k IS NOT NULL AND k NOT IN (SELECT k FROM r WHERE k IS NOT NULL))
           AS unmatched_rows,
       (SELECT count(*) FROM l WHERE k IS NOT NULL AND k NOT IN (SELECT k FROM r WHERE k IS NOT NULL))
           AS unmatched_keys
UNION ALL
SELECT 'right', (SELECT count(*) FROM listings), (SELECT count(*) FROM listings WHERE id IS NULL),
       (SELECT count(*) FROM r WHERE k IS NOT NULL), (SELECT count(*) FROM r WHERE k IS NOT NULL AND n > 1),
       (SELECT coalesce(sum(n), 0) FROM r WHERE k IS NOT NULL AND k NOT IN (SELECT k FROM l WHERE k IS NOT NULL)),
       (SELECT count(*) FROM r WHERE k IS NOT NULL AND k NOT IN (SELECT k FROM l WHERE k IS NOT NULL))
"""

HOST_NAME_VARIANTS_SQL = """
SELECT host_id, count(*) AS listing_rows, count(DISTINCT host_name) AS raw_names,
       count(DISTINCT lower(trim(regexp_replace(host_name, '\\s+', ' ', 'g'), ' '))) AS normalised_names
FROM listings WHERE host_id IS NOT NULL GROUP BY host_id HAVING count(DISTINCT host_name) > 1
"""

REVIEW_INGESTION_LAG_SQL = f"""
WITH r AS (SELECT {_date('date')} AS d, ingestion_timestamp FROM reviews)
SELECT CAST(date_trunc('month', d) AS DATE) AS review_month, count(*) AS reviews,
       count(*) FILTER (WHERE CAST(ingestion_timestamp AS DATE) - d > 30) AS late_reviews,
       CAST(max(CAST(ingestion_timestamp AS DATE) - d) AS INTEGER) AS max_lag_days
FROM r WHERE d IS NOT NULL GROUP BY 1
"""

CALENDAR_RESCRAPE_CONFLICTS_SQL = f"""
SELECT TRY_CAST(listing_id AS BIGINT) AS listing_id, {_date('date')} AS date, count(*) AS scrapes,
       count(DISTINCT price) AS distinct_prices, arg_max(price, ingestion_timestamp) AS latest_price
FROM listing_calendar
WHERE regexp_full_match(listing_id, '[0-9]+') AND regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
GROUP BY 1, 2 HAVING count(DISTINCT price) > 1
"""

_HIST_ATTRS = ["host_id", "name", "room_type", "price", "availability_365", "number_of_reviews"]
_HIST_ORDER = ", ".join(["ingestion_timestamp"] + [f"{a} NULLS FIRST" for a in _HIST_ATTRS])
_HIST_CHANGED = " OR ".join(f"{a} IS DISTINCT FROM lag({a}) OVER w" for a in _HIST_ATTRS)

LISTING_HISTORY_SCD2_SQL = f"""
WITH s AS (
  SELECT TRY_CAST(id AS BIGINT) AS id, {_int('host_id', 'BIGINT')} AS host_id, name, room_type,
         {_money('price')} AS price, {_int('availability_365')} AS availability_365,
         {_int('number_of_reviews')} AS number_of_reviews, ingestion_timestamp
  FROM listings WHERE regexp_full_match(id, '[0-9]+')),
f AS (SELECT *, row_number() OVER w = 1 OR {_HIST_CHANGED} AS starts
      FROM s WHERE id IS NOT NULL WINDOW w AS (PARTITION BY id ORDER BY {_HIST_ORDER})),
v AS (SELECT id, {", ".join(_HIST_ATTRS)}, ingestion_timestamp AS valid_from FROM f WHERE starts)
SELECT *, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from, {", ".join(a + " NULLS FIRST" for a in _HIST_ATTRS)})
          AS valid_to,
       lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from, {", ".join(a + " NULLS FIRST" for a in _HIST_ATTRS)})
          IS NULL AS is_current
FROM v
"""
