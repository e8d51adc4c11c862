"""Film and series catalog: enrichment, cleaning and business questions.

Three derived views feed the reports:

- ``enrich_titles``  adds year added, lengths, primary genre and country, genre
  count, director flag, content tier and vintage;
- ``prepare_titles`` drops rows without a release year and adds primary genre
  and country, genre count, decade, content age and title length;
- the raw ``titles`` table for the remaining questions.

Every report is one scan followed by partial + final aggregation; windows are
only used on already aggregated tables (a few rows per genre, type or year)
or with a rank limit, where Spark applies the limit before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.labels import bucketize_at_least, map_categories
from quarry.functions.text import char_length, extract_duration, first_item, item_count, list_items
from quarry.operators.joins import bounded_broadcast, small_aggregate
from quarry.operators.relational import (
    dataset_summary,
    missing_counts,
    percent,
    range_violations,
    round1,
    share_of_total,
    union_tagged,
)
from quarry.session import REPORT_DATE, read_table
from quarry.sources.ingest import Landing, read_with_quarantine
from quarry.sources.tables import append_table, replace_table

# Content tier by rating, first match wins (exact, case-sensitive).
TIER_GROUPS = ((("TV-MA", "R"), "Premium"), (("TV-14", "PG-13"), "Standard"),
               (("TV-PG", "PG", "TV-G", "G"), "Family"))
TIER_DEFAULT = "Unrated"
# The same rating groups under the SQL report's labels.
CATEGORY_GROUPS = ((("TV-MA", "R"), "Adult Content"), (("TV-14", "PG-13"), "Teen Content"),
                   (("TV-PG", "PG", "TV-G", "G"), "Family Content"))
CATEGORY_DEFAULT = "Unrated"
# Release-year eras: (lower bound, label), first match wins.
VINTAGE_BOUNDS = ((2020, "New"), (2015, "Modern"), (2000, "Contemporary"))
VINTAGE_DEFAULT = "Classic"
ERA_BOUNDS = ((2020, "Recent Content"), (2015, "Modern Content"), (2000, "21st Century Classic"))
ERA_DEFAULT = "Classic"

MATURE_RATINGS = ("TV-MA", "TV-14", "R", "PG-13")
FOCUS_COUNTRIES = ("United States", "India", "United Kingdom", "Japan", "South Korea")

MOVIE = "Movie"
TV_SHOW = "TV Show"


def _titles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "titles")


def _count_type(value: str):
    return F.count_if(F.col("type") == value)


# ------------------------------------------------------------ derived views

def enrich_titles(titles: DataFrame) -> DataFrame:
    """Add derived title features; rename ``cast_field`` and drop ``date_added``."""
    year_added = F.year("date_added")
    return titles.select(
        "show_id", "type", "title", "director", F.col("cast_field").alias("cast_members"),
        "country", "release_year", "rating", "duration", "listed_in", "description",
        year_added.alias("year_added"),
        (year_added - F.col("release_year")).alias("content_age_when_added"),
        char_length("title").alias("title_length"),
        char_length("description").alias("description_length"),
        first_item("listed_in").alias("primary_genre"),
        item_count("listed_in").alias("genre_count"),
        first_item("country").alias("primary_country"),
        map_categories("rating", TIER_GROUPS, TIER_DEFAULT).alias("content_tier"),
        bucketize_at_least("release_year", [b for b, _ in VINTAGE_BOUNDS],
                           [lab for _, lab in VINTAGE_BOUNDS], VINTAGE_DEFAULT).alias("content_vintage"),
        (F.col("director").isNotNull() & (F.col("director") != "")).alias("has_director"),
    )


def enrich_titles_job(spark: SparkSession, root: str) -> DataFrame:
    return enrich_titles(_titles(spark, root))


ENRICHED_CTE = """
enriched AS (
  SELECT show_id, type, title, director, cast_field AS cast_members, country, release_year, rating,
         duration, listed_in, description,
         CAST(year(date_added) AS INTEGER) AS year_added,
         CAST(year(date_added) - release_year AS INTEGER) AS content_age_when_added,
         CAST(length(title) AS INTEGER) AS title_length,
         CAST(length(description) AS INTEGER) AS description_length,
         trim(split_part(listed_in, ',', 1), ' ') AS primary_genre,
         CAST(len(string_split(listed_in, ',')) AS INTEGER) AS genre_count,
         trim(split_part(country, ',', 1), ' ') AS primary_country,
         CASE WHEN rating IN ('TV-MA', 'R') THEN 'Premium'
              WHEN rating IN ('TV-14', 'PG-13') THEN 'Standard'
              WHEN rating IN ('TV-PG', 'PG', 'TV-G', 'G') THEN 'Family' ELSE 'Unrated' END AS content_tier,
         CASE WHEN release_year >= 2020 THEN 'New' WHEN release_year >= 2015 THEN 'Modern'
              WHEN release_year >= 2000 THEN 'Contemporary' ELSE 'Classic' END AS content_vintage,
         (director IS NOT NULL AND director <> '') AS has_director
  FROM titles)
"""

ENRICH_TITLES_SQL = "WITH " + ENRICHED_CTE + "SELECT * FROM enriched"


def prepare_titles(titles: DataFrame, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Rows with a release year, plus primary genre and country, genre count,
    decade, content age at ``as_of`` and title length."""
    year = F.col("release_year")
    return (titles.where(year.isNotNull())
            .withColumns({
                "primary_genre": first_item("listed_in"),
                "primary_country": first_item("country"),
                "genre_count": item_count("listed_in"),
                "decade": (year / 10).cast("int") * 10,
                "content_age": F.lit(as_of.year) - year,
                "title_length": char_length("title"),
            }))


def prepare_titles_job(spark: SparkSession, root: str) -> DataFrame:
    return prepare_titles(_titles(spark, root))


PREPARED_CTE = """
prepared AS (
  SELECT *, trim(split_part(listed_in, ',', 1), ' ') AS primary_genre,
         trim(split_part(country, ',', 1), ' ') AS primary_country,
         CAST(len(string_split(listed_in, ',')) AS INTEGER) AS genre_count,
         CAST(trunc(release_year / 10) * 10 AS INTEGER) AS decade,
         CAST(2024 - release_year AS INTEGER) AS content_age,
         CAST(length(title) AS INTEGER) AS title_length
  FROM titles WHERE release_year IS NOT NULL)
"""

PREPARE_TITLES_SQL = "WITH " + PREPARED_CTE + "SELECT * FROM prepared"


def classify_titles(titles: DataFrame) -> DataFrame:
    """Content era from the release year and content category from the rating."""
    return titles.select(
        "show_id", "title", "type", "release_year", "rating",
        bucketize_at_least("release_year", [b for b, _ in ERA_BOUNDS], [lab for _, lab in ERA_BOUNDS],
                           ERA_DEFAULT).alias("content_era"),
        map_categories("rating", CATEGORY_GROUPS, CATEGORY_DEFAULT).alias("content_category"))


def classify_titles_job(spark: SparkSession, root: str) -> DataFrame:
    return classify_titles(_titles(spark, root))


CLASSIFY_TITLES_SQL = """
SELECT show_id, title, type, release_year, rating,
       CASE WHEN release_year >= 2020 THEN 'Recent Content' WHEN release_year >= 2015 THEN 'Modern Content'
            WHEN release_year >= 2000 THEN '21st Century Classic' ELSE 'Classic' END AS content_era,
       CASE WHEN rating IN ('TV-MA', 'R') THEN 'Adult Content' WHEN rating IN ('TV-14', 'PG-13') THEN 'Teen Content'
            WHEN rating IN ('TV-PG', 'PG', 'TV-G', 'G') THEN 'Family Content' ELSE 'Unrated' END
           AS content_category
FROM titles
"""


def clean_titles(enriched: DataFrame) -> DataFrame:
    """Replace NULLs (not empty strings) with defaults and fix integer types."""
    filled = enriched.fillna({"director": "Unknown", "country": "Unknown",
                              "cast_members": "Not Specified", "rating": "Not Rated"})
    filled = filled.fillna(0, subset=["content_age_when_added", "title_length", "description_length"])
    return filled.withColumns({c: F.col(c).cast("int") for c in
                               ("year_added", "title_length", "description_length", "genre_count")})


def clean_titles_job(spark: SparkSession, root: str) -> DataFrame:
    return clean_titles(enrich_titles(_titles(spark, root)))


CLEAN_TITLES_SQL = "WITH " + ENRICHED_CTE + """
SELECT show_id, type, title, coalesce(director, 'Unknown') AS director,
       coalesce(cast_members, 'Not Specified') AS cast_members, coalesce(country, 'Unknown') AS country,
       release_year, coalesce(rating, 'Not Rated') AS rating, duration, listed_in, description, year_added,
       coalesce(content_age_when_added, 0) AS content_age_when_added,
       coalesce(title_length, 0) AS title_length, coalesce(description_length, 0) AS description_length,
       primary_genre, genre_count, primary_country, content_tier, content_vintage, has_director
FROM enriched
"""


# ------------------------------------------------------- business questions

def top_genres(prepared: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` primary genres with most titles, ties by genre name."""
    agg = (prepared.where(F.col("primary_genre").isNotNull())
           .groupBy("primary_genre").agg(
               F.count(F.lit(1)).alias("title_count"),
               F.count_distinct("type").alias("content_types"),
               F.count_distinct("primary_country").alias("countries"),
               round1(F.avg("release_year")).alias("avg_release_year"),
               round1(F.avg("content_age")).alias("avg_content_age")))
    return agg.orderBy(F.col("title_count").desc(), F.col("primary_genre").asc()).limit(k)


def top_genres_job(spark: SparkSession, root: str) -> DataFrame:
    return top_genres(prepare_titles(_titles(spark, root)))


TOP_GENRES_SQL = "WITH " + PREPARED_CTE + """
SELECT primary_genre, count(*) AS title_count, count(DISTINCT type) AS content_types,
       count(DISTINCT primary_country) AS countries, round(avg(release_year), 1) AS avg_release_year,
       round(avg(content_age), 1) AS avg_content_age
FROM prepared WHERE primary_genre IS NOT NULL
GROUP BY primary_genre ORDER BY title_count DESC, primary_genre ASC LIMIT 10
"""


def top_countries(prepared: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` primary countries (not NULL or empty) with most titles."""
    agg = (prepared.where(F.col("primary_country").isNotNull() & (F.col("primary_country") != ""))
           .groupBy("primary_country").agg(
               F.count(F.lit(1)).alias("total_titles"),
               F.count_distinct("type").alias("content_types"),
               F.count_distinct("primary_genre").alias("genre_diversity"),
               round1(F.avg("release_year")).alias("avg_release_year"),
               _count_type(MOVIE).alias("movies"),
               _count_type(TV_SHOW).alias("tv_shows")))
    return agg.orderBy(F.col("total_titles").desc(), F.col("primary_country").asc()).limit(k)


def top_countries_job(spark: SparkSession, root: str) -> DataFrame:
    return top_countries(prepare_titles(_titles(spark, root)))


TOP_COUNTRIES_SQL = "WITH " + PREPARED_CTE + """
SELECT primary_country, count(*) AS total_titles, count(DISTINCT type) AS content_types,
       count(DISTINCT primary_genre) AS genre_diversity, round(avg(release_year), 1) AS avg_release_year,
       count(*) FILTER (WHERE type = 'Movie') AS movies, count(*) FILTER (WHERE type = 'TV Show') AS tv_shows
FROM prepared WHERE primary_country IS NOT NULL AND primary_country <> ''
GROUP BY primary_country ORDER BY total_titles DESC, primary_country ASC LIMIT 10
"""


def decade_trends(prepared: DataFrame, since: int = 1980) -> DataFrame:
    """Titles per decade since ``since`` with diversity counts and type shares."""
    agg = (prepared.where(F.col("decade") >= since)
           .groupBy("decade").agg(
               F.count(F.lit(1)).alias("total_titles"),
               F.count_distinct("primary_country").alias("countries"),
               F.count_distinct("primary_genre").alias("genres"),
               _count_type(MOVIE).alias("movies"),
               _count_type(TV_SHOW).alias("tv_shows")))
    return agg.withColumns({
        "movie_percentage": percent("movies", "total_titles"),
        "tv_percentage": percent("tv_shows", "total_titles"),
    })


def decade_trends_job(spark: SparkSession, root: str) -> DataFrame:
    return decade_trends(prepare_titles(_titles(spark, root)))


DECADE_TRENDS_SQL = "WITH " + PREPARED_CTE + """,
agg AS (
  SELECT decade, count(*) AS total_titles, count(DISTINCT primary_country) AS countries,
         count(DISTINCT primary_genre) AS genres,
         count(*) FILTER (WHERE type = 'Movie') AS movies, count(*) FILTER (WHERE type = 'TV Show') AS tv_shows
  FROM prepared WHERE decade >= 1980 GROUP BY decade)
SELECT *, round(100.0 * movies / total_titles, 2) AS movie_percentage,
       round(100.0 * tv_shows / total_titles, 2) AS tv_percentage
FROM agg
"""


def duration_numeric(col: str = "duration"):
    """Minutes from the duration text (see ``extract_duration``)."""
    return extract_duration(col)


def duration_stats(prepared: DataFrame) -> DataFrame:
    """Duration statistics per type over rows with a numeric duration."""
    with_minutes = prepared.withColumn("duration_numeric", duration_numeric())
    return (with_minutes.where(F.col("duration_numeric").isNotNull())
            .groupBy("type").agg(
                F.count(F.lit(1)).alias("total_titles"),
                round1(F.avg("duration_numeric")).alias("avg_duration"),
                F.min("duration_numeric").alias("min_duration"),
                F.max("duration_numeric").alias("max_duration"),
                round1(F.stddev_samp("duration_numeric")).alias("stddev_duration")))


def duration_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return duration_stats(prepare_titles(_titles(spark, root)))


DURATION_STATS_SQL = "WITH " + PREPARED_CTE + """,
d AS (
  SELECT type, CASE WHEN contains(duration, 'min')
                    THEN TRY_CAST(nullif(regexp_extract(duration, '(\\d+)', 1), '') AS INTEGER)
                    WHEN contains(duration, 'Season')
                    THEN TRY_CAST(nullif(regexp_extract(duration, '(\\d+)', 1), '') AS INTEGER) * 10
               END AS duration_numeric
  FROM prepared)
SELECT type, count(*) AS total_titles, round(avg(duration_numeric), 1) AS avg_duration,
       min(duration_numeric) AS min_duration, max(duration_numeric) AS max_duration,
       round(stddev_samp(duration_numeric), 1) AS stddev_duration
FROM d WHERE duration_numeric IS NOT NULL GROUP BY type
"""


def rating_distribution(prepared: DataFrame) -> DataFrame:
    """Titles per non-empty rating with diversity, type counts and share of rated titles."""
    agg = (prepared.where(F.col("rating").isNotNull() & (F.col("rating") != ""))
           .groupBy("rating").agg(
               F.count(F.lit(1)).alias("title_count"),
               F.count_distinct("type").alias("content_types"),
               F.count_distinct("primary_country").alias("countries"),
               _count_type(MOVIE).alias("movies"),
               _count_type(TV_SHOW).alias("tv_shows")))
    agg = share_of_total(agg, "title_count", "percentage")
    return agg.select("rating", "title_count", "content_types", "countries", "percentage",
                      "movies", "tv_shows")


def rating_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    return rating_distribution(prepare_titles(_titles(spark, root)))


RATING_DISTRIBUTION_SQL = "WITH " + PREPARED_CTE + """,
agg AS (
  SELECT rating, count(*) AS title_count, count(DISTINCT type) AS content_types,
         count(DISTINCT primary_country) AS countries,
         count(*) FILTER (WHERE type = 'Movie') AS movies, count(*) FILTER (WHERE type = 'TV Show') AS tv_shows
  FROM prepared WHERE rating IS NOT NULL AND rating <> '' GROUP BY rating)
SELECT rating, title_count, content_types, countries,
       round(100.0 * title_count / sum(title_count) OVER (), 2) AS percentage, movies, tv_shows
FROM agg
"""


def mature_content_profile(prepared: DataFrame, ratings=MATURE_RATINGS) -> DataFrame:
    """Mature and teen ratings with country and genre, per (rating, type)."""
    sel = prepared.where(F.col("rating").isin(list(ratings))
                         & F.col("primary_country").isNotNull() & F.col("primary_genre").isNotNull())
    return sel.groupBy("rating", "type").agg(
        F.count(F.lit(1)).alias("title_count"),
        round1(F.avg("content_age")).alias("avg_content_age"),
        round1(F.avg("title_length")).alias("avg_title_length"),
        F.count_distinct("primary_country").alias("countries"),
        F.count_distinct("primary_genre").alias("genres"),
        round1(F.avg("genre_count")).alias("avg_genre_count"))


def mature_content_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return mature_content_profile(prepare_titles(_titles(spark, root)))


MATURE_CONTENT_PROFILE_SQL = "WITH " + PREPARED_CTE + """
SELECT rating, type, count(*) AS title_count, round(avg(content_age), 1) AS avg_content_age,
       round(avg(title_length), 1) AS avg_title_length, count(DISTINCT primary_country) AS countries,
       count(DISTINCT primary_genre) AS genres, round(avg(genre_count), 1) AS avg_genre_count
FROM prepared
WHERE rating IN ('TV-MA', 'TV-14', 'R', 'PG-13') AND primary_country IS NOT NULL AND primary_genre IS NOT NULL
GROUP BY rating, type
"""


def country_genre_mix(prepared: DataFrame, countries=FOCUS_COUNTRIES, min_titles: int = 2) -> DataFrame:
    """Titles per (country, genre) for the focus countries, groups of at least ``min_titles``."""
    sel = prepared.where(F.col("primary_country").isin(list(countries)) & F.col("primary_genre").isNotNull())
    return (sel.groupBy("primary_country", "primary_genre").agg(
                F.count(F.lit(1)).alias("title_count"),
                F.count_distinct("type").alias("content_types"),
                round1(F.avg("release_year")).alias("avg_year"),
                _count_type(MOVIE).alias("movies"),
                _count_type(TV_SHOW).alias("tv_shows"))
            .where(F.col("title_count") >= min_titles))


def country_genre_mix_job(spark: SparkSession, root: str) -> DataFrame:
    return country_genre_mix(prepare_titles(_titles(spark, root)))


COUNTRY_GENRE_MIX_SQL = "WITH " + PREPARED_CTE + """
SELECT primary_country, primary_genre, count(*) AS title_count, count(DISTINCT type) AS content_types,
       round(avg(release_year), 1) AS avg_year,
       count(*) FILTER (WHERE type = 'Movie') AS movies, count(*) FILTER (WHERE type = 'TV Show') AS tv_shows
FROM prepared
WHERE primary_country IN ('United States', 'India', 'United Kingdom', 'Japan', 'South Korea')
  AND primary_genre IS NOT NULL
GROUP BY primary_country, primary_genre HAVING count(*) >= 2
"""


def title_genres(titles: DataFrame) -> DataFrame:
    """One row per title and listed genre (trimmed), with its 1-based position."""
    exploded = titles.select("show_id", "title", "type",
                             F.posexplode(list_items("listed_in")).alias("pos", "item"))
    return exploded.select("show_id", "title", "type", (F.col("pos") + 1).alias("position"),
                           F.trim("item").alias("genre"))


def title_genres_job(spark: SparkSession, root: str) -> DataFrame:
    return title_genres(_titles(spark, root))


TITLE_GENRES_SQL = """
SELECT show_id, title, type, CAST(generate_subscripts(g, 1) AS INTEGER) AS position,
       trim(unnest(g), ' ') AS genre
FROM (SELECT show_id, title, type, string_split(listed_in, ',') AS g FROM titles WHERE listed_in IS NOT NULL)
"""


def genre_rankings(titles: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` genres per type over every listed genre, with the overall rank.

    The windows run on the (genre, type) aggregate, not on title rows.
    """
    exploded = titles.select("type", "release_year",
                             F.explode(list_items("listed_in")).alias("item"))
    agg = (exploded.groupBy(F.trim("item").alias("genre"), "type").agg(
        F.count(F.lit(1)).alias("title_count"),
        round1(F.avg("release_year")).alias("average_release_year")))
    in_type = Window.partitionBy("type").orderBy(F.col("title_count").desc(), F.col("genre").asc())
    overall = Window.orderBy(F.col("title_count").desc(), F.col("genre").asc(),
                             F.col("type").asc_nulls_first())
    ranked = agg.withColumns({"rank_in_type": F.row_number().over(in_type),
                              "overall_rank": F.row_number().over(overall)})
    return ranked.where(F.col("rank_in_type") <= k)


def genre_rankings_job(spark: SparkSession, root: str) -> DataFrame:
    return genre_rankings(_titles(spark, root))


GENRE_RANKINGS_SQL = """
WITH g AS (SELECT type, release_year, trim(unnest(string_split(listed_in, ',')), ' ') AS genre
           FROM titles WHERE listed_in IS NOT NULL),
agg AS (SELECT genre, type, count(*) AS title_count, round(avg(release_year), 1) AS average_release_year
        FROM g GROUP BY genre, type),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY type ORDER BY title_count DESC, genre ASC) AS INTEGER)
                  AS rank_in_type,
             CAST(row_number() OVER (ORDER BY title_count DESC, genre ASC, type ASC NULLS FIRST) AS INTEGER)
                  AS overall_rank
      FROM agg)
SELECT * FROM r WHERE rank_in_type <= 5
"""


def genre_profile(enriched: DataFrame) -> DataFrame:
    """Per primary genre (NULL a group): counts, means, countries and director coverage."""
    return enriched.groupBy("primary_genre").agg(
        F.count(F.lit(1)).alias("total_titles"),
        _count_type(MOVIE).alias("movie_count"),
        _count_type(TV_SHOW).alias("tv_show_count"),
        round1(F.avg("release_year")).alias("avg_release_year"),
        round1(F.avg("title_length")).alias("avg_title_length"),
        F.count_distinct("primary_country").alias("countries_represented"),
        F.count_if(F.col("has_director")).alias("with_director"))


def genre_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return genre_profile(enrich_titles(_titles(spark, root)))


GENRE_PROFILE_SQL = "WITH " + ENRICHED_CTE + """
SELECT primary_genre, count(*) AS total_titles, count(*) FILTER (WHERE type = 'Movie') AS movie_count,
       count(*) FILTER (WHERE type = 'TV Show') AS tv_show_count,
       round(avg(release_year), 1) AS avg_release_year, round(avg(title_length), 1) AS avg_title_length,
       count(DISTINCT primary_country) AS countries_represented,
       count(*) FILTER (WHERE has_director) AS with_director
FROM enriched GROUP BY primary_genre
"""


def tier_profile(enriched: DataFrame) -> DataFrame:
    """Per content tier: titles, countries, genres and mean release year."""
    return enriched.groupBy("content_tier").agg(
        F.count(F.lit(1)).alias("title_count"),
        F.count_distinct("primary_country").alias("countries"),
        F.count_distinct("primary_genre").alias("genres"),
        round1(F.avg("release_year")).alias("avg_release_year"))


def tier_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return tier_profile(enrich_titles(_titles(spark, root)))


TIER_PROFILE_SQL = "WITH " + ENRICHED_CTE + """
SELECT content_tier, count(*) AS title_count, count(DISTINCT primary_country) AS countries,
       count(DISTINCT primary_genre) AS genres, round(avg(release_year), 1) AS avg_release_year
FROM enriched GROUP BY content_tier
"""


def segment_counts(enriched: DataFrame) -> DataFrame:
    """Sizes of seven catalog segments from one aggregate, one row per segment."""
    t, y = F.col("type"), F.col("release_year")
    segments = {
        "recent_movies": (t == MOVIE) & (y >= 2020),
        "premium": F.col("content_tier") == "Premium",
        "international_tv": (t == TV_SHOW) & (F.col("primary_country") != "United States")
        & (F.col("content_age_when_added") >= 0),
        "the_long_description": F.col("title").startswith("The") & (F.col("description_length") > 100),
        "multi_country_genre": F.col("country").contains(",") & (F.col("genre_count") > 1),
        "mature_recent_movies": (t == MOVIE) & (y >= 2020) & F.col("rating").isin("PG-13", "R"),
        "us_only_tv": (t == TV_SHOW) & (F.col("country") == "United States"),
    }
    wide = enriched.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name)
                          for name, cond in segments.items()])
    return wide.unpivot([], list(segments), "segment", "titles")


def segment_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return segment_counts(enrich_titles(_titles(spark, root)))


SEGMENT_COUNTS_SQL = "WITH " + ENRICHED_CTE + """,
w AS (
  SELECT count(*) FILTER (WHERE type = 'Movie' AND release_year >= 2020) AS recent_movies,
         count(*) FILTER (WHERE content_tier = 'Premium') AS premium,
         count(*) FILTER (WHERE type = 'TV Show' AND primary_country <> 'United States'
                          AND content_age_when_added >= 0) AS international_tv,
         count(*) FILTER (WHERE starts_with(title, 'The') AND description_length > 100) AS the_long_description,
         count(*) FILTER (WHERE contains(country, ',') AND genre_count > 1) AS multi_country_genre,
         count(*) FILTER (WHERE type = 'Movie' AND release_year >= 2020 AND rating IN ('PG-13', 'R'))
             AS mature_recent_movies,
         count(*) FILTER (WHERE type = 'TV Show' AND country = 'United States') AS us_only_tv
  FROM enriched)
UNPIVOT w ON COLUMNS(*) INTO NAME segment VALUE titles
"""


def recent_long_titles(titles: DataFrame) -> DataFrame:
    """Titles since 2015 longer than ten characters, newest and longest first."""
    length = char_length("title")
    return (titles.where((F.col("release_year") >= 2015) & (length > 10))
            .select("title", "type", "release_year", "rating", "country", "listed_in",
                    length.alias("title_length"), item_count("listed_in").alias("genre_count"))
            .orderBy(F.col("release_year").desc(), F.col("title_length").desc()))


def recent_long_titles_job(spark: SparkSession, root: str) -> DataFrame:
    return recent_long_titles(_titles(spark, root))


RECENT_LONG_TITLES_SQL = """
SELECT title, type, release_year, rating, country, listed_in, CAST(length(title) AS INTEGER) AS title_length,
       CAST(len(string_split(listed_in, ',')) AS INTEGER) AS genre_count
FROM titles WHERE release_year >= 2015 AND length(title) > 10
"""


def age_profile(titles: DataFrame, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Titles since 2010 per type: count, mean content age and title length, long titles."""
    length = char_length("title")
    return (titles.where(F.col("release_year") >= 2010)
            .groupBy("type").agg(
                F.count(F.lit(1)).alias("title_count"),
                F.avg(F.lit(as_of.year) - F.col("release_year")).alias("avg_content_age"),
                F.avg(length).alias("avg_title_length"),
                F.count_if(length > 20).alias("long_titles")))


def age_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return age_profile(_titles(spark, root))


AGE_PROFILE_SQL = """
SELECT type, count(*) AS title_count, avg(2024 - release_year) AS avg_content_age,
       avg(length(title)) AS avg_title_length, count(*) FILTER (WHERE length(title) > 20) AS long_titles
FROM titles WHERE release_year >= 2010 GROUP BY type
"""


def recent_breakdowns(titles: DataFrame) -> DataFrame:
    """Total, per-type, recent and per-decade counts from one scan of the selection.

    Each selected row emits one tagged entry per breakdown it belongs to; a
    single partial + final aggregation then counts all breakdowns together.
    """
    sel = titles.where((F.col("release_year") >= 2015) & F.col("country").isNotNull())
    decade = ((F.col("release_year") / 10).cast("int") * 10).cast("string")
    def entry(name, value):
        return F.struct(F.lit(name).alias("breakdown"), value.cast("string").alias("value"))

    entries = F.array(entry("total", F.lit(None)), entry("type", F.col("type")),
                      entry("recent", F.lit(None)), entry("decade", decade))
    keep = F.filter(entries, lambda e: (e["breakdown"] != "recent") | (F.col("release_year") >= 2020))
    exploded = sel.select(F.explode(keep).alias("e"))
    return exploded.groupBy(F.col("e.breakdown").alias("breakdown"), F.col("e.value").alias("value")) \
        .agg(F.count(F.lit(1)).alias("titles"))


def recent_breakdowns_job(spark: SparkSession, root: str) -> DataFrame:
    return recent_breakdowns(_titles(spark, root))


RECENT_BREAKDOWNS_SQL = """
WITH s AS (SELECT * FROM titles WHERE release_year >= 2015 AND country IS NOT NULL)
SELECT 'total' AS breakdown, CAST(NULL AS VARCHAR) AS value, count(*) AS titles FROM s
UNION ALL SELECT 'type', type, count(*) FROM s GROUP BY type
UNION ALL SELECT 'recent', NULL, count(*) FROM s WHERE release_year >= 2020 HAVING count(*) > 0
UNION ALL SELECT 'decade', CAST(CAST(trunc(release_year / 10) * 10 AS INTEGER) AS VARCHAR), count(*)
          FROM s GROUP BY 2
"""


def type_rating_profile(titles: DataFrame) -> DataFrame:
    """Titles since 2000 longer than five characters, per (type, rating)."""
    length = char_length("title")
    return (titles.where((F.col("release_year") >= 2000) & (length > 5))
            .groupBy("type", "rating").agg(
                F.count(F.lit(1)).alias("total_titles"),
                F.avg(length).alias("avg_title_length"),
                F.avg(item_count("listed_in")).alias("avg_genre_count")))


def type_rating_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return type_rating_profile(_titles(spark, root))


TYPE_RATING_PROFILE_SQL = """
SELECT type, rating, count(*) AS total_titles, avg(length(title)) AS avg_title_length,
       avg(len(string_split(listed_in, ','))) AS avg_genre_count
FROM titles WHERE release_year >= 2000 AND length(title) > 5 GROUP BY type, rating
"""


def title_length_profile(titles: DataFrame) -> DataFrame:
    """Title-length figures since 2010 per decade plus an overall row (``rollup``)."""
    length = char_length("title")
    sel = (titles.where((F.col("release_year") >= 2010) & F.col("country").isNotNull() & (length > 5))
           .select(((F.col("release_year") / 10).cast("int") * 10).alias("decade"),
                   length.alias("len")))
    return sel.rollup("decade").agg(
        F.count(F.lit(1)).alias("title_count"),
        F.avg("len").alias("avg_length"),
        F.max("len").alias("max_length"),
        F.count_if(F.col("len") > 20).alias("long_titles"))


def title_length_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return title_length_profile(_titles(spark, root))


TITLE_LENGTH_PROFILE_SQL = """
WITH s AS (SELECT CAST(trunc(release_year / 10) * 10 AS INTEGER) AS decade, CAST(length(title) AS INTEGER) AS len
           FROM titles WHERE release_year >= 2010 AND country IS NOT NULL AND length(title) > 5)
SELECT decade, count(*) AS title_count, avg(len) AS avg_length, max(len) AS max_length,
       count(*) FILTER (WHERE len > 20) AS long_titles
FROM s GROUP BY ROLLUP (decade)
"""


# ------------------------------------------------------- joins and lookups

def rating_lookup(titles: DataFrame, rating_codes: DataFrame) -> DataFrame:
    """Rating description and age group per title; unknown ratings get defaults."""
    codes = bounded_broadcast(rating_codes.select("rating_code", "rating_description", "age_group"))
    joined = titles.join(codes, titles["rating"] == codes["rating_code"], "left")
    return joined.select(
        "show_id", "title", "type", "rating",
        F.coalesce(codes["rating_description"], F.lit("Unknown Rating")).alias("rating_description"),
        F.coalesce(codes["age_group"], F.lit("Not Specified")).alias("age_group"))


def rating_lookup_job(spark: SparkSession, root: str) -> DataFrame:
    return rating_lookup(_titles(spark, root), read_table(spark, root, "rating_codes"))


RATING_LOOKUP_SQL = """
SELECT t.show_id, t.title, t.type, t.rating, coalesce(r.rating_description, 'Unknown Rating') AS rating_description,
       coalesce(r.age_group, 'Not Specified') AS age_group
FROM titles t LEFT JOIN rating_codes r ON t.rating = r.rating_code
"""


def peer_pairs(enriched: DataFrame) -> DataFrame:
    """Ordered pairs of titles with the same release year and primary country but
    different type.

    Rather than joining every pair of rows that share (year, country) and then
    discarding same-type pairs, each row is first expanded to the *other*
    types present for its key; the second join is then an exact equi-join on
    (year, country, other type), so the work is proportional to the output.
    """
    base = (enriched.where(F.col("release_year").isNotNull() & F.col("primary_country").isNotNull()
                           & F.col("type").isNotNull())
            .select("release_year", "primary_country", "show_id", "title", "type"))
    present = base.select("release_year", "primary_country", F.col("type").alias("type_2")).distinct()
    left = (base.join(present, ["release_year", "primary_country"])
            .where(F.col("type") != F.col("type_2"))
            .select("release_year", "primary_country", F.col("show_id").alias("show_id_1"),
                    F.col("title").alias("title_1"), F.col("type").alias("type_1"), "type_2"))
    right = base.select("release_year", "primary_country", F.col("show_id").alias("show_id_2"),
                        F.col("title").alias("title_2"), F.col("type").alias("type_2"))
    pairs = left.join(right, ["release_year", "primary_country", "type_2"])
    return (pairs.where(F.col("show_id_1") != F.col("show_id_2"))
            .select("release_year", "primary_country", "show_id_1", "title_1", "type_1",
                    "show_id_2", "title_2", "type_2"))


def peer_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    return peer_pairs(enrich_titles(_titles(spark, root)))


PEER_PAIRS_SQL = "WITH " + ENRICHED_CTE + """
SELECT a.release_year, a.primary_country, a.show_id AS show_id_1, a.title AS title_1, a.type AS type_1,
       b.show_id AS show_id_2, b.title AS title_2, b.type AS type_2
FROM enriched a JOIN enriched b
  ON a.release_year = b.release_year AND a.primary_country = b.primary_country
 AND a.show_id <> b.show_id AND a.type <> b.type
"""


def country_stats_attached(enriched: DataFrame) -> DataFrame:
    """Each title with its primary country's title count, genre diversity and mean year."""
    stats = (enriched.where(F.col("primary_country").isNotNull())
             .groupBy("primary_country").agg(
                 F.count(F.lit(1)).alias("country_titles"),
                 F.count_distinct("primary_genre").alias("country_genres"),
                 F.avg("release_year").alias("country_avg_year")))
    return (enriched.join(small_aggregate(stats), "primary_country", "left")
            .select("show_id", "title", "primary_country", "primary_genre", "release_year",
                    "country_titles", "country_genres", "country_avg_year"))


def country_stats_attached_job(spark: SparkSession, root: str) -> DataFrame:
    return country_stats_attached(enrich_titles(_titles(spark, root)))


COUNTRY_STATS_ATTACHED_SQL = "WITH " + ENRICHED_CTE + """,
s AS (SELECT primary_country, count(*) AS country_titles, count(DISTINCT primary_genre) AS country_genres,
             avg(release_year) AS country_avg_year FROM enriched WHERE primary_country IS NOT NULL
      GROUP BY primary_country)
SELECT e.show_id, e.title, e.primary_country, e.primary_genre, e.release_year,
       s.country_titles, s.country_genres, s.country_avg_year
FROM enriched e LEFT JOIN s ON e.primary_country = s.primary_country
"""


def large_country_titles(titles: DataFrame) -> DataFrame:
    """Titles whose (whole) country value has more titles than the mean country.

    The mean is a scalar subquery over the per-country counts; the kept
    countries then filter the titles with a left-semi join.
    """
    counts = titles.where(F.col("country").isNotNull()).groupBy("country").agg(F.count(F.lit(1)).alias("n"))
    mean = counts.select(F.avg("n")).scalar()
    large = counts.where(F.col("n") > mean).select("country")
    return (titles.join(small_aggregate(large), "country", "left_semi")
            .select("title", "type", "country", "release_year"))


def large_country_titles_job(spark: SparkSession, root: str) -> DataFrame:
    return large_country_titles(_titles(spark, root))


LARGE_COUNTRY_TITLES_SQL = """
WITH c AS (SELECT country, count(*) AS n FROM titles WHERE country IS NOT NULL GROUP BY country)
SELECT title, type, country, release_year FROM titles
WHERE country IN (SELECT country FROM c WHERE n > (SELECT avg(n) FROM c))
"""


# ---------------------------------------------------------------- profiling

def titles_missing_counts(enriched: DataFrame) -> DataFrame:
    """Missing values (NULL, or empty text) per column of the enriched titles."""
    return missing_counts(enriched)


def titles_missing_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return titles_missing_counts(enrich_titles(_titles(spark, root)))


def titles_dataset_summary(titles: DataFrame) -> DataFrame:
    """Six (metric, text value) rows describing the catalog."""
    return dataset_summary(titles, {"Unique Titles": "title", "Content Types": "type",
                                    "Countries Represented": "country", "Rating Categories": "rating"},
                           range_label="Date Range", range_col="release_year")


def titles_dataset_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return titles_dataset_summary(_titles(spark, root))


TITLES_DATASET_SUMMARY_SQL = """
WITH w AS (
  SELECT CAST(count(*) AS VARCHAR) AS "Total Records", CAST(count(DISTINCT title) AS VARCHAR) AS "Unique Titles",
         CAST(count(DISTINCT type) AS VARCHAR) AS "Content Types",
         CAST(count(DISTINCT country) AS VARCHAR) AS "Countries Represented",
         CAST(count(DISTINCT rating) AS VARCHAR) AS "Rating Categories",
         CAST(min(release_year) AS VARCHAR) || ' - ' || CAST(max(release_year) AS VARCHAR) AS "Date Range"
  FROM titles)
UNPIVOT w ON COLUMNS(*) INTO NAME metric VALUE value
"""


def titles_range_violations(enriched: DataFrame) -> DataFrame:
    """Rows with implausible release years or ages when added below -10."""
    year = F.col("release_year")
    return range_violations(enriched, {"invalid_years": (year < 1900) | (year > 2030),
                                       "negative_age": F.col("content_age_when_added") < -10})


def titles_range_violations_job(spark: SparkSession, root: str) -> DataFrame:
    return titles_range_violations(enrich_titles(_titles(spark, root)))


TITLES_RANGE_VIOLATIONS_SQL = """
SELECT count(*) FILTER (WHERE release_year < 1900 OR release_year > 2030) AS invalid_years,
       count(*) FILTER (WHERE year(date_added) - release_year < -10) AS negative_age
FROM titles
"""


# -------------------------------------------------------- time and ordering

def yearly_added_change(titles: DataFrame) -> DataFrame:
    """Titles added per (year, type) with the previous existing year's count."""
    agg = (titles.where(F.col("date_added").isNotNull())
           .groupBy(F.year("date_added").alias("add_year"), "type")
           .agg(F.count(F.lit(1)).alias("titles_added")))
    w = Window.partitionBy("type").orderBy("add_year")
    prev = F.lag("titles_added", 1, 0).over(w)
    return agg.withColumns({"previous_year": prev,
                            "year_over_year_change": F.col("titles_added") - prev})


def yearly_added_change_job(spark: SparkSession, root: str) -> DataFrame:
    return yearly_added_change(_titles(spark, root))


YEARLY_ADDED_CHANGE_SQL = """
WITH a AS (SELECT CAST(year(date_added) AS INTEGER) AS add_year, type, count(*) AS titles_added
           FROM titles WHERE date_added IS NOT NULL GROUP BY 1, 2)
SELECT add_year, type, titles_added, lag(titles_added, 1, 0) OVER w AS previous_year,
       titles_added - lag(titles_added, 1, 0) OVER w AS year_over_year_change
FROM a WINDOW w AS (PARTITION BY type ORDER BY add_year)
"""


def cumulative_type_share(titles: DataFrame, since: int = 2015) -> DataFrame:
    """From ``since``: yearly titles per type, running count and running share."""
    agg = (titles.where(F.col("release_year") >= since)
           .groupBy("release_year", "type").agg(F.count(F.lit(1)).alias("yearly_count")))
    running = Window.partitionBy("type").orderBy("release_year").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("type")
    cum = F.sum("yearly_count").over(running)
    return agg.withColumns({
        "cumulative_count": cum,
        "cumulative_percentage": percent(cum, F.sum("yearly_count").over(whole)),
    })


def cumulative_type_share_job(spark: SparkSession, root: str) -> DataFrame:
    return cumulative_type_share(_titles(spark, root))


CUMULATIVE_TYPE_SHARE_SQL = """
WITH a AS (SELECT release_year, type, count(*) AS yearly_count FROM titles WHERE release_year >= 2015 GROUP BY 1, 2)
SELECT release_year, type, yearly_count,
       CAST(sum(yearly_count) OVER (PARTITION BY type ORDER BY release_year) AS BIGINT) AS cumulative_count,
       round(100.0 * sum(yearly_count) OVER (PARTITION BY type ORDER BY release_year)
             / sum(yearly_count) OVER (PARTITION BY type), 2) AS cumulative_percentage
FROM a
"""


LATEST_COLS = ["show_id", "type", "title", "release_year", "rating", "country", "listed_in"]


def latest_title_release(titles: DataFrame) -> DataFrame:
    """The most recent release of each title name (NULL titles form one group).

    A ``min_by`` aggregate keyed on (missing year, -year, show_id) keeps one
    row per title with partial aggregation, so a title repeated across a third
    of the table is reduced on the map side instead of in one task.
    """
    year = F.col("release_year")
    order_key = F.struct(year.isNull().alias("k0"), (-year).alias("k1"), F.col("show_id").alias("k2"))
    row = F.struct(*[F.col(c) for c in LATEST_COLS])
    best = titles.groupBy("title").agg(F.min_by(row, order_key).alias("r"))
    return best.select(*[F.col(f"r.{c}").alias(c) for c in LATEST_COLS])


def latest_title_release_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_title_release(_titles(spark, root))


LATEST_TITLE_RELEASE_SQL = """
SELECT show_id, type, title, release_year, rating, country, listed_in FROM (
  SELECT *, row_number() OVER (PARTITION BY title ORDER BY release_year DESC NULLS LAST, show_id ASC) AS rn
  FROM titles) WHERE rn = 1
"""


def newest_titles_per_type(titles: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most recent releases per type (``row_number() <= k``; Spark limits
    each group before the shuffle)."""
    w = Window.partitionBy("type").orderBy(F.col("release_year").desc(), F.col("title").asc(),
                                           F.col("show_id").asc())
    ranked = titles.where(F.col("release_year").isNotNull()).withColumn("rank_by_year", F.row_number().over(w))
    return ranked.where(F.col("rank_by_year") <= k).select("type", "rank_by_year", "title", "release_year",
                                                             "rating")


def newest_titles_per_type_job(spark: SparkSession, root: str) -> DataFrame:
    return newest_titles_per_type(_titles(spark, root))


NEWEST_TITLES_PER_TYPE_SQL = """
SELECT type, rank_by_year, title, release_year, rating FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY type ORDER BY release_year DESC, title ASC NULLS FIRST,
                                    show_id ASC) AS INTEGER) AS rank_by_year
  FROM titles WHERE release_year IS NOT NULL) WHERE rank_by_year <= 3
"""


def titles_by_source(enriched: DataFrame) -> DataFrame:
    """Films tagged Cinema and series tagged Television, recombined by column name."""
    cols = ["title", "release_year", "rating", "primary_genre", "primary_country"]
    return union_tagged({
        "Cinema": enriched.where(F.col("type") == MOVIE).select(*cols),
        "Television": enriched.where(F.col("type") == TV_SHOW).select(*cols),
    }, "content_category")


def titles_by_source_job(spark: SparkSession, root: str) -> DataFrame:
    return titles_by_source(enrich_titles(_titles(spark, root)))


TITLES_BY_SOURCE_SQL = "WITH " + ENRICHED_CTE + """
SELECT title, release_year, rating, primary_genre, primary_country,
       CASE WHEN type = 'Movie' THEN 'Cinema' ELSE 'Television' END AS content_category
FROM enriched WHERE type IN ('Movie', 'TV Show')
"""


def type_share(titles: DataFrame) -> DataFrame:
    """Titles per type (NULL a group) and their share of all titles."""
    agg = titles.groupBy("type").agg(F.count(F.lit(1)).alias("total_count"))
    return share_of_total(agg, "total_count", "percentage")


def type_share_job(spark: SparkSession, root: str) -> DataFrame:
    return type_share(_titles(spark, root))


TYPE_SHARE_SQL = """
SELECT type, count(*) AS total_count, round(100.0 * count(*) / sum(count(*)) OVER (), 2) AS percentage
FROM titles GROUP BY type
"""


def dedupe_titles(titles: DataFrame) -> DataFrame:
    """One row per distinct title value (NULL one value), chosen arbitrarily.

    Dropping exact repeats first cannot change which titles remain, so a single
    ``dropDuplicates(["title"])`` (one shuffle, first row per key with partial
    aggregation) gives the same result as removing exact repeats and then
    repeated names.
    """
    return (titles.select("show_id", "type", "title", "release_year", "rating")
            .dropDuplicates(["title"]))


def dedupe_titles_job(spark: SparkSession, root: str) -> DataFrame:
    return dedupe_titles(_titles(spark, root))


# ------------------------------------------------------------------ loading

TITLE_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in ("show_id", "type", "title", "director", "cast_field", "country")]
    + [T.StructField("date_added", T.DateType()), T.StructField("release_year", T.IntegerType())]
    + [T.StructField(n, T.StringType()) for n in ("rating", "duration", "listed_in", "description")])


def load_titles(spark: SparkSession, src: str, landing: Landing) -> DataFrame:
    """Load the catalog CSV export (header, doubled-quote escaping) with the fixed
    schema into a Parquet table registered in the catalog.

    Records with the wrong number of fields or an unparsable date or year go to
    the quarantine with their raw text; they are never shifted or repaired.
    Values are kept as exported: no trimming, NULL and empty string apart.
    """
    good, bad = read_with_quarantine(spark, src, TITLE_SCHEMA, "csv")
    stored = replace_table(good.drop("_source_file"), landing.table_path)
    append_table(bad, landing.quarantine_path)
    if landing.table_name:
        spark.sql(f"DROP TABLE IF EXISTS {landing.table_name}")
        spark.catalog.createTable(landing.table_name, path=landing.table_path, source="parquet")
    return stored


# ------------------------------------------------------------ data quality

def title_relistings(titles: DataFrame) -> DataFrame:
    """Show ids that appear with more than one distinct row.

    Per show id with differing rows: the number of rows, of distinct rows, of
    distinct release years, and the latest release year and date added.
    Exact repeats alone do not qualify; a relisting under a later release
    year does.  One aggregation per show id; distinct rows are counted on the
    whole row, NULL fields included.
    """
    row = F.struct(*[F.col(c) for c in titles.columns if c != "show_id"])
    return (titles.groupBy("show_id").agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_distinct(row).alias("distinct_rows"),
                F.count_distinct("release_year").alias("release_years"),
                F.max("release_year").alias("latest_release_year"),
                F.max("date_added").alias("latest_date_added"))
            .where(F.col("distinct_rows") > 1))


def title_relistings_job(spark: SparkSession, root: str) -> DataFrame:
    return title_relistings(_titles(spark, root))


TITLE_RELISTINGS_SQL = """
SELECT show_id, count(*) AS rows,
       count(DISTINCT (type, title, director, cast_field, country, date_added, release_year, rating, duration,
                       listed_in, description)) AS distinct_rows,
       count(DISTINCT release_year) AS release_years, max(release_year) AS latest_release_year,
       max(date_added) AS latest_date_added
FROM titles GROUP BY show_id
HAVING count(DISTINCT (type, title, director, cast_field, country, date_added, release_year, rating, duration,
                       listed_in, description)) > 1
"""
