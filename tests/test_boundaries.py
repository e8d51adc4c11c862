"""Boundary cases of the column rules, on rows built here."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from quarry.functions.text import extract_duration
from quarry.operators.basic import latest_per_key
from quarry.operators.sequence import distributed_ranks
from quarry.functions.text import clean_money, is_money_text, sentiment_lexicon, sentiment_tiered
from quarry.plans import medallion as m
from quarry.plans import titles as t


def _one(spark, values, schema):
    return spark.createDataFrame([(v,) for v in values], schema)


def test_price_bands(spark):
    df = _one(spark, [Decimal("49.99"), Decimal("50"), Decimal("150"), Decimal("300"), None], "p decimal(10,2)")
    got = [r[0] for r in df.select(m.price_category(F.col("p"))).collect()]
    assert got == ["Budget", "Mid-range", "Premium", "Luxury", "Luxury"]


def test_money_cleaning(spark):
    raw = ["$1,250.00", None, "", "ask", "-5", "1.2.3", "  $75.5  ", "75"]
    df = _one(spark, raw, "v string").select(clean_money("v").alias("p"), is_money_text("v").alias("ok"))
    got = [(r.p, r.ok) for r in df.collect()]
    assert got == [(Decimal("1250.00"), True), (None, None), (None, False), (None, False),
                   (Decimal("-5.00"), False), (None, True), (Decimal("75.50"), True), (Decimal("75.00"), True)]


def test_experience_levels(spark):
    df = _one(spark, [0, 9, 10, 49, 50, None], "n int")
    got = [r[0] for r in df.select(m.experience_level(F.col("n"))).collect()]
    assert got == ["New", "Beginner", "Experienced", "Experienced", "Expert", "Expert"]


def test_quality_score(spark):
    df = spark.createDataFrame([(10, Decimal("1.50"), 100), (4000, Decimal("0"), 0), (None, Decimal("1"), 1)],
                               "n int, rpm decimal(5,2), a int")
    got = [r[0] for r in df.select(m.weighted_score([F.col("n"), F.col("rpm"), F.col("a")],
                                                    m.QUALITY_WEIGHTS)).collect()]
    assert got == [Decimal("33.60"), None, None]


def test_score_is_rounded_once(spark):
    df = spark.createDataFrame([(2, 1.545, 21.92)], "n long, rating double, quality double")
    weights = [Decimal("0.3"), Decimal("0.4"), Decimal("0.3")]
    got = df.select(m.weighted_score([F.col("n"), F.col("rating"), F.col("quality")], weights)).first()[0]
    assert got == Decimal("7.79")


def test_huge_season_number(spark):
    got = _one(spark, ["999999999 Seasons", "3 Seasons"], "d string").select(extract_duration("d")).collect()
    assert [r[0] for r in got] == [None, 30]


def test_latest_row_without_order_value(spark):
    df = spark.createDataFrame([("a", None), ("b", 1), ("b", 2), ("b", None)], "k string, v int")
    assert sorted(map(tuple, latest_per_key(df, ["k"], F.col("v")).collect())) == [("a", None), ("b", 2)]


def test_ranks_of_values_that_change_when_computed_again(spark):
    df = spark.range(500).select("id", F.rand().alias("v"))
    rows = distributed_ranks(df, "v").orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, 501))
    assert [r.v for r in rows] == sorted((r.v for r in rows), reverse=True)


def test_regions(spark):
    df = spark.createDataFrame([(40.75, -73.95), (40.65, -73.85), (40.7, -73.95), (None, -73.95)],
                               "lat double, lon double")
    got = [r[0] for r in df.select(m.label_regions(F.col("lat"), F.col("lon"))).collect()]
    assert got == ["Manhattan", "Brooklyn", "Other", "Other"]


def test_lexicon_sentiment(spark):
    # Invented review texts.
    texts = ["Great view", "uncomfortable", "lovely", "love it, poor light", "great great bad", "greatness"]
    df = _one(spark, texts, "c string")
    s = sentiment_lexicon("c")
    got = [(r.p, r.n, r.s) for r in df.select(s["positive_words"].alias("p"), s["negative_words"].alias("n"),
                                              s["sentiment_score"].alias("s")).collect()]
    assert got == [(2, 1, 0.8), (1, 2, 0.2), (1, 1, 0.5), (2, 2, 0.5), (3, 2, 0.8), (1, 1, 0.5)]


def test_tiered_sentiment(spark):
    df = _one(spark, ["Great view", "great view", "uncomfortable", None, "fine but bad"], "c string")
    got = [r[0] for r in df.select(sentiment_tiered("c")).collect()]
    assert got == [0.5, 0.8, 0.6, 0.5, 0.4]


def test_review_quality_and_tiers(spark):
    bronze = spark.createDataFrame(
        [("1", "1", "2024-05-11", "7", "G", "x" * n) for n in (20, 21, 100, 101)],
        "listing_id string, id string, date string, reviewer_id string, reviewer_name string, comments string")
    got = [r.review_quality for r in m.silver_reviews(bronze).collect()]
    assert got == ["Brief", "Standard", "Standard", "Detailed"]
    listings = spark.createDataFrame([(n,) for n in (2, 3, 9, 10)], "n long")
    assert [r[0] for r in listings.select(m.host_tier(F.col("n"))).collect()] == \
        ["Casual", "Experienced", "Experienced", "Professional"]
    sh = spark.createDataFrame([(50, Decimal("4.8")), (51, Decimal("4.8")), (51, Decimal("4.79")), (None, Decimal("5"))],
                               "r long, a decimal(9,6)")
    assert [r[0] for r in sh.select(m.superhost_candidate(F.col("r"), F.col("a"))).collect()] == \
        [False, True, False, None]


def test_durations_and_vintage(spark):
    df = _one(spark, ["95 min", "3 Seasons", "2 h 5 min", "unknown", None, "1 Season"], "duration string")
    assert [r[0] for r in df.select(t.duration_numeric()).collect()] == [95, 30, 2, None, None, 10]
    years = spark.createDataFrame([(y,) for y in (1999, None, 2000, 2015, 2020)], "release_year int")
    enriched = t.enrich_titles(years.selectExpr(
        "'s1' AS show_id", "'Movie' AS type", "'T' AS title", "NULL AS director", "NULL AS cast_field",
        "NULL AS country", "CAST(NULL AS DATE) AS date_added", "release_year", "'R' AS rating",
        "NULL AS duration", "NULL AS listed_in", "NULL AS description"))
    assert [r.content_vintage for r in enriched.collect()] == ["Classic", "Classic", "Contemporary", "Modern", "New"]
