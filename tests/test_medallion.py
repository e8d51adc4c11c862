from __future__ import annotations

import pytest
from oracle import assert_matches_sql

from quarry.plans import medallion as m
from quarry.plans import medallion_sql as q
from quarry.plans import review_text as rt

CASES = [
    (m.silver_listings_job, q.SILVER_LISTINGS_SQL),
    (m.silver_listings_basic_job, q.SILVER_LISTINGS_BASIC_SQL),
    (m.silver_reviews_job, q.SILVER_REVIEWS_SQL),
    (m.silver_reviews_basic_job, q.SILVER_REVIEWS_BASIC_SQL),
    (m.silver_calendar_job, q.SILVER_CALENDAR_SQL),
    (m.gold_listings_job, q.GOLD_LISTINGS_SQL),
    (m.gold_listings_basic_job, q.GOLD_LISTINGS_BASIC_SQL),
    (m.gold_hosts_job, q.GOLD_HOSTS_SQL),
    (m.gold_host_tenure_job, q.GOLD_HOST_TENURE_SQL),
    (m.gold_daily_reviews_job, q.GOLD_DAILY_REVIEWS_SQL),
    (m.gold_market_insights_job, q.GOLD_MARKET_INSIGHTS_SQL),
    (m.gold_daily_market_job, q.GOLD_DAILY_MARKET_SQL),
    (m.bronze_profile_job, q.BRONZE_PROFILE_SQL),
    (m.gold_reconciliation_job, q.GOLD_RECONCILIATION_SQL),
    (m.top_neighbourhoods_job, q.TOP_NEIGHBOURHOODS_SQL),
    (m.host_performance_job, q.HOST_PERFORMANCE_SQL),
    (m.seasonal_trends_job, q.SEASONAL_TRENDS_SQL),
    (m.borough_summary_job, q.BOROUGH_SUMMARY_SQL),
    (m.priciest_segments_job, q.PRICIEST_SEGMENTS_SQL),
    (m.host_tier_summary_job, q.HOST_TIER_SUMMARY_SQL),
    (m.recent_review_trend_job, q.RECENT_REVIEW_TREND_SQL),
    (m.join_key_audit_job, q.JOIN_KEY_AUDIT_SQL),
    (rt.distinct_reviews_job, rt.DISTINCT_REVIEWS_SQL),
    (rt.word_count_job, rt.WORD_COUNT_SQL),
    (rt.word_count_filtered_job, rt.WORD_COUNT_FILTERED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_medallion_matches_sql(spark, sf_dir, odd_dir, job, sql, which):
    root = sf_dir if which == "sf" else odd_dir
    assert_matches_sql(job(spark, root), sql, root)


AUDITS = [
    (m.host_name_variants_job, q.HOST_NAME_VARIANTS_SQL),
    (m.review_ingestion_lag_job, q.REVIEW_INGESTION_LAG_SQL),
]


@pytest.mark.parametrize("job,sql", AUDITS, ids=[c[0].__name__ for c in AUDITS])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_audits_match_sql(spark, sf_dir, odd_dir, job, sql, which):
    root = sf_dir if which == "sf" else odd_dir
    assert_matches_sql(job(spark, root), sql, root)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_rescrape_conflicts_keys(spark, sf_dir, odd_dir, which):
    # The latest price is open when two scrapes share a landing time; compare the rest.
    root = sf_dir if which == "sf" else odd_dir
    out = m.calendar_rescrape_conflicts_job(spark, root).drop("latest_price")
    sql = ("SELECT listing_id, date, scrapes, distinct_prices FROM ("
           + q.CALENDAR_RESCRAPE_CONFLICTS_SQL + ")")
    assert_matches_sql(out, sql, root)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_listing_history_matches_sql(spark, sf_dir, odd_dir, which):
    root = sf_dir if which == "sf" else odd_dir
    assert_matches_sql(m.listing_history_scd2_job(spark, root), q.LISTING_HISTORY_SCD2_SQL, root)
