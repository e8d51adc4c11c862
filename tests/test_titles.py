from __future__ import annotations

import pytest
from oracle import assert_matches_sql, duckdb_connection, rows_of

from quarry.plans import titles as t

CASES = [
    (t.enrich_titles_job, t.ENRICH_TITLES_SQL),
    (t.prepare_titles_job, t.PREPARE_TITLES_SQL),
    (t.classify_titles_job, t.CLASSIFY_TITLES_SQL),
    (t.clean_titles_job, t.CLEAN_TITLES_SQL),
    (t.top_genres_job, t.TOP_GENRES_SQL),
    (t.top_countries_job, t.TOP_COUNTRIES_SQL),
    (t.decade_trends_job, t.DECADE_TRENDS_SQL),
    (t.duration_stats_job, t.DURATION_STATS_SQL),
    (t.rating_distribution_job, t.RATING_DISTRIBUTION_SQL),
    (t.mature_content_profile_job, t.MATURE_CONTENT_PROFILE_SQL),
    (t.country_genre_mix_job, t.COUNTRY_GENRE_MIX_SQL),
    (t.title_genres_job, t.TITLE_GENRES_SQL),
    (t.genre_rankings_job, t.GENRE_RANKINGS_SQL),
    (t.genre_profile_job, t.GENRE_PROFILE_SQL),
    (t.tier_profile_job, t.TIER_PROFILE_SQL),
    (t.segment_counts_job, t.SEGMENT_COUNTS_SQL),
    (t.recent_long_titles_job, t.RECENT_LONG_TITLES_SQL),
    (t.age_profile_job, t.AGE_PROFILE_SQL),
    (t.recent_breakdowns_job, t.RECENT_BREAKDOWNS_SQL),
    (t.type_rating_profile_job, t.TYPE_RATING_PROFILE_SQL),
    (t.title_length_profile_job, t.TITLE_LENGTH_PROFILE_SQL),
    (t.rating_lookup_job, t.RATING_LOOKUP_SQL),
    (t.peer_pairs_job, t.PEER_PAIRS_SQL),
    (t.country_stats_attached_job, t.COUNTRY_STATS_ATTACHED_SQL),
    (t.large_country_titles_job, t.LARGE_COUNTRY_TITLES_SQL),
    (t.titles_dataset_summary_job, t.TITLES_DATASET_SUMMARY_SQL),
    (t.titles_range_violations_job, t.TITLES_RANGE_VIOLATIONS_SQL),
    (t.yearly_added_change_job, t.YEARLY_ADDED_CHANGE_SQL),
    (t.cumulative_type_share_job, t.CUMULATIVE_TYPE_SHARE_SQL),
    (t.newest_titles_per_type_job, t.NEWEST_TITLES_PER_TYPE_SQL),
    (t.titles_by_source_job, t.TITLES_BY_SOURCE_SQL),
    (t.type_share_job, t.TYPE_SHARE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_titles_match_sql(spark, sf_dir, odd_dir, job, sql, which):
    root = sf_dir if which == "sf" else odd_dir
    assert_matches_sql(job(spark, root), sql, root, abs_tol=1e-6)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_missing_counts_against_brute_force(spark, sf_dir, odd_dir, which):
    root = sf_dir if which == "sf" else odd_dir
    enriched = t.enrich_titles_job(spark, root)
    got = dict(rows_of(t.titles_missing_counts(enriched)))
    rows = enriched.collect()
    for field in enriched.schema.fields:
        text = field.dataType.simpleString() == "string"
        expected = sum(1 for r in rows if r[field.name] is None or (text and r[field.name] == ""))
        assert got[field.name] == expected, field.name
    assert len(got) == len(enriched.columns)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_dedupe_titles_laws(spark, sf_dir, odd_dir, which):
    root = sf_dir if which == "sf" else odd_dir
    raw = t._titles(spark, root)
    out = t.dedupe_titles(raw)
    got = rows_of(out)
    titles = [r[2] for r in got]
    assert len(titles) == len(set(titles))
    con = duckdb_connection(root)
    distinct_titles = con.execute("SELECT count(DISTINCT coalesce(title, chr(0) || 'null')) FROM titles").fetchone()[0]
    assert len(got) == distinct_titles
    source = set(rows_of(raw.select("show_id", "type", "title", "release_year", "rating")))
    assert set(got) <= source
    again = t.dedupe_titles(raw.distinct())
    assert sorted(r[2] or "" for r in rows_of(again)) == sorted(x or "" for x in titles)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_latest_title_release_keys(spark, sf_dir, odd_dir, which):
    # Rows tied on (title, year, show_id) may differ elsewhere; the choice among them is open.
    root = sf_dir if which == "sf" else odd_dir
    out = t.latest_title_release_job(spark, root).select("title", "release_year", "show_id")
    sql = "SELECT title, release_year, show_id FROM (" + t.LATEST_TITLE_RELEASE_SQL + ")"
    assert_matches_sql(out, sql, root)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_title_relistings(spark, sf_dir, odd_dir, which):
    root = sf_dir if which == "sf" else odd_dir
    assert_matches_sql(t.title_relistings_job(spark, root), t.TITLE_RELISTINGS_SQL, root)
