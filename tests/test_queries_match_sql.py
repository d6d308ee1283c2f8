"""Tests that each query with reference SQL returns the same columns, types and rows as that SQL."""

import pytest

from reeltally.plans import (
    charts,
    cleaning,
    insights,
    network,
    quality,
    reports,
    silver,
    updates,
)
from reeltally.plans.index import discover_queries
from tests.support import assert_matches_sql, run_duckdb_sql, get_shared_data_dir

REFERENCE_SQL_BY_QUERY = {
    cleaning.typed_ratings: cleaning.TYPED_RATINGS_SQL,
    cleaning.extract_year: cleaning.EXTRACT_YEAR_SQL,
    cleaning.explode_genres: cleaning.EXPLODE_GENRES_SQL,
    cleaning.rating_stats: cleaning.RATING_STATS_SQL,
    cleaning.rating_stats_text: cleaning.RATING_STATS_TEXT_SQL,
    cleaning.movies_csv_scan: cleaning.MOVIES_CSV_SCAN_SQL,
    cleaning.ratings_csv_ingest: cleaning.RATINGS_CSV_INGEST_SQL,
    silver.silver_views_build: silver.SILVER_VIEW_SQL,
    silver.silver_sorted_export: silver.SORTED_SILVER_SQL,
    silver.silver_genre_slice: silver.ACTION_SLICE_SQL,
    reports.best_per_year: reports.BEST_PER_YEAR_SQL,
    reports.best_per_genre: reports.BEST_PER_GENRE_SQL,
    reports.best_action_per_year: reports.BEST_ACTION_SQL,
    reports.best_romance_per_year: reports.BEST_ROMANCE_SQL,
    reports.best_per_genre_and_year: reports.BEST_PER_GENRE_AND_YEAR_SQL,
    reports.view_best_per_year: reports.VIEW_BEST_PER_YEAR_SQL,
    reports.view_best_per_genre: reports.VIEW_BEST_PER_GENRE_SQL,
    reports.view_best_action_per_year: reports.VIEW_BEST_ACTION_SQL,
    reports.view_best_romance_per_year: reports.VIEW_BEST_ROMANCE_SQL,
    reports.text_best_per_year: reports.TEXT_BEST_PER_YEAR_SQL,
    reports.text_best_per_genre: reports.TEXT_BEST_PER_GENRE_SQL,
    reports.text_best_action_per_year: reports.TEXT_BEST_ACTION_SQL,
    reports.text_best_romance_per_year: reports.TEXT_BEST_ROMANCE_SQL,
    reports.list_by_year: reports.LIST_BY_YEAR_SQL,
    reports.list_by_genre: reports.LIST_BY_GENRE_SQL,
    reports.list_genre_by_year: reports.LIST_GENRE_BY_YEAR_SQL,
    quality.silver_coverage: quality.SILVER_COVERAGE_SQL,
    quality.ratings_quarantine: quality.REJECTED_RATINGS_SQL,
    quality.catalogue_audit: quality.CATALOGUE_AUDIT_SQL,
    quality.repair_genre_lists: quality.REPAIRED_GENRES_SQL,
    quality.feed_health: quality.FEED_HEALTH_SQL,
    quality.variant_reconciliation: quality.SILVER_DIFFERENCES_SQL,
    quality.duplicate_titles: quality.DUPLICATE_TITLES_SQL,
    updates.catalogue_upsert: updates.CURRENT_CATALOGUE_SQL,
    updates.ratings_upsert: updates.CURRENT_RATINGS_SQL,
    updates.silver_incremental_refresh: updates.REFRESHED_SILVER_SQL,
    updates.silver_change_set: updates.SILVER_CHANGES_SQL,
    updates.ratings_archive: updates.ARCHIVED_MONTHS_SQL,
    updates.winner_changes: updates.WINNER_CHANGES_SQL,
    updates.catalogue_history: updates.CATALOGUE_HISTORY_SQL,
    updates.feed_catalogue_as_of: updates.FEED_CATALOGUE_AS_OF_SQL,
    charts.tied_winners: charts.TIED_WINNERS_SQL,
    charts.top_ten_per_genre: charts.TOP_TEN_PER_GENRE_SQL,
    charts.weighted_chart: charts.WEIGHTED_CHART_SQL,
    charts.year_end_leaders: charts.YEAR_END_LEADERS_SQL,
    charts.movie_standings: charts.MOVIE_STANDINGS_SQL,
    insights.genre_decade_totals: insights.GENRE_DECADE_TOTALS_SQL,
    insights.genre_pairs: insights.GENRE_PAIRS_SQL,
    insights.monthly_genre_trend: insights.MONTHLY_GENRE_TREND_SQL,
    insights.rating_distribution: insights.RATING_DISTRIBUTION_SQL,
    insights.rating_bursts: insights.RATING_BURSTS_SQL,
    insights.rater_profiles: insights.RATER_PROFILES_SQL,
    insights.rater_retention: insights.RATER_RETENTION_SQL,
    insights.unseen_picks: insights.UNSEEN_PICKS_SQL,
    insights.ratings_with_prior_means: insights.PRIOR_MEANS_SQL,
    network.similar_movies: network.SIMILAR_MOVIES_SQL,
    network.movie_centrality: network.MOVIE_CENTRALITY_SQL,
}


@pytest.mark.parametrize("query", REFERENCE_SQL_BY_QUERY)
def test_query_matches_sql_on_edge_case_tables(spark, awkward_dir, query):
    assert run_duckdb_sql(REFERENCE_SQL_BY_QUERY[query], awkward_dir)[
        1
    ], "the tables do not exercise this query"
    assert_matches_sql(
        query(spark, awkward_dir), REFERENCE_SQL_BY_QUERY[query], awkward_dir
    )


@pytest.mark.parametrize("query", REFERENCE_SQL_BY_QUERY)
def test_query_matches_sql_on_shared_tables(spark, query):
    data_dir = get_shared_data_dir("sf0.001")
    assert_matches_sql(query(spark, data_dir), REFERENCE_SQL_BY_QUERY[query], data_dir)


@pytest.mark.parametrize(
    "name", [name for name in discover_queries() if name != "describe_tables"]
)
def test_query_returns_no_rows_on_empty_tables(spark, empty_dir, name):
    assert discover_queries()[name](spark, empty_dir).collect() == []
