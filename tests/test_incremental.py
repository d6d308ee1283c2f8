"""Tests for incremental tables with late-arriving changes, replayed batches and interruptions."""

from datetime import timedelta

import pytest

from reeltally.jobs.incremental import (
    CurrentRatings,
    IncrementalSilver,
    StoredCatalogue,
)
from reeltally.plans.updates import REFRESHED_SILVER_SQL, silver_incremental_refresh
from reeltally.sources.schemas import MOVIE_CHANGES, RATING_FEED, RATINGS
from reeltally.sources.tables import RawTables
from tests.awkward import BASE_TIMESTAMP, generate_edge_case_rows, write_tables
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    make_movies_df,
    collect_rows,
)


def test_late_change_does_not_overwrite_newer_change(spark, tmp_path):
    def make_changes_df(*changes):
        rows = [
            (change_id, BASE_TIMESTAMP + timedelta(days=day), *rest, None)
            for change_id, day, *rest in changes
        ]
        return spark.createDataFrame(rows, MOVIE_CHANGES)

    catalogue = StoredCatalogue(spark, str(tmp_path))
    catalogue.load(
        make_movies_df(spark, [(1, "One", "A"), (2, "Two", "A"), (3, "Three", "A")])
    )
    first_batch = make_changes_df(
        (1, 5, "delete", "1", None), (2, 5, "upsert", "02", "New")
    )
    catalogue.apply("first", first_batch)
    catalogue.apply(
        "late",
        make_changes_df((3, 4, "upsert", "1", "Back"), (4, 4, "delete", "2", None)),
    )
    assert_same_rows(catalogue.read(), [(2, "New", None, 2), (3, "Three", "A", None)])
    catalogue.apply("return", make_changes_df((5, 5, "upsert", "1", "Again")))
    catalogue.apply("first-resent", first_batch)
    assert (1, "Again", None, 5) in collect_rows(catalogue.read())


def test_current_ratings_breaks_timestamp_ties(spark, tmp_path):
    def make_feed_df(*events):
        return spark.createDataFrame(
            [(event_id, BASE_TIMESTAMP, *rest) for event_id, *rest in events],
            RATING_FEED,
        )

    exported_rows = [
        ("1", movie, rating, "100") for movie in "123" for rating in ("2", "4.5", "3")
    ]
    current_ratings = CurrentRatings(spark, str(tmp_path))
    current_ratings.load(
        spark.createDataFrame([*exported_rows, ("1", "1", "5", "99")], RATINGS)
    )
    current_ratings.apply(
        "a", make_feed_df((-8, "1", "2", "1", "100"), (9, "1", "3", "1", "99"))
    )
    current_ratings.apply("b", make_feed_df((-9, "1", "2", "5", "100")))
    assert_same_rows(
        current_ratings.read().select("movie_id", "rating", "event_id"),
        [(1, 4.5, None), (2, 1.0, -8), (3, 4.5, None)],
    )


def test_refresh_is_atomic_and_idempotent_without_original_export(
    spark, awkward_dir, tmp_path, stop_before
):
    export = RawTables(
        spark, write_tables(tmp_path / "export", generate_edge_case_rows())
    )
    silver = IncrementalSilver(spark, str(tmp_path / "state"))
    silver.load(export.movies, export.ratings)
    write_tables(tmp_path / "export", {})
    initial_rows = collect_rows(silver.read())
    updates = RawTables(spark, awkward_dir)
    for table in ("events", "totals", "silver"):
        stop_before(table)
        with pytest.raises(Stopped):
            silver.refresh("january", updates.rating_feed, updates.movie_changes)
        assert_same_rows(silver.read(), initial_rows)
    for batch in ("january", "january", "january-resent"):
        silver.refresh(batch, updates.rating_feed, updates.movie_changes)
        assert_matches_sql(silver.read(), REFRESHED_SILVER_SQL, awkward_dir)


@pytest.mark.parametrize("table", ["events", "catalogue", "totals", "silver"])
def test_interrupted_refresh_resumes_with_new_batch_names_and_larger_backlog(
    spark, awkward_dir, tmp_path, stop_before, table
):
    rows = generate_edge_case_rows()
    state_dir = str(tmp_path / "state")
    partial_rows = rows | {
        name: rows[name][::2] for name in ("rating_feed", "movie_changes")
    }
    partial_tables = RawTables(spark, write_tables(tmp_path / "earlier", partial_rows))
    IncrementalSilver(spark, state_dir).load(
        partial_tables.movies, partial_tables.ratings
    )
    stop_before(table)
    with pytest.raises(Stopped):
        silver_incremental_refresh(spark, partial_tables.data_dir, state_dir, batches=2)
    resumed = silver_incremental_refresh(spark, awkward_dir, state_dir, batches=1)
    assert_matches_sql(resumed, REFRESHED_SILVER_SQL, awkward_dir)


def test_refresh_from_cli(spark, main, awkward_dir, tmp_path):
    common_args = ["refresh", "--data", awkward_dir, "--output", str(tmp_path)]
    main([*common_args, "--batch", "a", "--feed", f"{awkward_dir}/rating_feed.parquet"])
    main(
        [
            *common_args,
            "--batch",
            "b",
            "--changes",
            f"{awkward_dir}/movie_changes.parquet",
        ]
    )
    silver = IncrementalSilver(spark, str(tmp_path)).read()
    assert_matches_sql(silver, REFRESHED_SILVER_SQL, awkward_dir)
