"""Compare each streaming job with its batch equivalent under out-of-order input and restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    count_distinct,
    desc,
    expr,
    row_number,
    session_window,
    timestamp_seconds,
    window,
)

from reeltally.functions.times import SECONDS_PER_DAY, to_utc_date
from reeltally.operators.catalogue import join_genres
from reeltally.operators.ratings import get_valid_ratings
from reeltally.operators.reports import get_best_per_genre
from reeltally.operators.silver import build_typed_silver
from reeltally.sources.schemas import RATING_FEED, RATINGS
from reeltally.sources.tables import RawTables
from reeltally.streaming.ingest import FeedIngest
from reeltally.streaming.sessions import RatingSessions
from reeltally.streaming.silver import GenreLeaderboard, LiveSilver
from reeltally.streaming.statistics import CurrentStats, DailyGenreStats, TrendingMovies
from tests.awkward import BASE_TIMESTAMP, generate_edge_case_rows, write_rows
from tests.support import (
    assert_same_rows,
    make_movies_df,
    collect_rows,
    temporarily_corrupt,
)

DELAY_SQL = "unix_seconds(received_at) - rated_ts"


@pytest.fixture
def tables(spark, awkward_dir):
    return RawTables(spark, awkward_dir)


@pytest.fixture
def events(tables):
    return get_valid_ratings(tables.rating_feed.distinct(), "event_id", "received_at")


@pytest.fixture
def state(tmp_path):
    return str(tmp_path / "state")


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes any given rows to a new file and processes pending input."""
    input_dir = tmp_path / "inbox"

    def run(job, rows=None):
        if rows is not None:
            write_rows(
                input_dir / f"{len(list(input_dir.glob('*')))}.parquet",
                job.input_schema,
                rows,
            )
        return job.catch_up(job.arrivals(str(input_dir), files_per_batch=1))

    return run


@pytest.fixture
def rough_ride(deliver, stop_before):
    """Return a function that streams shuffled rows in three files, injecting failures in the second."""

    def run(job, failure_points, table_name="rating_feed"):
        rows = generate_edge_case_rows()[table_name]
        random.Random(5).shuffle(rows)
        deliver(job, rows[0::3])
        for attempt, failure_point in enumerate(failure_points):
            stop_before(failure_point)
            with pytest.raises(StreamingQueryException, match="Stopped"):
                deliver(job, None if attempt else rows[1::3])
        return deliver(job, rows[2::3])

    return run


def test_live_silver_matches_batch(spark, state, tables, rough_ride):
    silver_df = rough_ride(
        LiveSilver(spark, state, tables.movies), ["stats", "silver"], "ratings"
    )
    assert_same_rows(silver_df, build_typed_silver(tables.movies, tables.ratings))


def test_genre_leaderboard_matches_batch(spark, state, tables, rough_ride):
    job = GenreLeaderboard(spark, state)
    job.load(tables.movies, tables.ratings)
    all_ratings_df = tables.ratings.union(
        tables.rating_feed.distinct().drop("event_id", "received_at")
    )
    expected_df = get_best_per_genre(build_typed_silver(tables.movies, all_ratings_df))
    assert_same_rows(rough_ride(job, ["totals", "board"]), expected_df)


def test_leaderboard_promotes_unchanged_movie_when_leader_rating_drops(
    spark, state, deliver
):
    job = GenreLeaderboard(spark, state)
    ratings_df = spark.createDataFrame(
        [("1", "1", "5", "1"), ("1", "2", "4", "1")], RATINGS
    )
    job.load(
        make_movies_df(spark, [(1, "Leader", "A"), (2, "Second", "A")]), ratings_df
    )
    assert collect_rows(job.read()) == [("A", "Leader", 5.0, 1)]
    assert collect_rows(deliver(job, [(1, BASE_TIMESTAMP, "2", "1", "1", "2")])) == [
        ("A", "Second", 4.0, 1)
    ]


def test_feed_ingest_matches_batch(spark, state, tables, events, rough_ride):
    job = FeedIngest(spark, state)
    ingested_df = rough_ride(job, ["events"])
    assert_same_rows(
        ingested_df.select("event_id"), tables.rating_feed.select("event_id").distinct()
    )
    status_sql = (
        f"if({DELAY_SQL} < 0, 'ahead', if({DELAY_SQL} > 86400, 'late', 'on_time'))"
    )
    assert_same_rows(
        job.events.read().select("event_id", "rating", "delay_seconds", "status"),
        events.selectExpr("event_id", "rating", DELAY_SQL, status_sql),
    )
    invalid_df = tables.rating_feed.distinct().join(events, "event_id", "left_anti")
    assert_same_rows(
        job.quarantine.read().select("event_id", "raw.*"),
        invalid_df.drop("received_at"),
    )


def test_current_stats_match_batch(spark, state, events, rough_ride):
    expected_df = (
        events.groupBy("user_id", "movie_id")
        .agg(
            expr("max_by(rating, struct(rated_ts, event_id)) AS stars"),
            expr("count(*) AS n"),
        )
        .groupBy("movie_id")
        .agg(count("*"), avg("stars"), expr("sum(n - 1)"))
    )
    actual_df = rough_ride(CurrentStats(spark, state), ["events", "current", "totals"])
    assert_same_rows(actual_df, expected_df)


def test_daily_genre_stats_match_batch(spark, state, tables, events, rough_ride):
    job = DailyGenreStats(spark, state, tables.movies)
    expected_df = (
        join_genres(events.filter(f"{DELAY_SQL} <= 86400"), tables.movies)
        .groupBy(to_utc_date("rated_ts"), "genre")
        .agg(count("*"), avg("rating"))
    )
    assert_same_rows(rough_ride(job, ["events", "days"]), expected_df)
    late_df = events.filter(f"{DELAY_SQL} > 86400")
    assert_same_rows(job.late.read().select("event_id"), late_df.select("event_id"))


def test_trending_movies_match_batch(spark, state, events, rough_ride):
    position = row_number().over(
        Window.partitionBy("window").orderBy(desc("n"), "movie_id")
    )
    expected_df = (
        events.groupBy(window("received_at", "24 hours", "6 hours"), "movie_id")
        .agg(count("*").alias("n"), avg("rating").alias("mean"))
        .select("window.start", position.alias("position"), "movie_id", "n", "mean")
        .filter("position <= 5")
    )
    assert_same_rows(
        rough_ride(TrendingMovies(spark, state), ["counts", "lists"]), expected_df
    )


def test_rating_sessions_match_batch(spark, state, events, rough_ride):
    expected_df = (
        events.withColumn("at", timestamp_seconds("rated_ts"))
        .groupBy("user_id", session_window("at", "1800500 milliseconds"))
        .agg(
            F.min("at"),
            F.max("at"),
            count("*"),
            count_distinct("movie_id"),
            avg("rating"),
        )
        .drop("session_window")
    )
    assert_same_rows(
        rough_ride(RatingSessions(spark, state), ["events", "sessions"]), expected_df
    )


def make_events_at(*timestamps):
    return [(ts, BASE_TIMESTAMP, "1", "7", "4", str(ts)) for ts in timestamps]


def test_late_event_prunes_unaffected_day_partitions(spark, state, deliver, tmp_path):
    job = RatingSessions(spark, state)
    deliver(
        job,
        make_events_at(
            *range(SECONDS_PER_DAY, 4 * SECONDS_PER_DAY, 1_700),
            10 * SECONDS_PER_DAY,
            11 * SECONDS_PER_DAY,
        ),
    )
    with temporarily_corrupt(tmp_path.glob("state/*/*/part=1?_0/*.parquet")):
        job.process(
            "late",
            spark.createDataFrame(
                make_events_at(4 * SECONDS_PER_DAY + 5, 20 * SECONDS_PER_DAY),
                RATING_FEED,
            ),
        )
    assert_same_rows(job.read().select("rating_count"), [(154,), (1,), (1,), (1,)])


def test_late_event_merges_two_sessions(spark, state, deliver):
    job = RatingSessions(spark, state)
    assert deliver(job, make_events_at(1_000, 4_600, 6_401)).count() == 3
    assert deliver(job, []).count() == 3
    sessions_df = deliver(job, make_events_at(2_800, 1_000))
    assert_same_rows(
        sessions_df.select("rating_count", "movie_count"), [(3, 1), (1, 1)]
    )


def test_cli_runs_streaming_jobs(main, awkward_dir, tmp_path, capsys):
    input_dir = tmp_path / "inbox"
    write_rows(
        input_dir / "0.parquet", RATING_FEED, generate_edge_case_rows()["rating_feed"]
    )
    for job_name, expected in {"ingest": "|on_time", "silver": "|Film "}.items():
        output_dir = str(tmp_path / job_name)
        main(
            [
                "stream",
                job_name,
                "--arrivals",
                str(input_dir),
                "--data",
                awkward_dir,
                "--output",
                output_dir,
            ]
        )
        assert expected in capsys.readouterr().out
