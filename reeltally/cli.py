"""Run jobs and queries on a movie catalogue and its ratings."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from reeltally.jobs.deliveries import RatingFileLoader, build_silver_from_delivery
from reeltally.jobs.etl import EtlResult, run_text_job, run_typed_job
from reeltally.jobs.incremental import IncrementalSilver
from reeltally.jobs.views import run_views_job
from reeltally.operators.reports import FEATURED_GENRES
from reeltally.plans.index import discover_queries
from reeltally.session import get_spark_session
from reeltally.sources import schemas
from reeltally.sources.csv_files import read_lines
from reeltally.sources.tables import RawTables, store
from reeltally.streaming.ingest import FeedIngest
from reeltally.streaming.job import StreamJob
from reeltally.streaming.sessions import RatingSessions
from reeltally.streaming.silver import GenreLeaderboard, LiveSilver
from reeltally.streaming.statistics import CurrentStats, DailyGenreStats, TrendingMovies

Results = Mapping[str, DataFrame]

_FEED_STREAM_JOBS = {
    "ingest": FeedIngest,
    "current-stats": CurrentStats,
    "trending": TrendingMovies,
    "sessions": RatingSessions,
}
_CATALOGUE_STREAM_JOBS = {"silver": LiveSilver, "daily-genres": DailyGenreStats}


def _get_etl_results(result: EtlResult, args: argparse.Namespace) -> Results:
    tables = {"tables": result.inspect()} if args.inspect else {}
    return (
        tables
        | {f"{name} listing": df for name, df in result.listings.items()}
        | result.reports
    )


def _run_typed_etl(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Build the typed silver table from two CSV inputs and report the top-rated movies."""
    result = run_typed_job(
        spark,
        args.movies,
        args.ratings,
        args.output,
        args.genres,
        multiLine=args.multiline,
    )
    return _get_etl_results(result, args)


def _run_text_etl(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Build the text silver table from two CSV inputs, with listings and top average ratings."""
    result = run_text_job(
        spark,
        args.movies,
        args.ratings,
        args.output,
        args.genres,
        multiLine=args.multiline,
    )
    return _get_etl_results(result, args)


def _run_sql_views(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Create views over two CSV inputs and report the top-rated movies without writing data."""
    result = run_views_job(
        spark, args.movies, args.ratings, args.genres, multiLine=args.multiline
    )
    return (
        {"answer": spark.sql(args.sql)}
        if args.sql
        else {"columns": result.columns, **result.reports}
    )


def _run_delivery(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Build the silver table from two CSV directories and quarantine malformed lines."""
    return {
        "silver": build_silver_from_delivery(
            spark, args.movies, args.ratings, args.output
        )
    }


def _load_ratings(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Append new CSV files from a directory to a typed ratings table."""
    loader = RatingFileLoader(spark, args.output)
    loader.load(read_lines(spark, args.ratings))
    return {
        "unexpected headers": loader.unexpected_headers(),
        "quarantine": loader.quarantine(),
    }


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Merge one batch into the silver table, initializing it from the export on the first run."""
    raw_tables = RawTables(spark, args.data)
    silver = IncrementalSilver(spark, args.output)
    if not silver.is_loaded():
        silver.load(raw_tables.movies, raw_tables.ratings)
    feed = args.feed and spark.read.schema(schemas.RATING_FEED).parquet(args.feed)
    changes = args.changes and spark.read.schema(schemas.MOVIE_CHANGES).parquet(
        args.changes
    )
    silver.refresh(args.batch, feed, changes)
    return {"silver": silver.read()}


def _build_stream_job(spark: SparkSession, args: argparse.Namespace) -> StreamJob:
    if args.job in _FEED_STREAM_JOBS:
        return _FEED_STREAM_JOBS[args.job](spark, args.output)
    if not args.data:
        raise SystemExit(f"the stream {args.job} needs --data")
    raw_tables = RawTables(spark, args.data)
    if args.job in _CATALOGUE_STREAM_JOBS:
        return _CATALOGUE_STREAM_JOBS[args.job](spark, args.output, raw_tables.movies)
    leaderboard = GenreLeaderboard(spark, args.output)
    leaderboard.load(raw_tables.movies, raw_tables.ratings)
    return leaderboard


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Start or resume a streaming job on a directory of incoming Parquet files."""
    job = _build_stream_job(spark, args)
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    job.start(
        job.arrivals(args.arrivals, args.files_per_batch), **trigger
    ).awaitTermination()
    return {args.job: job.read()}


def _run_query(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Run a named query on a directory of Parquet tables."""
    query = discover_queries()[args.name]
    if not args.output:
        return {args.name: query(spark, args.data)}
    options = (
        {"output": args.output}
        if "output" in inspect.signature(query).parameters
        else {}
    )
    return {
        args.name: store(query(spark, args.data, **options), f"{args.output}/result")
    }


_ARGUMENT_HELP = {
    "movies": "catalogue CSV file or folder",
    "ratings": "ratings CSV file or folder",
    "data": "folder of the exported Parquet tables",
    "arrivals": "folder in which Parquet files arrive",
    "output": "folder for the job's tables",
    "batch": "name of the batch; giving a name again changes nothing",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reeltally", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable, *required_args: str
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        sub.set_defaults(action=action)
        for argument in required_args:
            sub.add_argument(
                f"--{argument}", required=True, help=_ARGUMENT_HELP[argument]
            )
        sub.add_argument(
            "--rows", type=int, default=20, help="rows to print of each result"
        )
        return sub

    typed = add_command("typed-etl", _run_typed_etl, "movies", "ratings", "output")
    text = add_command("text-etl", _run_text_etl, "movies", "ratings", "output")
    views = add_command("sql-views", _run_sql_views, "movies", "ratings")
    views.add_argument(
        "--sql", help="a statement to run against the views instead of the reports"
    )
    for sub in (typed, text):
        sub.add_argument(
            "--inspect", action="store_true", help="also show the inputs and silver"
        )
    for sub in (typed, text, views):
        sub.add_argument(
            "--genres", nargs="*", default=FEATURED_GENRES, help="genres to report"
        )
        sub.add_argument(
            "--multiline", action="store_true", help="cells may hold line breaks"
        )

    add_command("delivery", _run_delivery, "movies", "ratings", "output")
    add_command("load-ratings", _load_ratings, "ratings", "output")

    refresh = add_command("refresh", _run_refresh, "data", "output", "batch")
    refresh.add_argument("--feed", help="Parquet rows of the rating feed")
    refresh.add_argument("--changes", help="Parquet rows of the catalogue's change log")

    stream = add_command("stream", _run_stream, "arrivals", "output")
    stream.add_argument(
        "job", choices=[*_FEED_STREAM_JOBS, *_CATALOGUE_STREAM_JOBS, "genre-board"]
    )
    stream.add_argument("--data", help=_ARGUMENT_HELP["data"])
    stream.add_argument(
        "--every", help="keep running with this interval, such as '5 minutes'"
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="limit on the size of a batch"
    )

    query = add_command("query", _run_query, "data")
    queries = discover_queries()
    query.add_argument(
        "name", choices=queries, metavar="NAME", help="one of the queries below"
    )
    query.add_argument(
        "--output", help="folder for the result and any tables the query stores"
    )
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name:28} {query_fn.__doc__}" for name, query_fn in queries.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of each result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("reeltally").setLevel(logging.INFO)
    for name, df in args.action(get_spark_session(), args).items():
        print(name)
        df.show(args.rows, truncate=False)
