"""Ingestion jobs for external CSV files that may contain malformed lines."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, timestamp_seconds

from reeltally.functions.cells import parse_id, parse_rating, parse_epoch_seconds
from reeltally.operators.csv_lines import (
    get_malformed_lines,
    summarize_files,
    parse_lines,
)
from reeltally.operators.silver import build_typed_silver
from reeltally.session import run_concurrently
from reeltally.sources.batches import BatchStore, Commit
from reeltally.sources.csv_files import read_lines
from reeltally.sources.schemas import CSV_LINES, MOVIE_HEADER, RATING_HEADER
from reeltally.sources.tables import store
from reeltally.sources.workspace import materialize, collect_metrics

log = logging.getLogger(__name__)

_FILES_SCHEMA = "file_name string, line_count bigint, header string, header_ok boolean"
_RATINGS_SCHEMA = (
    "file_name string, line_no bigint, line_id bigint, status string, "
    "user_id bigint, movie_id bigint, rating float, rated_at timestamp"
)


def build_silver_from_delivery(
    spark: SparkSession, movies_dir: str, ratings_dir: str, output: str
) -> DataFrame:
    """Build ``<output>/silver`` from two directories of CSV files and return it.

    Lines with malformed quoting are written to ``<output>/quarantine`` with their file name, line
    number and text. They have no parsed ID, so they never reach the silver table. A rerun
    overwrites both tables.
    """
    movie_lines, rating_lines = run_concurrently(
        spark,
        lambda: read_lines(spark, movies_dir),
        lambda: read_lines(spark, ratings_dir),
    )
    movies = parse_lines(movie_lines, MOVIE_HEADER)
    ratings = parse_lines(rating_lines, RATING_HEADER)
    malformed_lines = get_malformed_lines(movie_lines.unionByName(rating_lines)).drop(
        "line_id"
    )
    silver, _ = run_concurrently(
        spark,
        lambda: store(build_typed_silver(movies, ratings), f"{output}/silver"),
        lambda: store(malformed_lines, f"{output}/quarantine"),
    )
    return silver


class RatingFileLoader:
    """Loads ratings files into a typed table, processing each file exactly once.

    Each load commits its rows, quarantined lines and file manifest atomically, so an
    interrupted load exposes no partial results and is safe to retry.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = BatchStore(spark, path)

    def load(self, lines: DataFrame) -> None:
        """Load files that have not been loaded yet. ``lines`` must contain complete files."""
        loaded_files = self.files()
        incoming_files = summarize_files(lines, RATING_HEADER)
        new_files = materialize(
            incoming_files.join(loaded_files, "file_name", "left_anti")
        )
        counts = collect_metrics(
            new_files, new=count("*"), odd=count_if(~col("header_ok"))
        )
        if counts["odd"]:
            log.warning(
                "%(odd)d of %(new)d new files have an unexpected header", counts
            )
        if counts["new"]:
            new_lines = lines.join(loaded_files, "file_name", "left_anti")
            batch_id = f"load.{len(self._folder.commits())}"
            self._folder.write_once(
                batch_id, lambda commit: self._write(commit, new_files, new_lines)
            )

    def ratings(self) -> DataFrame:
        """Return every loaded line with its source location, status and parsed values."""
        return self._table("ratings", _RATINGS_SCHEMA)

    def quarantine(self) -> DataFrame:
        """Return the raw lines that have malformed quoting."""
        return self._table("quarantine", CSV_LINES)

    def files(self) -> DataFrame:
        """Return the loaded files with their line counts and headers."""
        return self._table("files", _FILES_SCHEMA)

    def unexpected_headers(self) -> DataFrame:
        """Return the loaded files whose first line is not the expected ratings header."""
        return self.files().filter("NOT header_ok").select("file_name", "header")

    def _table(self, name: str, schema: str) -> DataFrame:
        return self._folder.scan(schema, self._folder.commits(), name)

    def _write(self, commit: Commit, files: DataFrame, lines: DataFrame) -> None:
        ratings = parse_lines(lines, RATING_HEADER).select(
            "file_name",
            "line_no",
            "line_id",
            "status",
            parse_id("userid").alias("user_id"),
            parse_id("movieid").alias("movie_id"),
            parse_rating("rating").alias("rating"),
            timestamp_seconds(parse_epoch_seconds("rated_ts")).alias("rated_at"),
        )
        run_concurrently(
            self._spark,
            lambda: ratings.write.parquet(f"{commit.folder}/ratings"),
            lambda: get_malformed_lines(lines).write.parquet(
                f"{commit.folder}/quarantine"
            ),
            lambda: files.write.parquet(f"{commit.folder}/files"),
        )
