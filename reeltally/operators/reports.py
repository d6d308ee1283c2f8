"""Best-movie reports and listings built from the silver layer.

A NaN mean ranks highest and a null mean lowest. There is no minimum number of ratings. Ties are
broken by the lowest movie id to keep reports deterministic.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, desc, lit

from reeltally.operators.ranking import top_n_per_group, top_n_rows

# Genres with a dedicated report.
FEATURED_GENRES = ("Action", "Romance")

WINNER_COLUMNS = ("movie_name", "rating_avg", "rating_count")


@dataclass(frozen=True)
class RankingRule:
    """The columns to rank movies by, and whether a null year is ranked as its own group."""

    merits: tuple[str, ...]
    ranks_unknown_year: bool

    def order(self) -> list[Column]:
        """Return the sort keys that put the best movie first."""
        return [*map(desc, self.merits), col("movie_id").try_cast("bigint")]


MEAN_THEN_COUNT = RankingRule(("rating_avg", "rating_count"), ranks_unknown_year=False)
MEAN_ONLY = RankingRule(("rating_avg",), ranks_unknown_year=True)


def get_best_movies(
    silver: DataFrame, keys: Sequence[str], ranking: RankingRule
) -> DataFrame:
    """Return the best movie in each group of silver rows, unsorted."""
    if "year" in keys and not ranking.ranks_unknown_year:
        silver = silver.filter("year IS NOT NULL")
    return top_n_per_group(silver, keys, ranking.order()).select(*keys, *WINNER_COLUMNS)


def get_best_per_year(
    silver: DataFrame, genre: str | None = None, ranking: RankingRule = MEAN_THEN_COUNT
) -> DataFrame:
    """Return the best movie per release year, latest first, optionally within one ``genre``."""
    if genre is not None:
        silver = silver.filter(col("genre") == genre)
    return get_best_movies(silver, ["year"], ranking).orderBy(desc("year"))


def get_best_per_genre(
    silver: DataFrame, ranking: RankingRule = MEAN_THEN_COUNT
) -> DataFrame:
    """Return the best movie per genre, sorted by genre; movies without a year are eligible."""
    return get_best_movies(silver, ["genre"], ranking).orderBy("genre")


def get_best_per_genre_and_year(
    silver: DataFrame, ranking: RankingRule = MEAN_THEN_COUNT
) -> DataFrame:
    """Return the best movie per genre and release year."""
    return get_best_movies(silver, ["genre", "year"], ranking)


def sanitize_view_name(name: str) -> str:
    """Replace characters that would need quoting in SQL with underscores."""
    return re.sub(r"\W", "_", name)


def build_report_names(genres: Sequence[str]) -> dict[str, str]:
    """Map report names to genres, raising ``ValueError`` if report or view names collide."""
    used_names = {"year", "genre"}
    for genre in dict.fromkeys(genres):
        if (name := sanitize_view_name(genre.lower())) in used_names:
            raise ValueError(
                f"the report on {genre!r} would take another's name, {name!r}"
            )
        used_names.add(name)
    return {genre.lower(): genre for genre in genres}


def build_best_movie_reports(
    silver: DataFrame, ranking: RankingRule, genres: Sequence[str] = FEATURED_GENRES
) -> dict[str, DataFrame]:
    """Build the 'year' and 'genre' reports and a yearly one for each of ``genres``, by name."""
    report_genres = build_report_names(genres)
    return {
        "year": get_best_per_year(silver, ranking=ranking),
        "genre": get_best_per_genre(silver, ranking),
        **{
            name: get_best_per_year(silver, genre, ranking)
            for name, genre in report_genres.items()
        },
    }


def union_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the reports, casting each one's grouping key (its first column) to a string."""
    labelled = [
        report.select(
            lit(name).alias("report"),
            report[0].cast("string").alias("group_value"),
            *WINNER_COLUMNS,
        )
        for name, report in reports.items()
    ]
    return reduce(DataFrame.unionByName, labelled)


def listing_order(key: str) -> list[Column]:
    """Return a listing's sort keys: ``key`` ascending with nulls first, then mean descending."""
    return [asc(key), *MEAN_ONLY.order()]


def build_listing(silver: DataFrame, key: str, length: int = 10) -> DataFrame:
    """Return the top silver rows by ``key`` (year or genre); a movie appears once per genre row."""
    top_rows = top_n_rows(silver, listing_order(key), length)
    return top_rows.select("position", key, "movie_name", "rating_avg")


def build_genre_listings(
    silver: DataFrame, genres: Sequence[str] = FEATURED_GENRES, length: int = 10
) -> DataFrame:
    """Return the first ``length`` silver rows by year for each of ``genres``."""
    filtered = silver.filter(col("genre").isin(*genres))
    top_rows = top_n_per_group(filtered, ["genre"], listing_order("year"), length)
    return top_rows.select("genre", "position", "year", "movie_name", "rating_avg")
