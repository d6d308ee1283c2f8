"""Movie rankings: tied winners, top-N lists, per-genre ranks and historical leaders.

``rated`` is the output of :func:`reeltally.operators.silver.build_rated_movies` and ``valid`` is
the output of :func:`reeltally.operators.ratings.get_valid_ratings`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    lead,
    lit,
    struct,
)

from reeltally.operators.catalogue import join_genres, parse_catalogue
from reeltally.operators.ranking import top_n_per_group, top_n_rows
from reeltally.operators.ratings import (
    compute_rating_totals,
    cast_events,
    cast_ratings,
    with_rating_avg,
)
from reeltally.operators.reports import MEAN_THEN_COUNT, WINNER_COLUMNS
from reeltally.operators.running import with_preceding_sum
from reeltally.operators.silver import join_rating_stats, explode_genre_list
from reeltally.sources.workspace import materialize

_RANKING_COLUMNS = MEAN_THEN_COUNT.merits


def _ranking_order() -> list[Column]:
    return [desc(column) for column in _RANKING_COLUMNS]


def find_tied_winners(rated: DataFrame) -> DataFrame:
    """Return every movie ranked first in its release year, with the number of tied winners."""
    movies_with_year = materialize(rated.filter("year IS NOT NULL").drop("genres"))
    ties = movies_with_year.groupBy("year", *_RANKING_COLUMNS).agg(
        count("*").alias("winner_count")
    )
    # A struct join key lets null averages match. Four-digit years bound the broadcast size.
    tie_key = struct("year", *_RANKING_COLUMNS)
    top_ties = top_n_per_group(ties, ["year"], _ranking_order()).select(
        tie_key.alias("best"), "winner_count"
    )
    return movies_with_year.join(broadcast(top_ties), tie_key == col("best")).select(
        "year", "movie_id", *WINNER_COLUMNS, "winner_count"
    )


def get_top_movies_per_genre(
    rated: DataFrame, length: int = 10, min_ratings: int = 10
) -> DataFrame:
    """Return each genre's top ``length`` movies with at least ``min_ratings`` ratings."""
    candidates = explode_genre_list(
        rated.filter(col("rating_count") >= min_ratings), distinct=True
    )
    return top_n_per_group(
        candidates, ["genre"], MEAN_THEN_COUNT.order(), length
    ).select("genre", "position", "movie_id", *WINNER_COLUMNS)


def with_weighted_score(totals: DataFrame, prior_weight: float = 25) -> DataFrame:
    """Add ``score``, a Bayesian average with ``prior_weight`` extra ratings at the global mean."""
    global_avg = totals.selectExpr("sum(rating_sum) / sum(rating_count)").scalar()
    score = (col("rating_sum") + global_avg * prior_weight) / (
        col("rating_count") + prior_weight
    )
    return totals.withColumn("score", score)


def rank_by_weighted_score(
    movies: DataFrame, valid: DataFrame, length: int = 250, prior_weight: float = 25
) -> DataFrame:
    """Return the top movies by average, shrunk toward the global mean when ratings are few."""
    totals = with_weighted_score(
        materialize(compute_rating_totals(valid, "movie_id")), prior_weight
    )
    scored = with_rating_avg(totals).join(parse_catalogue(movies), "movie_id")
    return (
        top_n_rows(scored, [desc("score"), "movie_id"], length)
        .withColumnRenamed("title", "movie_name")
        .select("position", "movie_id", *WINNER_COLUMNS, "score")
    )


def find_year_end_leaders(
    movies: DataFrame, yearly_totals: DataFrame, min_ratings: int = 10
) -> DataFrame:
    """Return each genre's top movie as of the end of every year that has any ratings.

    ``yearly_totals`` holds rating totals per ``movie_id`` and ``rated_year``.
    """
    yearly_totals = materialize(yearly_totals)
    # Valid timestamps span 130 years, which bounds this array and each movie's window.
    all_years = yearly_totals.select(collect_set("rated_year")).scalar()
    movie_window = Window.partitionBy("movie_id").orderBy("rated_year")
    running_totals = yearly_totals.select(
        "movie_id",
        "rated_year",
        lead("rated_year").over(movie_window).alias("next_year"),
        F.sum("rating_count").over(movie_window).alias("rating_count"),
        F.sum("rating_sum").over(movie_window).alias("rating_sum"),
    ).filter(col("rating_count") >= min_ratings)
    effective_years = (
        "filter(years, y -> y >= rated_year AND (next_year IS NULL OR y < next_year))"
    )
    # A running total is valid until the movie is rated again. Among rows with the same validity
    # interval, only the top one can lead in any of its years, so drop the rest before exploding.
    interval_leaders = top_n_per_group(
        join_genres(with_rating_avg(running_totals), movies),
        ["genre", "rated_year", "next_year"],
        MEAN_THEN_COUNT.order(),
    )
    candidates = interval_leaders.withColumn("years", all_years).withColumn(
        "as_of_year", explode(expr(effective_years))
    )
    return top_n_per_group(
        candidates, ["as_of_year", "genre"], MEAN_THEN_COUNT.order()
    ).select("as_of_year", "genre", "movie_id", *_RANKING_COLUMNS)


def rank_movies_within_genres(rated: DataFrame) -> DataFrame:
    """Rank every movie in each of its genres, both overall and within its release year.

    Tied movies share a rank, so ranks are computed once per tie group and then joined back.
    """
    movie_genres = materialize(
        explode_genre_list(rated.drop("movie_name"), distinct=True)
    )
    # Each row counts toward its genre's overall ranking (null year) and, if it has a release
    # year, toward that year's ranking.
    ranking_years = expr("explode(array_distinct(array(NULL, year)))")
    ties = (
        movie_genres.withColumn("year", ranking_years)
        .groupBy("genre", "year", *_RANKING_COLUMNS)
        .count()
    )
    tie_key = struct("genre", "year", *_RANKING_COLUMNS)
    ranks = materialize(
        with_preceding_sum(
            ties, "ahead", "count", ["genre", "year"], _ranking_order()
        ).select(tie_key.alias("tie"), expr("ahead + 1 AS place"))
    )
    genre_sizes = materialize(
        movie_genres.groupBy("genre").agg(count("*").alias("genre_size"))
    )
    return (
        movie_genres.withColumns(
            {
                "year_tie": tie_key,
                "genre_tie": tie_key.withField("year", lit(None).cast("int")),
            }
        )
        .join(ranks.toDF("genre_tie", "genre_place"), "genre_tie")
        .join(ranks.toDF("year_tie", "year_place"), "year_tie")
        .join(genre_sizes, "genre")
        .withColumn("year_place", expr("if(year IS NULL, NULL, year_place)"))
        .select("movie_id", "genre", "year", "genre_place", "genre_size", "year_place")
    )


def find_winner_changes(
    movies: DataFrame, ratings: DataFrame, feed: DataFrame
) -> DataFrame:
    """Return each (genre, year) whose top movie changes when the feed's ratings are included."""
    export_ratings = cast_ratings(ratings).selectExpr(
        "movie_id", "rating", "true AS exported"
    )
    feed_ratings = (
        cast_events(feed)
        .distinct()
        .selectExpr("movie_id", "rating", "false AS exported")
    )
    stats = (
        export_ratings.unionByName(feed_ratings)
        .groupBy("movie_id")
        .agg(
            expr("bool_or(exported) AS was_rated"),
            expr("avg(rating) FILTER (WHERE exported) AS old_avg"),
            expr("count(rating) FILTER (WHERE exported) AS old_count"),
            expr("avg(rating) AS new_avg"),
            expr("count(rating) AS new_count"),
        )
    )
    # The max struct is the winner; the bitwise NOT breaks ties in favour of the lowest movie_id.
    winners = (
        explode_genre_list(
            join_rating_stats(parse_catalogue(movies), stats).filter("year IS NOT NULL")
        )
        .groupBy("genre", "year")
        .agg(
            expr(
                "max(if(was_rated, struct(old_avg, old_count, ~movie_id AS id), NULL)) AS old"
            ),
            expr("max(struct(new_avg, new_count, ~movie_id AS id)) AS new"),
        )
    )
    return winners.filter("old.id IS DISTINCT FROM new.id").selectExpr(
        "genre",
        "year",
        "~old.id AS old_movie_id",
        "~new.id AS new_movie_id",
        "old.old_avg",
        "new.new_avg",
    )
