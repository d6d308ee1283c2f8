"""Normalize genre lists so variants such as 'drama' and ' Drama' are not ranked separately."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_list,
    count,
    explode,
    expr,
    lower,
    posexplode,
    sort_array,
    struct,
    trim,
)

from reeltally.functions.genres import UNCLASSIFIED, split_distinct_genres
from reeltally.operators.catalogue import parse_catalogue
from reeltally.sources.workspace import materialize


def build_canonical_genre_map(movies: DataFrame) -> DataFrame:
    """Map each ``label`` in use to its canonical ``genre``.

    Labels that differ only in case or surrounding spaces map to the spelling used by the most
    movies. Blank labels and the placeholder for unclassified movies are excluded.
    """
    label_counts = materialize(
        movies.select(explode(split_distinct_genres("genres")).alias("label"))
        .groupBy("label")
        .agg(count("*").alias("uses"))
        .withColumn("plain", lower(trim("label")))
        .filter(~col("plain").isin("", UNCLASSIFIED))
    )
    most_common_label = expr("trim(min_by(label, struct(-uses, label))) AS genre")
    canonical_genres = label_counts.groupBy("plain").agg(most_common_label)
    return label_counts.join(canonical_genres, "plain").select("label", "genre")


def repair_genres(movies: DataFrame) -> DataFrame:
    """Return the movies whose genre list needs repair, along with the ``repaired`` list.

    A repaired list is deduplicated, uses canonical spellings and keeps its original order; it is
    null if no genres remain. Each distinct list is repaired once and joined back to its movies.
    """
    movie_genres = (
        parse_catalogue(movies)
        .select("movie_id", "genres")
        .filter("genres IS NOT NULL")
    )
    ordered_genres = sort_array(collect_list(struct("index", "genre")))["genre"]
    repairs = (
        movie_genres.select("genres")
        .distinct()
        .select(
            "genres",
            posexplode(split_distinct_genres("genres")).alias("index", "label"),
        )
        .join(materialize(build_canonical_genre_map(movies)), "label")
        .groupBy("genres")
        .agg(array_join(array_distinct(ordered_genres), "|").alias("repaired"))
    )
    return (
        movie_genres.join(materialize(repairs), "genres", "left")
        .filter("repaired IS DISTINCT FROM genres")
        .select("movie_id", "genres", "repaired")
    )
