"""Genre prediction from movie titles."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_remove,
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    max_by,
    struct,
)

from reeltally.functions.genres import UNCLASSIFIED, split_distinct_genres
from reeltally.functions.titles import extract_title_words
from reeltally.operators.catalogue import find_new_movies, parse_catalogue
from reeltally.sources.workspace import materialize

# Added to every title, so it predicts the most common genre. Cannot collide with a real word.
_BIAS_TOKEN = ""


def _is_labelled() -> Column:
    return (col("genres") != UNCLASSIFIED).eqNullSafe(True)


def get_movies_to_classify(movies: DataFrame, changes: DataFrame) -> DataFrame:
    """Return unlabelled catalogue movies and all new ones as (movie_id, title, genres, origin)."""
    unlabelled = parse_catalogue(movies).filter(~_is_labelled())
    return unlabelled.withColumn("origin", lit("catalogue")).unionByName(
        find_new_movies(movies, changes).withColumn("origin", lit("new"))
    )


@dataclass(frozen=True)
class GenreSuggester:
    """A decision list classifier that applies a title's highest-confidence word-to-genre rule.

    ``cues`` holds the rules (word, genre, confidence) as a DataFrame, so it scales to any
    vocabulary size. Titles that match no rule get ``default``, the most common genre.
    """

    cues: DataFrame
    default: str | None

    @classmethod
    def fit(cls, movies: DataFrame, smoothing: float = 5.0) -> "GenreSuggester":
        """Fit the decision list on the labelled movies.

        A rule's confidence is the fraction of titles containing the word that have the genre, with
        ``smoothing`` added to the denominator so a rare word cannot outrank a well-supported one.
        """
        labels = array_remove(split_distinct_genres("genres"), "")
        # The extra null genre counts the total number of titles containing each word.
        counts = (
            parse_catalogue(movies)
            .filter(_is_labelled())
            .select(array_append(labels, lit(None)).alias("genre"), "title")
            .withColumn(
                "word", explode(array_append(extract_title_words("title"), _BIAS_TOKEN))
            )
            .withColumn("genre", explode("genre"))
            .groupBy("word", "genre")
            .agg(count("*").alias("titles"))
        )
        word_stats = counts.groupBy("word").agg(
            expr(
                "min(if(genre IS NULL, NULL, struct(-titles AS rarity, genre))) AS best"
            ),
            expr("max(titles) AS titles"),
        )
        confidence = -col("best.rarity") / (col("titles") + smoothing)
        rules = materialize(
            word_stats.select("word", "best.genre", confidence.alias("confidence"))
        )
        prior = rules.filter(col("word") == _BIAS_TOKEN).first()
        if prior is None:
            return cls(rules, None)
        return cls(rules.filter(col("confidence") > prior.confidence), prior.genre)

    def suggest(self, movies: DataFrame) -> DataFrame:
        """Add a ``suggested_genre`` based only on the title. ``movie_id`` must be unique."""
        best_matches = (
            movies.select(
                "movie_id", explode(extract_title_words("title")).alias("word")
            )
            .join(self.cues, "word")
            .groupBy("movie_id")
            .agg(max_by("genre", struct("confidence", "word")).alias("cued"))
        )
        suggestion = coalesce("cued", lit(self.default)).alias("suggested_genre")
        return movies.join(best_matches, "movie_id", "left").select(
            *movies.columns, suggestion
        )


def compute_suggestion_accuracy(suggestions: DataFrame) -> DataFrame:
    """Return one row with the fraction of labelled movies whose genres include the suggestion."""
    is_correct = array_contains(split_distinct_genres("genres"), col("suggested_genre"))
    return suggestions.filter(_is_labelled()).agg(
        count("*").alias("judged"),
        avg(is_correct.cast("double")).alias("share_correct"),
    )
