"""Fuzzy matching of catalogue entries that list the same movie under different spellings.

A title is parsed into its *edition* (digits and sequel markers), which must match exactly, and
its *name* (the other letters, without case, accents, punctuation, spaces or articles), which may
differ by a typo. Matching uses shared keys, which avoids pairwise title comparisons.
"""

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_except,
    array_join,
    coalesce,
    col,
    explode,
    expr,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    transform,
    translate,
    try_element_at,
    when,
    xxhash64,
)

from reeltally.functions.genres import UNCLASSIFIED, split_distinct_genres
from reeltally.functions.titles import YEAR_PATTERN
from reeltally.operators.catalogue import parse_catalogue
from reeltally.operators.components import connected_components, link_by_shared_key
from reeltally.operators.ratings import compute_rating_totals
from reeltally.session import ROWS_PER_TASK, limit_task_size, compute_task_count
from reeltally.sources.workspace import materialize_and_clean_up, materialize

# Estimated rows per title. Titles explode to one row per letter, so input size understates cost.
_ROWS_PER_TITLE = 25

# English, French, German, Italian and Spanish articles.
_ARTICLES = "the|an?|l[aeo]|l[aeo]s|un[ae]?|der|die|das|eine?|il|gli|el"
# A leading article, or one moved after a comma as in "Harvest, The (1971)".
_ARTICLE_PATTERN = rf"(?:^|,)\s*(?:(?:{_ARTICLES})(?=[\s(:]|$)|l')"
_APOSTROPHE_PATTERN = "['\N{RIGHT SINGLE QUOTATION MARK}]"
_LETTER_CLASS = r"\p{L}\p{M}"

# Sequel numbers as words and as Roman numerals, in order of value.
_NUMBER_WORDS = (
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
    "ten",
)
_ROMAN_UNITS = ("", "i", "ii", "iii", "iv", "v", "vi", "vii", "viii", "ix")
_NUMERAL_VALUES = {
    **{word: value for value, word in enumerate(_NUMBER_WORDS, start=1)},
    **{"x" * (value // 10) + _ROMAN_UNITS[value % 10]: value for value in range(1, 40)},
}
_EDITION_TOKEN_PATTERN = (
    rf"(?<![{_LETTER_CLASS}])(?:{'|'.join(_NUMERAL_VALUES)}|[a-z])(?![{_LETTER_CLASS}])"
)
# Match digits anywhere, but a numeral or letter only after "Part" etc. or at the end of the name.
_EDITION_PATTERN = (
    rf"\p{{N}}+|(?<=(?:part|chapter|episode|vol|volume)[.\s]{{1,3}}){_EDITION_TOKEN_PATTERN}"
    rf"|{_EDITION_TOKEN_PATTERN}(?=\s*(?:[(:]|-\s)|[^{_LETTER_CLASS}]*+$)"
)

# Maps accented Latin letters to their unaccented forms.
_ACCENT_MAP = {
    letter: plain
    for letter in map(chr, range(0xE0, 0x250))
    if (plain := unicodedata.normalize("NFD", letter)[0]) != letter
}

# Minimum score to accept a typo match. A matching letter scores 1; a year or shared genre, 2.
_MIN_EVIDENCE_SCORE = 7
_FACT_EVIDENCE_WEIGHT = 2
# Sentinel genres. They contain the separator, so they cannot collide with a real label.
_ANY_GENRE, _NO_GENRE = "|any", "|none"


def _normalize_title(title: str) -> Column:
    """Lowercase the title and strip accents, articles and apostrophes."""
    lowered = lower(title)
    unaccented = translate(lowered, "".join(_ACCENT_MAP), "".join(_ACCENT_MAP.values()))
    normalized = when(octet_length(title) == length(title), lowered).otherwise(
        regexp_replace(
            regexp_replace(unaccented, "[\u0300-\u036f]", ""), _APOSTROPHE_PATTERN, "'"
        )
    )
    return replace(regexp_replace(normalized, _ARTICLE_PATTERN, " "), lit("'"))


def _parse_titles(movies: DataFrame) -> DataFrame:
    """Extract ``edition`` and ``name`` for each entry whose title contains more than a year."""
    map_entries = ", ".join(
        f"'{word}', '{value}'" for word, value in _NUMERAL_VALUES.items()
    )
    numeral_map = expr(f"map({map_entries})")
    edition_tokens = transform(
        regexp_extract_all("text", lit(_EDITION_PATTERN), 0),
        lambda token: coalesce(try_element_at(numeral_map, token), token),
    )
    labels = array_except(
        coalesce(split_distinct_genres("genres"), array()), lit(["", UNCLASSIFIED])
    )
    return (
        parse_catalogue(movies)
        .filter("movie_id IS NOT NULL")
        .filter(
            regexp_replace("title", YEAR_PATTERN, "").rlike(
                rf"[{_LETTER_CLASS}\p{{N}}]"
            )
        )
        .withColumns(
            {
                "text": _normalize_title("title"),
                "genres": lower(replace("genres", lit(" "))),
            }
        )
        .select(
            "movie_id",
            "title",
            sort_array(labels).alias("genres"),
            array_join(edition_tokens, " ").alias("edition"),
            regexp_replace("text", f"{_EDITION_PATTERN}|[^{_LETTER_CLASS}]", "").alias(
                "name"
            ),
        )
    )


def _find_typo_edges(entries: DataFrame) -> DataFrame:
    """Return edges between entries whose names differ by one typo.

    Every single-letter deletion of each name is hashed. A match with a full name indicates a
    missing letter, and is accepted if the entries share a genre or one has none. A match with
    another deletion indicates a substituted or misplaced letter, which is weaker evidence and
    requires identical genres.
    """

    def has_enough_evidence(shared_genre_count: Column) -> Column:
        metadata_matches = (
            col("title").rlike(YEAR_PATTERN).cast("int") + shared_genre_count
        )
        return (
            length("name") - 1 + metadata_matches * _FACT_EVIDENCE_WEIGHT
            >= _MIN_EVIDENCE_SCORE
        )

    has_genres = size("genres") > 0
    named_entries = entries.filter("name <> ''")
    index_genres = when(has_genres, col("genres")).otherwise(lit([_NO_GENRE]))
    full_name_keys = materialize(
        named_entries.withColumn(
            "genre", explode(array_append(index_genres, _ANY_GENRE))
        )
        .groupBy(xxhash64("edition", "name").alias("key"), "genre")
        .agg(F.min("movie_id").alias("a"))
    )
    deletion_keys = named_entries.withColumn(
        "at", expr("explode(sequence(1, length(name)))")
    ).withColumn("key", expr("xxhash64(edition, overlay(name, '', at, 1))"))
    probe_genres = when(has_genres, array_append("genres", _NO_GENRE)).otherwise(
        lit([_ANY_GENRE])
    )
    # Force a sort-merge join: Spark's size estimate ignores growth from explode, so it would
    # otherwise broadcast the exploded rows.
    deletion_edges = (
        deletion_keys.withColumn("genre", explode(probe_genres))
        .filter(has_enough_evidence(array_contains("genres", col("genre")).cast("int")))
        .join(full_name_keys.hint("merge"), ["key", "genre"])
        .selectExpr("a", "movie_id AS b")
    )
    substitution_keys = deletion_keys.filter(
        has_enough_evidence(size("genres"))
    ).selectExpr("movie_id", "xxhash64(key, genres) AS key")
    return deletion_edges.unionByName(
        link_by_shared_key(substitution_keys, "movie_id", "key")
    )


@materialize_and_clean_up
def find_title_variants(movies: DataFrame, valid: DataFrame) -> DataFrame:
    """Return each entry that has a title variant, with its canonical entry and pooled ratings.

    The canonical entry is the group's most rated, with ties broken by the lowest id. A name of any
    length may have a typo, but shorter names need more evidence from the year and genres to match.
    """
    spark = movies.sparkSession
    estimated_rows = movies.count() * _ROWS_PER_TITLE
    with limit_task_size(spark, estimated_rows):
        num_tasks = compute_task_count(spark, estimated_rows, ROWS_PER_TASK)
        entries = materialize(_parse_titles(movies.repartition(num_tasks)))
        title_keys = entries.select(
            "movie_id", struct("edition", "name").alias("spelling")
        )
        exact_match_edges = link_by_shared_key(title_keys, "movie_id", "spelling")
        members = materialize(
            connected_components(
                exact_match_edges.unionByName(_find_typo_edges(entries))
            )
            .toDF("movie_id", "component")
            .join(entries.select("movie_id", "title").hint("merge"), "movie_id")
            .join(compute_rating_totals(valid, "movie_id"), "movie_id", "left")
        )
    groups = members.groupBy("component").agg(
        expr(
            "max_by(struct(movie_id, title), struct(rating_count, ~movie_id)) AS canonical"
        ),
        expr("count(*) AS group_size"),
        expr("coalesce(sum(rating_count), 0) AS pooled_count"),
        expr("sum(rating_sum) / sum(rating_count) AS pooled_avg"),
    )
    return members.join(materialize(groups), "component").selectExpr(
        "movie_id",
        "title",
        "canonical.movie_id AS canonical_movie_id",
        "canonical.title AS canonical_title",
        "group_size",
        "pooled_count",
        "pooled_avg",
    )
