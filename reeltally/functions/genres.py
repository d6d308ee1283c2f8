"""Column expressions for pipe-delimited genre lists."""

from pyspark.sql import Column
from pyspark.sql.functions import array_distinct, expr

from reeltally.functions.cells import text_sql

# Placeholder the catalogue uses for movies with no assigned genres.
UNCLASSIFIED = "(unclassified)"


def split_genres_sql(genres_col: str) -> str:
    """Return the SQL expression for :func:`split_genres`."""
    return rf"split({text_sql(genres_col)}, r'\|')"


def split_genres(genres_col: str) -> Column:
    """Split a genre list verbatim, keeping empty and duplicate entries; null for empty input."""
    return expr(split_genres_sql(genres_col))


def split_distinct_genres(genres_col: str) -> Column:
    """Split a genre list into its distinct entries, verbatim; null for empty input."""
    return array_distinct(split_genres(genres_col))
