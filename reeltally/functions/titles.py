"""Release year extraction, tokenization and normalization for movie titles."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    expr,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    translate,
    trim,
    when,
)

from reeltally.functions.cells import text_sql

# A release year: exactly four ASCII digits directly enclosed in parentheses.
YEAR_PATTERN = r"\(([0-9]{4})\)"


def extract_year_text_sql(title_col: str) -> str:
    """Return the SQL expression for :func:`extract_year_text`."""
    return f"regexp_extract({text_sql(title_col)}, r'{YEAR_PATTERN}', 1)"


def extract_release_year_sql(title_col: str) -> str:
    """Return the SQL expression for :func:`extract_release_year`."""
    return f"CAST({text_sql(extract_year_text_sql(title_col))} AS INT)"


def extract_year_text(title_col: str) -> Column:
    """Extract the first year as a string; '' if there is none, null for a null or empty title."""
    return expr(extract_year_text_sql(title_col))


def extract_release_year(title_col: str) -> Column:
    """Extract the first year in the title as an integer, or null if there is none."""
    return expr(extract_release_year_sql(title_col))


def count_title_years(title_col: str) -> Column:
    """Count the parenthesized years in the title."""
    return regexp_count(title_col, lit(YEAR_PATTERN))


def normalize_title(title_col: str) -> Column:
    """Lowercase ASCII letters, then collapse and trim spaces; null if the result is empty."""
    # translate() is slow and only needed where lower() would also change non-ASCII letters.
    lowercased = when(
        octet_length(title_col) == length(title_col), lower(title_col)
    ).otherwise(translate(title_col, ascii_uppercase, ascii_lowercase))
    return nullif(trim(regexp_replace(lowercased, " {2,}", " ")), lit(""))


def extract_title_words(title_col: str) -> Column:
    """Extract distinct lowercase words in any script; a null title yields an empty array."""
    text = lower(coalesce(title_col, lit("")))
    return array_distinct(regexp_extract_all(text, lit(r"[\p{L}\p{M}]+"), 0))
