"""Parse raw text cells into typed values. Unparseable cells become null instead of raising.

Spark's built-in casts are too lenient: they accept ``4f`` and ``inf`` as numbers and ignore tabs
and line breaks. Each parser therefore validates the format first. The parsers run once per cell of
the largest table, so they try a fast path for the common format before falling back to a regex.

Parsers are available as SQL strings, for views, and as Column expressions; both take a column name.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# The rating scale: 0.5, 1.0, ... 5.0.
HALF_STAR_RATINGS = tuple(step / 2 for step in range(1, 11))

# 2099-12-31 23:59:59 UTC. Larger values are invalid, typically epoch milliseconds.
MAX_EPOCH_SECONDS = 4_102_444_799

_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_NUMBER_PATTERN = r"\A *+(?:[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN|-?Infinity) *+\z"


def text_sql(cell: str) -> str:
    """Return the SQL expression for :func:`read_text`."""
    return f"nullif({cell}, '')"


def id_sql(cell: str) -> str:
    """Return the SQL expression for :func:`parse_id`."""
    # The cast is only lenient about leading and trailing characters, so digits there make it safe.
    last_byte = f"substring(CAST({cell} AS BINARY), -1)"
    has_digit_ends = f"{cell} >= '0' AND {cell} < ':' AND {last_byte} >= X'30' AND {last_byte} <= X'39'"
    return f"if(({has_digit_ends}) OR {cell} RLIKE r'{_INTEGER_PATTERN}', try_cast({cell} AS BIGINT), NULL)"


def rating_sql(cell: str, sql_type: str = "float") -> str:
    """Return the SQL expression for :func:`parse_rating`."""
    map_entries = ", ".join(
        f"'{rating}', CAST({rating} AS {sql_type})"
        for rating in reversed(HALF_STAR_RATINGS)
    )
    fallback = (
        f"if({cell} RLIKE r'{_NUMBER_PATTERN}', try_cast({cell} AS {sql_type}), NULL)"
    )
    return f"coalesce(try_element_at(map({map_entries}), {cell}), {fallback})"


def read_text(cell: str) -> Column:
    """Return the cell unchanged, or null if it is empty."""
    return expr(text_sql(cell))


def parse_id(cell: str) -> Column:
    """Parse ASCII digits as a bigint, allowing a sign, leading zeros and surrounding spaces."""
    return expr(id_sql(cell))


def parse_rating(cell: str, sql_type: str = "float") -> Column:
    """Parse a decimal, NaN or infinity as ``float`` or ``double``, without range validation."""
    return expr(rating_sql(cell, sql_type))


def parse_epoch_seconds(cell: str) -> Column:
    """Parse epoch seconds, returning null for values below 1 or after the end of 2099."""
    seconds = id_sql(cell)
    return expr(
        f"if({seconds} >= 1 AND {seconds} <= {MAX_EPOCH_SECONDS}, {seconds}, NULL)"
    )


def is_half_star(rating_col: str) -> Column:
    """Return whether a numeric value is on the half-star rating scale, or null for null input."""
    return expr(
        f"{rating_col} IN ({', '.join(f'{rating}D' for rating in HALF_STAR_RATINGS)})"
    )
