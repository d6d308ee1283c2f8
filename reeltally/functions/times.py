"""Convert epoch seconds to UTC calendar values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, expr, year

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def to_epoch_day(seconds_col: str) -> Column:
    """Convert non-negative epoch seconds to whole days since the epoch."""
    return expr(f"CAST({seconds_col} div {SECONDS_PER_DAY} AS INT)")


def to_utc_date(seconds_col: str) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(to_epoch_day(seconds_col))


def to_utc_year(seconds_col: str) -> Column:
    """Extract the UTC year from epoch seconds."""
    return year(to_utc_date(seconds_col))
