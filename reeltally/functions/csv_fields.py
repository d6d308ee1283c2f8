"""Strict parsing of CSV lines into fields.

Spark's CSV reader tolerates malformed quoting, which silently shifts text into the wrong
column. This parser rejects such lines so they can be quarantined.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    regexp_extract_all,
    split,
    when,
)

# A field is either fully quoted, with inner quotes doubled, or contains no quotes. Possessive
# quantifiers keep matching linear and prevent stack overflows on long lines.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def split_fields(line_col: str) -> Column:
    """Split a line into fields, preserving quotes. Return null if its quoting is malformed."""
    line = col(line_col)
    quoted_split = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_LINE_PATTERN), quoted_split
    )


def get_field_text(fields_col: str, index: int) -> Column:
    """Return one unquoted field from :func:`split_fields`, or null if it is empty or missing."""
    field = f"get({fields_col}, {index})"
    unquoted = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    return expr(f"""nullif(if(startswith({field}, '"'), {unquoted}, {field}), '')""")
