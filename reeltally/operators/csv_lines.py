"""Parse raw CSV lines into records, with a parse status for each line."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_size, col, count, explode, when

from reeltally.functions.csv_fields import get_field_text, split_fields

BAD_QUOTES = "bad_quotes"


def _filter_data_lines(lines: DataFrame) -> DataFrame:
    return lines.filter("line_no <> 1 AND line_text <> ''")


def parse_lines(lines: DataFrame, header: Mapping[str, str]) -> DataFrame:
    """Parse each non-empty, non-header line into a ``status`` and a string column per field.

    The status is 'bad_quotes' (all fields are then null), 'short' (missing fields are null),
    'long' (extra fields are dropped) or 'ok'.
    """
    field_count = array_size("fields")
    status = (
        when(field_count.isNull(), BAD_QUOTES)
        .when(field_count < len(header), "short")
        .when(field_count > len(header), "long")
        .otherwise("ok")
    )
    # Exploding a one-element array stops downstream filters from re-evaluating the split.
    split_lines = _filter_data_lines(lines).withColumn(
        "fields", explode(array(split_fields("line_text")))
    )
    return split_lines.select(
        *lines.columns,
        status.alias("status"),
        *(
            get_field_text("fields", index).alias(column)
            for index, column in enumerate(header)
        ),
    )


def get_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the data lines with malformed quoting, unchanged."""
    quoted_lines = _filter_data_lines(lines).filter(col("line_text").contains('"'))
    return quoted_lines.filter(split_fields("line_text").isNull())


def summarize_files(lines: DataFrame, header: Mapping[str, str]) -> DataFrame:
    """Return each file's ``line_count``, ``header`` line and whether the header is as expected."""
    header_matches = array_size("fields") == len(header)
    for index, name in enumerate(header.values()):
        header_matches &= get_field_text("fields", index) == name
    return (
        lines.groupBy("file_name")
        .agg(count("*").alias("line_count"))
        .join(
            lines.filter("line_no = 1")
            .groupBy("file_name")
            .agg(F.min("line_text").alias("header")),
            "file_name",
            "left",
        )
        .withColumn("fields", split_fields("header"))
        .select(
            "file_name",
            "line_count",
            "header",
            header_matches.eqNullSafe(True).alias("header_ok"),
        )
    )
