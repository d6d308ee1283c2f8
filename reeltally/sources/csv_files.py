"""CSV readers that return string columns, or numbered raw lines for tracing malformed records."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, monotonically_increasing_id

from reeltally.session import run_concurrently
from reeltally.sources.schemas import MOVIE_HEADER, RATING_HEADER
from reeltally.sources.workspace import materialize

# Embedded quotes are doubled, not backslash-escaped as Spark assumes. Validating every file's
# header prevents a file with a different column order from being read by position.
_DEFAULT_CSV_OPTIONS = {"header": True, "escape": '"', "enforceSchema": False}


def _read_columns(
    spark: SparkSession,
    path: str,
    header: Mapping[str, str],
    optional_cols: Collection[str],
    options: Mapping[str, object],
) -> DataFrame:
    raw_df = spark.read.options(**{**_DEFAULT_CSV_OPTIONS, **options}).csv(path)
    source_cols = {name.lower() for name in raw_df.columns}
    missing_cols = [
        column for column, name in header.items() if name.lower() not in source_cols
    ]
    if missing_required := [
        header[column] for column in missing_cols if column not in optional_cols
    ]:
        raise ValueError(f"the header of {path} lacks {', '.join(missing_required)}")
    return raw_df.select(
        *(
            (lit(None).cast("string") if column in missing_cols else col(name)).alias(
                column
            )
            for column, name in header.items()
        )
    )


def read_movies_csv(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read a catalogue CSV file or folder with all columns as strings.

    Columns are matched by header name. ``options`` are passed to Spark's CSV reader, e.g.
    ``multiLine=True`` if fields contain line breaks (which makes files non-splittable).
    """
    return _read_columns(spark, path, MOVIE_HEADER, (), options)


def read_ratings_csv(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read ratings like :func:`read_movies_csv`. The user and timestamp columns are optional."""
    return _read_columns(spark, path, RATING_HEADER, ("userid", "rated_ts"), options)


def read_export_csv(
    spark: SparkSession, movies_path: str, ratings_path: str, **options
) -> list[DataFrame]:
    """Read the catalogue and ratings, listing their files and reading headers concurrently."""
    return run_concurrently(
        spark,
        lambda: read_movies_csv(spark, movies_path, **options),
        lambda: read_ratings_csv(spark, ratings_path, **options),
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line of the files under ``path`` as (line_id, file_name, line_no, line_text).

    Large files are still read in parallel: lines are numbered within each split, then offset by
    the line counts of the preceding splits.
    """
    lines_df = materialize(
        spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
            monotonically_increasing_id().alias("line_id"),
            col("_metadata.file_path").alias("file_name", metadata={}),
            col("_metadata.file_block_start").alias("split_start", metadata={}),
            expr(r"trim(TRAILING '\r' FROM value) AS line_text"),
        )
    )
    last_line_no = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    split_offsets_df = (
        lines_df.groupBy("file_name", "split_start")
        .agg(count("*").alias("size"), F.max("line_id").alias("last_id"))
        .select(
            "file_name", "split_start", (last_line_no - col("last_id")).alias("shift")
        )
    )
    return lines_df.join(
        materialize(split_offsets_df), ["file_name", "split_start"]
    ).select("line_id", "file_name", expr("line_id + shift AS line_no"), "line_text")
