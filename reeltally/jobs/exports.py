"""Export the silver table for downstream consumers, globally sorted or partitioned by genre."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, md5

from reeltally.operators.reports import listing_order
from reeltally.operators.running import sort_with_position
from reeltally.session import get_shuffle_partitions
from reeltally.sources.schemas import SILVER
from reeltally.sources.tables import store
from reeltally.sources.workspace import materialization_scope

# Spark pads part-file numbers to five digits; beyond that, name order no longer matches row order.
_MAX_ORDERED_FILES = 100_000


def export_listing(silver: DataFrame, path: str, files: int | None = None) -> DataFrame:
    """Write and return all silver rows, sorted by year and average rating, with row positions.

    Reading the files in name order yields the rows in sort order. Spark chooses the number of
    files based on data size unless ``files`` is given.
    """
    if (files or get_shuffle_partitions(silver.sparkSession)) > _MAX_ORDERED_FILES:
        raise ValueError(
            f"only {_MAX_ORDERED_FILES} files can be ordered by name; ask for fewer"
        )
    listing = silver.select("year", "movie_name", "rating_avg", "movie_id")
    with materialization_scope():
        sorted_listing = sort_with_position(listing, listing_order("year"), files)
        return store(sorted_listing.drop("movie_id"), path)


def _genre_partition_key(genre: Column) -> Column:
    # Raw labels are unsafe as directory names: '' would be read back as null, some file systems
    # are case-insensitive, and name length is limited.
    return md5(genre)


def write_partitioned_by_genre(silver: DataFrame, path: str) -> None:
    """Write the typed silver table partitioned by genre, overwriting any existing output."""
    (
        silver.withColumn("genre_key", _genre_partition_key(col("genre")))
        # Rebalance so each small genre lands in one file and large genres are split across tasks.
        .hint("rebalance", "genre_key")
        .write.option("partitionOverwriteMode", "static")
        .parquet(path, mode="overwrite", partitionBy="genre_key")
    )


def read_genre(spark: SparkSession, path: str, genre: str) -> DataFrame:
    """Read one genre from :func:`write_partitioned_by_genre` output, using partition pruning."""
    silver = spark.read.schema(f"{SILVER}, genre_key string").parquet(path)
    partition_filter = col("genre_key") == _genre_partition_key(lit(genre))
    return silver.filter(partition_filter & (col("genre") == genre)).drop("genre_key")
