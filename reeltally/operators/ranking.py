"""Global and per-group top-N queries that avoid shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import row_number, spark_partition_id

SortOrder = Sequence[str | Column]


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: SortOrder, length: int = 1
) -> DataFrame:
    """Return the top ``length`` rows of each group with a 1-based ``position``.

    Spark rewrites the filter as a window group limit applied before the shuffle, so a group of
    any size contributes at most ``length`` rows per task. That optimization only covers small
    limits; larger ones are first applied explicitly within each input partition.
    """

    def rank_and_limit(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        position = row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return candidates.withColumn("position", position).filter(
            f"position <= {length:d}"
        )

    if length >= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = rank_and_limit(
            df.withColumn("_part", spark_partition_id()), *keys, "_part"
        ).drop("_part")
    return rank_and_limit(df, *keys)


def top_n_rows(df: DataFrame, order: SortOrder, length: int) -> DataFrame:
    """Return the top ``length`` rows overall with a 1-based ``position``."""
    top_rows = df.orderBy(*order).limit(length)
    # The unpartitioned window is safe because it runs after the limit.
    return top_rows.withColumn("position", row_number().over(Window.orderBy(*order)))
