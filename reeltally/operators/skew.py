"""A salted join that handles skewed keys regardless of the session configuration."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from reeltally.session import get_shuffle_partitions
from reeltally.sources.workspace import collect_metrics


def unique_column_name(prefix: str) -> str:
    """Return a temporary column name that will not collide with the caller's columns."""
    return f"{prefix}_{uuid4().hex[:12]}"


def salted_left_join(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str,
    count_col: str,
    salt_by: Column | str,
) -> DataFrame:
    """Left-join ``df`` to ``lookup``, a materialized table with one row per join key.

    ``count_col`` in ``lookup`` holds each key's row count in ``df``. Keys with more rows than an
    average partition are salted by ``salt_by``, and their lookup rows are replicated per salt.
    There are always fewer hot keys than partitions, which bounds the broadcast size.
    """
    total = collect_metrics(lookup, total=F.sum(count_col))["total"] or 0
    rows_per_partition = total // get_shuffle_partitions(df.sparkSession) + 1
    num_salts_col = unique_column_name("salts")
    salt_col = unique_column_name("salt")
    lookup = lookup.withColumn(
        num_salts_col, greatest(ceil(col(count_col) / rows_per_partition), lit(1))
    )
    hot_keys = lookup.filter(col(count_col) > rows_per_partition).select(
        join_key, num_salts_col
    )
    salted = df.join(broadcast(hot_keys), join_key, "left").withColumn(
        salt_col, pmod(xxhash64(salt_by), coalesce(num_salts_col, lit(1)))
    )
    replicated = lookup.withColumn(
        salt_col, explode(sequence(lit(0), col(num_salts_col) - 1))
    )
    return (
        salted.drop(num_salts_col)
        .join(replicated.drop(num_salts_col), [join_key, salt_col], "left")
        .drop(salt_col)
    )
