"""Running aggregates and row numbers for groups that may be far too large for one task.

A plain window sends each group to a single task. Here the rows are instead range-partitioned
evenly by (group, order). Each partition is scanned independently, then combined with the
aggregate carried over from the same group's preceding partitions.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from reeltally.operators.ranking import SortOrder
from reeltally.sources.workspace import materialize_partitions, materialize

_PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)


def _with_preceding_aggregate(
    rows: DataFrame,
    values: Mapping[str, str | Column],
    keys: Sequence[str],
    order: SortOrder,
    aggregate: Callable[[str | Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    def build_struct(make_field: Callable[[str], Column]) -> Column:
        return struct(*(make_field(name).alias(name) for name in values))

    # Range boundaries are sampled, so materialize to give both uses the same partition ids.
    partitioned = materialize(
        rows.repartitionByRange(*keys, *order).withColumn(
            "_slice", spark_partition_id()
        )
    )
    join_key = struct("_slice", *keys)
    carry_window = (
        Window.partitionBy(*keys).orderBy("_slice").rowsBetween(*_PRECEDING_ROWS_FRAME)
    )
    carry_values = build_struct(
        lambda name: aggregate(col("_whole")[name]).over(carry_window)
    )
    # Only a partition's first group can start in an earlier one: at most one row per partition.
    carry_over = (
        partitioned.groupBy("_slice", *keys)
        .agg(build_struct(lambda name: aggregate(values[name])).alias("_whole"))
        .withColumns(
            {"_carried": carry_values, "_earlier": count("*").over(carry_window)}
        )
        .filter("_earlier > 0")
        .select(join_key.alias("_part"), "_carried")
    )
    local_window = (
        Window.partitionBy("_slice", *keys)
        .orderBy(*order)
        .rowsBetween(*_PRECEDING_ROWS_FRAME)
    )
    results = {
        name: combine(col("_within")[name], col("_carried")[name]) for name in values
    }
    return (
        partitioned.withColumn(
            "_within",
            build_struct(lambda name: aggregate(values[name]).over(local_window)),
        )
        .join(broadcast(carry_over), join_key == col("_part"), "left")
        .withColumns(results)
        .drop("_slice", "_part", "_within", "_carried")
    )


def with_preceding_sums(
    rows: DataFrame,
    values: Mapping[str, str | Column],
    keys: Sequence[str],
    order: SortOrder,
) -> DataFrame:
    """Add the sum of each of ``values`` over the group's preceding rows; 0 for the first row."""
    return _with_preceding_aggregate(
        rows, values, keys, order, F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b)
    )


def with_preceding_sum(
    rows: DataFrame,
    name: str,
    value: str | Column,
    keys: Sequence[str],
    order: SortOrder,
) -> DataFrame:
    """Apply :func:`with_preceding_sums` to a single value."""
    return with_preceding_sums(rows, {name: value}, keys, order)


def with_preceding_max(
    rows: DataFrame,
    name: str,
    value: str | Column,
    keys: Sequence[str],
    order: SortOrder,
) -> DataFrame:
    """Add the maximum ``value`` over the group's preceding rows; null if there is none."""
    return _with_preceding_aggregate(rows, {name: value}, keys, order, F.max, greatest)


def with_row_number(
    rows: DataFrame, name: str, keys: Sequence[str], order: SortOrder
) -> DataFrame:
    """Add a 1-based row number within each group."""
    return with_preceding_sum(rows, name, lit(1), keys, order).withColumn(
        name, col(name) + 1
    )


def sort_with_position(
    rows: DataFrame, order: SortOrder, partitions: int | None = None
) -> DataFrame:
    """Sort the rows globally and prepend a consecutive, 1-based ``position`` column."""
    repartition_args = (partitions, *order) if partitions else order
    ordered = materialize_partitions(
        rows.repartitionByRange(*repartition_args)
        .sortWithinPartitions(*order)
        .withColumns(
            {"_slice": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    # Ids are consecutive within a partition, so one offset per partition is enough.
    # The broadcast join preserves the sort order.
    offsets = (
        ordered.groupBy("_slice")
        .agg(count("*").alias("size"), F.max("_id").alias("last_id"))
        .selectExpr("_slice", "sum(size) OVER (ORDER BY _slice) - last_id AS _shift")
    )
    return ordered.join(broadcast(offsets), "_slice").select(
        expr("_id + _shift AS position"), *rows.columns
    )
