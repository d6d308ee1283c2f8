"""Inspect table schemas and sample rows."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    collect_list,
    expr,
    lit,
    row_number,
    sort_array,
    struct,
)


def describe(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per column of each named table, with its position and SQL type."""
    columns = [
        struct(
            lit(name).alias("table_name"),
            lit(position).alias("position"),
            lit(column).alias("column_name"),
            lit(data_type).alias("data_type"),
        )
        for name, table in tables.items()
        for position, (column, data_type) in enumerate(table.dtypes, start=1)
    ]
    return next(iter(tables.values())).sparkSession.tvf.inline(array(*columns))


def preview(
    tables: Mapping[str, DataFrame], row_limits: Mapping[str, int]
) -> DataFrame:
    """Return up to ``row_limits[name]`` arbitrary rows per table, as untruncated string arrays."""
    samples = [
        table.limit(row_limits[name])
        .select(
            array(*(table[column].cast("string") for column in table.columns)).alias(
                "cells"
            )
        )
        .select(
            lit(name).alias("table_name"),
            row_number().over(Window.orderBy("cells")).alias("position"),
            "cells",
        )
        for name, table in tables.items()
    ]
    return reduce(DataFrame.unionByName, samples)


def describe_with_samples(
    tables: Mapping[str, DataFrame], row_limits: Mapping[str, int]
) -> DataFrame:
    """Extend :func:`describe` with ``cells``, each column's sample values from :func:`preview`."""
    rows = sort_array(collect_list("cells")).alias("rows")
    samples = preview(tables, row_limits).groupBy("table_name").agg(rows)
    cells = expr("coalesce(transform(rows, row -> row[position - 1]), array())")
    columns = describe(tables).join(samples, "table_name", "left")
    return columns.withColumn("cells", cells).drop("rows")
