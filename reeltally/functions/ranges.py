"""Assign values to range buckets."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, get, lit, when


def bucketize(value: Column, bounds: Sequence) -> Column:
    """Binary-search ascending ``bounds`` and return how many are <= ``value``; 0 for null."""
    if not bounds:
        return lit(0)
    bounds_array = lit(list(bounds))
    steps = lit([1 << bit for bit in reversed(range(len(bounds).bit_length()))])

    def search_step(index: Column, step: Column) -> Column:
        return when(
            get(bounds_array, index + step - 1) <= value, index + step
        ).otherwise(index)

    return aggregate(steps, lit(0), search_step)
