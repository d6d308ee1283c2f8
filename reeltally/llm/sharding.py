"""Range-partition ordered, indivisible groups of rows to minimize the largest shard size.

Spark computes each group's offset with a prefix sum. Binary search then finds the smallest capacity
at which greedy packing fits in the given number of shards. The search uses a coarse index of spans,
each covering many groups, and may initially place boundaries inside a span. Spark then subdivides
those spans until every boundary falls between two groups. This relaxation can only lower the
capacity, so the result is the exact optimum, although only groups near boundaries are collected.
"""

from bisect import bisect_left, bisect_right
from operator import attrgetter
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    get,
    greatest,
    lit,
    min_by,
    struct,
    when,
)

from reeltally.functions.ranges import bucketize
from reeltally.operators.running import with_preceding_sum, with_row_number
from reeltally.sources.workspace import materialize, collect_metrics, release


class _Span(NamedTuple):
    """A range of consecutive groups, described by their cumulative size offsets."""

    start: int
    last_start: int
    end: int
    groups: int
    first_key: Any


def _collect_spans(group_offsets: DataFrame, span_id: Column) -> list[_Span]:
    spans = group_offsets.groupBy(span_id.alias("part")).agg(
        F.min("start"),
        F.max("start"),
        F.max(col("start") + col("size")),
        count("*"),
        min_by("key", "start"),
    )
    return [_Span(*span[1:]) for span in spans.collect()]


def _split_spans(
    group_offsets: DataFrame, spans: list[_Span], fanout: int
) -> list[_Span]:
    """Split each span into at most ``fanout`` subspans, one per group if that limit allows."""
    widths = [
        (
            1
            if span.groups <= fanout
            else (span.last_start - span.start)
            // min(fanout, 2 * span.groups // fanout)
            + 1
        )
        for span in spans
    ]
    starts = [span.start for span in spans]
    ends = [span.end for span in spans]
    start, end, width = (get(lit(values), "span") for values in (starts, ends, widths))
    bucketed = group_offsets.withColumn("span", bucketize(col("start"), starts) - 1)
    span_groups = bucketed.filter(col("start") < end)
    return _collect_spans(span_groups, col("start") - (col("start") - start) % width)


class _SpanIndex:
    """A sorted index of spans. A boundary may fall anywhere except inside a span's last group."""

    def __init__(self, spans: list[_Span]):
        self.spans = sorted(spans)
        self.total = self.spans[-1].end

    def span_at(self, position: int) -> _Span:
        return self.spans[
            bisect_right(self.spans, position, key=attrgetter("start")) - 1
        ]

    def least_capacity(self, num_shards: int) -> int:
        """Return the minimum shard capacity at which greedy packing fits all groups."""

        def is_feasible(capacity: int) -> bool:
            position = 0
            for _ in range(num_shards):
                position = self._cut_before(position + capacity)
            return position == self.total

        return bisect_left(range(self.total), True, key=is_feasible)

    def cuts(self, num_shards: int) -> list[int]:
        """Return shard boundaries at the minimum capacity, spreading the slack across shards."""
        capacity = self.least_capacity(num_shards)
        min_offsets = [self.total]
        while len(min_offsets) < num_shards:
            min_offsets.append(self._cut_after(max(min_offsets[-1] - capacity, 0)))
        boundaries = [0]
        while (start := boundaries[-1]) < self.total:
            target = start + (self.total - start) // len(min_offsets)
            before = self._cut_before(target)
            after = self._cut_after(target)
            nearest = before if target - before <= after - target else after
            lower_bound = max(min_offsets.pop(), self._cut_after(start + 1))
            boundaries.append(
                max(min(nearest, self._cut_before(start + capacity)), lower_bound)
            )
        return boundaries[1:-1]

    def _cut_before(self, position: int) -> int:
        if position >= self.total:
            return self.total
        return min(position, self.span_at(position).last_start)

    def _cut_after(self, position: int) -> int:
        span = self.span_at(position)
        return position if position <= span.last_start else span.end


def _find_shard_boundaries(
    group_offsets: DataFrame, num_shards: int, fanout: int
) -> list:
    """Return the starting key of every shard but the first, given groups (key, start, size)."""
    spans = _collect_spans(group_offsets, lit("all"))
    while spans:
        index = _SpanIndex(spans)
        boundary_spans = {pos: index.span_at(pos) for pos in index.cuts(num_shards)}
        to_split = {
            span.start: span for pos, span in boundary_spans.items() if pos > span.start
        }
        if not to_split:
            return [span.first_key for span in boundary_spans.values()]
        unchanged = [span for span in spans if span.start not in to_split]
        spans = unchanged + _split_spans(group_offsets, list(to_split.values()), fanout)
    return []


def _find_oversized_keys(groups: DataFrame, num_shards: int) -> list:
    """Return the keys of groups that exceed the mean shard size once larger groups are isolated."""
    remaining_size = collect_metrics(groups, total=F.sum("size"))["total"]
    keys = []
    for key, size in groups.orderBy(desc("size"), "key").take(num_shards - 1):
        if size * (num_shards - len(keys)) <= remaining_size:
            break
        keys.append(key)
        remaining_size -= size
    return keys


def assign_shards(
    df: DataFrame,
    group_col: str,
    size_col: str,
    order_col: str,
    num_shards: int,
    isolate_oversized: bool = True,
    fanout: int = 1024,
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a contiguous, zero-based ``slot`` within it.

    A shard covers a range of ``group_col`` values, and its rows are numbered by that value and then
    by ``order_col``. A group larger than the mean shard size would set the capacity for all shards
    and leave the last ones empty. With ``isolate_oversized``, such groups get dedicated shards,
    numbered first, and the other groups are partitioned across the rest. ``fanout`` affects
    performance only.

    Rows with a null group key form the first group. A null or negative size counts as 0. Duplicate
    rows and ties in ``order_col`` get distinct slots. Existing ``shard`` or ``slot`` columns are
    replaced. With too few groups the last shards stay empty, and empty input yields empty output.
    """
    if num_shards < 1 or fanout < 2:
        raise ValueError(
            "there must be a shard, and a span must be outlined in two parts or more"
        )
    staged = materialize(
        df.select(
            col(group_col).alias("key"),
            greatest(col(size_col).cast("bigint"), lit(0)).alias("size"),
            col(order_col).alias("order"),
            struct("*").alias("row"),
        )
    )
    groups = materialize(
        staged.groupBy("key").agg(F.sum("size").alias("size")).filter("size > 0")
    )
    isolated_keys = (
        _find_oversized_keys(groups, num_shards) if isolate_oversized else []
    )
    dedicated_shard = coalesce(
        *(
            when(col("key").eqNullSafe(key), shard)
            for shard, key in enumerate(isolated_keys)
        ),
        lit(None).cast("int"),
    )
    group_offsets = materialize(
        with_preceding_sum(
            groups.filter(dedicated_shard.isNull()), "start", "size", [], ["key"]
        )
    )
    boundary_keys = _find_shard_boundaries(
        group_offsets, num_shards - len(isolated_keys), fanout
    )
    release(groups, group_offsets)
    shard = coalesce(
        dedicated_shard, len(isolated_keys) + bucketize(col("key"), boundary_keys)
    )
    sharded = with_row_number(
        staged.withColumn("shard", shard), "nth", ["shard"], ["key", "order"]
    )
    row = col("row").withField("shard", col("shard")).withField("slot", col("nth") - 1)
    return sharded.select(row.alias("row")).select("row.*")


def write_shards(
    sharded: DataFrame, path: str, rows_per_file: int = 100_000
) -> DataFrame:
    """Write the output of :func:`assign_shards` to ``path/rows/shard=N`` and return the manifest.

    Each file holds consecutive slots in order, and large shards are written by multiple tasks. The
    manifest has (shard, file, first_slot, rows) for every file, so a loader can resume at any slot.
    It is written last, to ``path/manifest``, and is empty if there are no rows. Raises an error if
    the output already exists.
    """
    rows_path = f"{path}/rows"
    manifest_path = f"{path}/manifest"
    (
        sharded.repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .write.option("maxRecordsPerFile", rows_per_file)
        .parquet(rows_path, partitionBy="shard")
    )
    spark = sharded.sparkSession
    manifest = (
        spark.read.schema("slot bigint, shard int")
        .parquet(rows_path)
        .groupBy("shard", col("_metadata.file_name").alias("file"))
        .agg(F.min("slot").alias("first_slot"), count("*").alias("rows"))
    )
    manifest.write.parquet(manifest_path)
    return spark.read.parquet(manifest_path)
