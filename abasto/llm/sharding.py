"""Partition a corpus into shards, minimizing the size of the largest shard.

Rows are sorted by group, groups are never split, and each shard is a contiguous range of groups.
The minimum feasible capacity is found by binary search, testing each candidate with greedy packing.
Within that capacity, each shard boundary is then placed as close as possible to an even split.

Both steps only inspect groups near the boundaries, so they run on a coarse histogram of byte totals
per range of groups, which Spark refines wherever a boundary falls. The result is exact once every
boundary lies between individual groups. The histogram grows with the number of shards, but only
logarithmically with the number of groups.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    expr,
    get,
    greatest,
    lit,
    struct,
    when,
    xxhash64,
)

from abasto.operators.ordering import number_rows
from abasto.session import materialize
from abasto.sources.store import VersionedFolder

ROW_OVERHEAD_BYTES = 16


class GroupRange(NamedTuple):
    """Totals for the groups whose first row falls in one aligned range of ``width`` row numbers."""

    first_row: int
    width: int
    n_groups: int
    n_bytes: int


def document_size_bytes() -> Column:
    """Return a document's size: its text length in UTF-8 bytes (0 if null) plus a fixed overhead."""
    return expr(f"bigint(coalesce(octet_length(text), 0)) + {ROW_OVERHEAD_BYTES}")


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    group: Column | None = None,
    size: Column | None = None,
    fan_out: int = 256,
) -> DataFrame:
    """Add ``size``, ``shard`` (zero-based) and ``slot``, the row's consecutive index in its shard.

    Rows are ordered by ``group`` and then ``doc_id``; ties get adjacent slots. The default group
    key is a hash of the text, which co-locates identical texts and randomizes the corpus order.
    Null keys form a regular group, and a null or negative size is treated as 0.

    An oversized group gets its own shard, and the remaining shards are still as small as possible.
    If two boundaries are equally balanced, the later one is chosen. Shards are empty only when there
    are fewer groups than shards. ``fan_out`` is the number of subranges created when a range is
    refined, and does not affect the result.
    """
    if n_shards < 1 or fan_out < 2:
        raise ValueError("n_shards must be at least 1 and fan_out at least 2")
    rows = docs.select(
        struct("*").alias("document"),
        (xxhash64("text") if group is None else group).alias("group"),
        "doc_id",
        greatest(document_size_bytes() if size is None else size, lit(0))
        .cast("long")
        .alias("size"),
    )
    numbered = number_rows(rows, ["group", "doc_id"], "row")
    groups = numbered.groupBy("group").agg(
        F.min("row").alias("first_row"), F.sum("size").alias("n_bytes")
    )
    start_rows = _find_shard_start_rows(
        materialize(groups.drop("group"), "shard-groups"), n_shards, fan_out
    )

    sharded = numbered.withColumn("shard", _binary_search_floor(start_rows, col("row")))
    slot = col("row") - get(lit(start_rows), "shard")
    passthrough_names = (
        name for name in docs.columns if name.lower() not in ("size", "shard", "slot")
    )
    columns = (col("document")[name].alias(name) for name in passthrough_names)
    return sharded.select(*columns, "size", "shard", slot.alias("slot"))


def write_shards(sharded: DataFrame, output: str) -> str:
    """Publish Parquet partitioned by shard, each file sorted by slot, and return the root path.

    Every task that holds rows of a shard writes its own files, so shards can be arbitrarily large.
    """
    with VersionedFolder(sharded.sparkSession, output).new_version() as version:
        path = f"{version}/shards"
        sharded.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(path)
    return path


def _find_shard_start_rows(groups: DataFrame, n_shards: int, fan_out: int) -> list[int]:
    """Return the first row number of each non-empty shard."""
    last_row, n_groups, n_bytes = groups.selectExpr(
        "max(first_row)", "count(*)", "sum(n_bytes)"
    ).first()
    if not n_groups:
        return [1]
    width = 1
    while width <= last_row:
        width *= fan_out
    ranges = [GroupRange(1, width, n_groups, n_bytes)]
    while True:
        boundaries, inspected = _find_minimax_boundaries(ranges, n_shards)
        candidates = (
            group_range
            for index, group_range in enumerate(ranges)
            if index in inspected
        )
        if not (
            to_split := {
                group_range for group_range in candidates if group_range.n_groups > 1
            }
        ):
            return [
                ranges[index].first_row
                for index in [0, *boundaries]
                if index < len(ranges)
            ]
        ranges = sorted({*ranges, *_split_ranges(groups, to_split, fan_out)} - to_split)


def _find_minimax_boundaries(
    ranges: Sequence[GroupRange], n_shards: int
) -> tuple[list[int], set[int]]:
    """Return each shard's end index in ``ranges``, and the range indices the result depends on.

    The capacity is proven minimal once its packing and the infeasible packing at ``capacity - 1``
    are both exact, meaning that none of their boundaries falls in a multi-group range.
    """
    forward = _RangeSizeIndex(ranges)
    backward = _RangeSizeIndex(ranges[::-1])
    n_ranges = len(ranges)
    capacities = range(forward.offsets[-1])
    capacity = bisect_left(
        capacities, True, key=lambda c: forward.fill(c, n_shards)[-1] == n_ranges
    )
    latest = forward.fill(capacity, n_shards)
    earliest = [
        n_ranges - boundary
        for boundary in reversed([0, *backward.fill(capacity, n_shards - 1)])
    ]
    inspected = {*latest, *forward.fill(max(capacity - 1, 0), n_shards)}
    inspected.update(
        (boundary - 1 for boundary in earliest), range(n_ranges - n_shards, n_ranges)
    )

    # Distribute bytes evenly up to the next forced boundary, such as one before an oversized group.
    forced_shards = [
        shard for shard in range(n_shards) if earliest[shard] >= latest[shard]
    ]
    n_spare = max(n_ranges - n_shards, 0)
    boundaries, index, offset = [], 0, 0
    for shard in range(n_shards):
        next_forced = forced_shards[bisect_left(forced_shards, shard)]
        target_size = Fraction(
            max(forward.offsets[latest[next_forced]] - offset, 0),
            next_forced - shard + 1,
        )
        target_offset = offset + min(target_size, capacity)
        inspected.add(target_index := forward.stretch_at(target_offset))
        if forward.is_divisible(target_index):
            index, offset = target_index, int(target_offset)
        else:
            nearest = target_index + (
                2 * target_offset
                >= sum(forward.offsets[target_index : target_index + 2])
            )
            capped = min(
                nearest, forward.stretch_at(offset + capacity), n_spare + shard + 1
            )
            index = min(max(capped, earliest[shard], index + 1), n_ranges)
            offset = forward.offsets[index]
        boundaries.append(index)
    return boundaries, inspected


class _RangeSizeIndex:
    """Prefix sums of range sizes in bytes. Multi-group ranges are treated as divisible anywhere."""

    def __init__(self, ranges: Sequence[GroupRange]) -> None:
        self.outline = ranges
        self.offsets = [0, *accumulate(group_range.n_bytes for group_range in ranges)]

    def stretch_at(self, offset: int | Fraction) -> int:
        return bisect_right(self.offsets, offset) - 1

    def is_divisible(self, index: int) -> bool:
        return index < len(self.outline) and self.outline[index].n_groups > 1

    def fill(self, capacity: int, n_shards: int) -> list[int]:
        """Pack shards greedily, with at least one group each, and return their end range indices."""
        boundaries, index, offset = [], 0, 0
        for _ in range(n_shards):
            limit_index = self.stretch_at(offset + capacity)
            if self.is_divisible(limit_index):
                index, offset = limit_index, offset + capacity
            else:
                index = min(max(limit_index, index + 1), len(self.outline))
                offset = self.offsets[index]
            boundaries.append(index)
        return boundaries


def _split_ranges(
    groups: DataFrame, ranges: set[GroupRange], fan_out: int
) -> list[GroupRange]:
    """Split each range into at most ``fan_out`` subranges."""
    width_exprs = []
    for width in {group_range.width for group_range in ranges}:
        bucket_ids = [
            group_range.first_row // width
            for group_range in ranges
            if group_range.width == width
        ]
        width_exprs.append(
            when(expr(f"first_row div {width}").isin(bucket_ids), width // fan_out)
        )
    subranges = (
        groups.withColumn("width", coalesce(*width_exprs))
        .filter("width IS NOT NULL")
        .groupBy("width", expr("first_row div width"))
        .agg(
            F.min("first_row").alias("first_row"),
            count("*").alias("n_groups"),
            F.sum("n_bytes").alias("n_bytes"),
        )
    )
    return [GroupRange(*row) for row in subranges.select(*GroupRange._fields).collect()]


def _binary_search_floor(sorted_values: list[int], value: Column) -> Column:
    """Build an expression that binary-searches for the index of the last entry <= ``value``."""
    entries = lit(sorted_values)
    steps = lit([1 << bit for bit in reversed(range(len(sorted_values).bit_length()))])
    return aggregate(
        steps,
        lit(0),
        lambda index, step: when(
            get(entries, index + step) <= value, index + step
        ).otherwise(index),
    )
