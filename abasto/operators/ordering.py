"""Skew-resistant row numbers, running sums, lag/lead values and medians.

A standard window sorts each group in a single task. Here rows are range-partitioned and sorted by
group and order, then split into slices of bounded size, so a skewed group spans many slices.
Windows run per slice, and a small table carries counts, sums and boundary values between slices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    expr,
    lag,
    lead,
    max_by,
    min_by,
    when,
    zeroifnull,
)

from abasto.operators.lookups import lookup_join
from abasto.session import checkpoint

SLICE_ROWS = 1 << 16

# monotonically_increasing_id reserves this many IDs for each partition.
_ROW_ID_PARTITION_STRIDE = 1 << 33


def number_rows(
    rows: DataFrame, order: Sequence[Column | str], position: str
) -> DataFrame:
    """Sort globally and add a 1-based row number. Partitions stay sorted, ready for writing."""
    sliced = _sort_into_slices(rows, order, _ROW_ID_PARTITION_STRIDE)
    # One row per partition keeps both the unpartitioned window and the broadcast small.
    preceding_slices_window = Window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = sliced.groupBy("_slice").agg(
        F.sum(count("*")).over(preceding_slices_window).alias("_offset")
    )
    row_number = expr(f"coalesce(_offset, 0) + _place % {_ROW_ID_PARTITION_STRIDE} + 1")
    numbered = sliced.join(broadcast(offsets), "_slice", "left").withColumn(
        position, row_number
    )
    return numbered.drop("_slice", "_place", "_offset")


def scan_in_order(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    *,
    position: str | None = None,
    running: Mapping[str, str] | None = None,
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add window columns partitioned by ``keys`` and sorted by ``order``, which should be unique.

    ``position`` names a column for the 1-based row number within each group. The other options map
    output columns to input columns: ``running`` for the cumulative sum including the current row
    (nulls count as 0), ``previous`` for the lag and ``following`` for the lead. With no keys, the
    whole DataFrame is one group.
    """
    sliced = _sort_into_slices(rows, [*keys, *order], SLICE_ROWS)
    slice_window = Window.partitionBy("_slice", *keys).orderBy("_place")
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    group_window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_slices_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    carry_cols: list[Column] = []

    def register_carry(cross_slice_expr: Column) -> Column:
        name = f"_carried_{len(carry_cols)}"
        carry_cols.append(cross_slice_expr.alias(name))
        return col(name)

    output_cols = {}
    if position:
        row_offset = register_carry(F.sum(count("*")).over(preceding_slices_window))
        output_cols[position] = zeroifnull(row_offset) + F.row_number().over(
            slice_window
        )
    for name, column in (running or {}).items():
        sum_offset = register_carry(F.sum(F.sum(column)).over(preceding_slices_window))
        output_cols[name] = zeroifnull(sum_offset) + zeroifnull(
            F.sum(column).over(running_window)
        )
    for column_map, shift, boundary_agg in (
        (previous, lag, max_by),
        (following, lead, min_by),
    ):
        for name, column in (column_map or {}).items():
            adjacent_value = register_carry(
                shift(boundary_agg(column, "_place")).over(group_window)
            )
            is_boundary = shift("_place").over(slice_window).isNull()
            output_cols[name] = when(is_boundary, adjacent_value).otherwise(
                shift(column).over(slice_window)
            )

    # Only groups that span multiple slices need carry values: at most two groups per slice.
    n_slices = count("*").over(Window.partitionBy(*keys)).alias("_n_slices")
    bounds = expr("min(_place) AS _from"), expr("max(_place) AS _to")
    carry_df = (
        sliced.groupBy("_slice", *keys)
        .agg(n_slices, *bounds, *carry_cols)
        .filter("_n_slices > 1")
        .withColumnRenamed("_slice", "_cut_slice")
        .drop(*keys)
    )
    joined = sliced.join(
        carry_df, expr("_slice = _cut_slice AND _place BETWEEN _from AND _to"), "left"
    )
    return joined.withColumns(output_cols).drop("_slice", "_place", *carry_df.columns)


def exact_median(
    rows: DataFrame, keys: Sequence[str], value: str, median: str
) -> DataFrame:
    """Compute the exact median of non-null ``value`` per group without holding a group in memory.

    Duplicate values are counted first, because range partitioning cannot split them across tasks.
    """
    counts = (
        rows.dropna(subset=[value]).groupBy(*keys, value).agg(expr("count(*) AS _n"))
    )
    ranked = scan_in_order(counts, keys, [value], running={"_at_most": "_n"})
    group_sizes = ranked.groupBy(*keys).agg(expr("sum(_n) AS _size"))
    return (
        lookup_join(ranked, group_sizes, *keys, null_safe=True)
        .filter("_size BETWEEN 2 * (_at_most - _n) AND 2 * _at_most")
        .groupBy(*keys)
        .agg(avg(value).alias(median))
    )


def _sort_into_slices(
    rows: DataFrame, order: Sequence[Column | str], slice_rows: int
) -> DataFrame:
    """Sort rows and add row and slice IDs, checkpointing so that slice boundaries stay stable."""
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed = checkpoint(
        sorted_df.selectExpr("*", "monotonically_increasing_id() AS _place")
    )
    return indexed.selectExpr("*", f"_place div {slice_rows} AS _slice")
