"""Change point detection by exact penalized segmentation into constant-level segments.

A segment's cost is the sum of absolute deviations from its median, so a single outlier is cheaper
to keep than to isolate. Each change point adds a penalty. A task holds one series in memory at a
time, so aggregate to calendar steps first to bound the series length regardless of key skew.
"""

from __future__ import annotations

from bisect import insort
from collections.abc import Iterator, Sequence
from itertools import pairwise
from statistics import median

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, size, sort_array, struct

from abasto.operators.python_rows import map_rows
from abasto.session import repartition_across_cores

_TIE_TOLERANCE = 1e-9


def segment_series(
    df: DataFrame,
    key_col: str,
    step_col: str,
    value_col: str,
    penalty: float,
    min_steps: int,
) -> DataFrame:
    """Return a row per segment: ``first_step``, ``last_step``, ``n_steps``, ``level``, ``shift``.

    ``df`` must have one finite value per key and step. Each segment spans at least ``min_steps``
    steps, and shorter series are dropped. ``shift`` is the change from the previous segment's
    level, or null for the first segment.
    """
    if penalty < 0 or min_steps < 1:
        raise ValueError(
            "The penalty must not be negative, and a period needs at least one step"
        )

    def segment_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, steps, values in rows:
            change_points = find_change_points(values, penalty, min_steps)
            prev_level = None
            for start, end in pairwise([0, *change_points, len(values)]):
                level = median(values[start:end])
                shift = None if prev_level is None else level - prev_level
                yield key, steps[start], steps[end - 1], end - start, level, shift
                prev_level = level

    series_df = (
        repartition_across_cores(df, key_col)
        .groupBy(key_col)
        .agg(sort_array(collect_list(struct(step_col, value_col))).alias("points"))
        .filter(size("points") >= min_steps)
        .select(
            key_col,
            col("points")[step_col].alias("steps"),
            col("points")[value_col].alias("values"),
        )
    )
    dtypes = dict(df.dtypes)
    range_schema = (
        f"first_step {dtypes[step_col]}, last_step {dtypes[step_col]}, n_steps bigint"
    )
    return map_rows(
        series_df,
        segment_partition,
        f"{key_col} {dtypes[key_col]}, {range_schema}, level double, shift double",
    )


def find_change_points(
    values: Sequence[float], penalty: float, min_steps: int
) -> list[int]:
    """Return the start index of each segment after the first.

    Cost ties are broken in favor of fewer change points, then earlier ones.
    """
    if len(values) < 2 * min_steps:
        return []
    costs = _compute_segment_costs(values, min_steps)
    # suffix_costs[k][i] is the minimum cost of values[i:] with k change points.
    suffix_costs = [costs[:, -1]]
    min_cost = suffix_costs[0][0]
    while (
        len(suffix_costs) < len(values) // min_steps
        and len(suffix_costs) * penalty < min_cost
    ):
        suffix_costs.append((costs + suffix_costs[-1]).min(axis=1) + penalty)
        min_cost = min(min_cost, suffix_costs[-1][0])

    n_change_points = next(
        k
        for k, suffix_cost in enumerate(suffix_costs)
        if suffix_cost[0] <= min_cost + _TIE_TOLERANCE
    )
    boundaries = [0]
    slack = min_cost + _TIE_TOLERANCE - suffix_costs[n_change_points][0]
    for suffix_cost in reversed(suffix_costs[:n_change_points]):
        total_costs = costs[boundaries[-1]] + suffix_cost
        excess = total_costs - total_costs.min()
        boundaries.append(int(np.argmax(excess <= slack)))
        slack -= excess[boundaries[-1]]
    return boundaries[1:]


def _compute_segment_costs(values: Sequence[float], min_steps: int) -> np.ndarray:
    """Return the L1 cost of each ``values[start:end]``: upper-half sum minus lower-half sum."""
    costs = np.full((len(values) + 1, len(values) + 1), np.inf)
    for start in range(len(values)):
        sorted_values, cost = [values[start]], 0.0
        costs[start, start + 1] = cost
        for end, value in enumerate(values[start + 1 :], start + 2):
            # Each new value adds its distance from the median interval of the preceding values.
            low = sorted_values[(len(sorted_values) - 1) // 2]
            high = sorted_values[len(sorted_values) // 2]
            costs[start, end] = cost = cost + max(low - value, value - high, 0)
            insort(sorted_values, value)
        costs[start, : start + min_steps] = np.inf
    return costs
