"""Deduplicate DataFrames to one row per key.

These functions use aggregations rather than windows. Partial aggregation means that even a heavily
skewed key shuffles only one row per task. Null keys form their own group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from abasto.functions.sqltext import quoted


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    order: str = "src_row",
    together: Sequence[str] = (),
) -> DataFrame:
    """Return the row with the smallest ``order`` per key. ``order`` must be unique and non-null.

    Columns are aggregated separately, so those unused downstream are pruned from the scan. Each one
    shuffles its own copy of ``order``; columns listed in ``together`` share a single copy, but are
    all read. ``aggregates`` are computed over all rows of the key.
    """
    value_cols = [column for column in df.columns if column not in keys]
    struct_fields = ", ".join(
        quoted(column) for column in value_cols if column in together
    )

    def build_min_by_expr(column: str) -> str:
        if column in together:
            return f"min_by(struct({struct_fields}), {quoted(order)}).{quoted(column)}"
        return f"min_by({quoted(column)}, {quoted(order)})"

    agg_exprs = [
        expr(f"{build_min_by_expr(column)} AS {quoted(column)}")
        for column in value_cols
    ]
    return df.groupBy(*keys).agg(*agg_exprs, *aggregates)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key, sorted by the ``order`` columns."""
    return _select_row_per_key(df, keys, "max_by", [quoted(column) for column in order])


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    *aggregates: Column,
    ties: Sequence[str] = ("src_row",),
) -> DataFrame:
    """Return the row with the latest ``date_col`` per key, breaking ties by the smallest ``ties``.

    Nulls rank last in both. Whole rows are aggregated, so select the required columns first. The
    result can be merged incrementally with new rows by applying the function again.
    """
    sort_exprs = [f"{quoted(date_col)} IS NULL", f"-unix_date({quoted(date_col)})"]
    for column in ties:
        sort_exprs += [f"{quoted(column)} IS NULL", quoted(column)]
    return _select_row_per_key(df, keys, "min_by", sort_exprs, *aggregates)


def deduplicate_rows(df: DataFrame, order: str = "src_row") -> DataFrame:
    """Collapse rows that differ only in ``order``, keeping its minimum and adding ``n_copies``."""
    value_cols = [quoted(column) for column in df.columns if column != order]
    return (
        df.groupBy(*value_cols)
        .agg(
            expr(f"min({quoted(order)}) AS {quoted(order)}"),
            expr("count(*) AS n_copies"),
        )
        .selectExpr(quoted(order), *value_cols, "n_copies")
    )


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_fn: str,
    sort_exprs: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    struct_fields = ", ".join(
        quoted(column) for column in df.columns if column not in keys
    )
    top_row = expr(
        f"{agg_fn}(struct({struct_fields}), struct({', '.join(sort_exprs)})) AS _winner"
    )
    return (
        df.groupBy(*keys)
        .agg(top_row, *aggregates)
        .selectExpr("*", "_winner.*")
        .drop("_winner")
    )
