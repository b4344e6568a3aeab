"""Skyline (Pareto frontier) computation per group (Börzsönyi et al., 2001).

Dominance is transitive, so rows only need to be compared with non-dominated rows. Each group is
hash-partitioned into pages of bounded size, dominated rows are pruned within each page, and the
remaining rows are repartitioned. All rows are then compared with the remaining pages, of which
nearly every group has just one.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from abasto.operators.lookups import lookup_join
from abasto.operators.tiles import tiled_join
from abasto.session import materialize

PAGE_ROWS = 256


def with_dominating_row(
    df: DataFrame,
    key: str,
    costs: Sequence[Column],
    id_col: str,
    output_col: str,
    page_rows: int = PAGE_ROWS,
) -> DataFrame:
    """Add ``output_col``: the ``id_col`` of a dominating row with the same ``key``, or null.

    A row dominates another if none of its ``costs`` is higher and at least one is lower, so equal
    rows do not dominate each other. If several rows qualify, the first by costs and then ``id_col``
    is chosen, which is always on the skyline. Keys and costs must not be null. ``page_rows`` does
    not affect the result.
    """
    cost_fields = [f"cost_{index}" for index in range(len(costs))]
    point = struct(*(cost.alias(field) for cost, field in zip(costs, cost_fields)))
    rows_with_points = materialize(df.withColumn("_point", point), "points")

    def build_dominator_sql(point_sql: str) -> str:
        no_worse_sql = " AND ".join(
            f"rival._point.{field} <= {point_sql}.{field}" for field in cost_fields
        )
        return f"get(filter(_page, rival -> {no_worse_sql} AND rival._point <> {point_sql}), 0)"

    points = rows_with_points.groupBy(key, "_point").agg(F.min(id_col).alias("_name"))
    skyline_sql = f"filter(_page, own -> {build_dominator_sql('own._point')} IS NULL)"
    pages, one_page_per_group = _prune_dominated_points(
        points, key, skyline_sql, page_rows
    )
    if one_page_per_group:
        joined = lookup_join(rows_with_points, pages, key).withColumn(
            "_first", expr(build_dominator_sql("_point"))
        )
    else:
        dominators = tiled_join(points, pages, key).groupBy(key, "_point")
        dominators = dominators.agg(
            expr(f"min({build_dominator_sql('_point')}) AS _first")
        )
        joined = lookup_join(rows_with_points, dominators, key, "_point")
    return joined.withColumn(output_col, col("_first._name")).drop(
        "_point", "_page", "_first"
    )


def _prune_dominated_points(
    points: DataFrame, key: str, skyline_sql: str, page_rows: int
) -> tuple[DataFrame, bool]:
    """Return sorted pages containing all skyline points, and whether every group has one page.

    Stops early once an iteration prunes less than a quarter of the points in multi-page groups.
    """
    for iteration in count():
        page_counts = points.groupBy(key).agg(
            expr(f"ceil(count(*) / {int(page_rows)}) AS _n_pages")
        )
        pages = (
            lookup_join(points, page_counts, key)
            .groupBy(
                key, "_n_pages", expr(f"pmod(xxhash64({iteration}, _point), _n_pages)")
            )
            .agg(expr("sort_array(collect_list(struct(_point, _name))) AS _page"))
            .selectExpr(
                key, "_n_pages", "size(_page) AS _n_dealt", f"{skyline_sql} AS _page"
            )
        )
        pages = materialize(pages, "pages")
        multi_page_groups = pages.filter("_n_pages > 1")
        n_before, n_after = multi_page_groups.selectExpr(
            "sum(_n_dealt)", "sum(size(_page))"
        ).first()
        if not n_before or 4 * n_after > 3 * n_before:
            return pages.select(key, "_page"), not n_before
        points = pages.selectExpr(key, "inline(_page)")
