"""Skew handling for many-to-many joins.

Spark detects skew by input size, so it misses keys with few input rows but many output pairs. This
module splits each key's cross product into a grid of tiles with about ``tile_size`` rows per side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from abasto.operators.lookups import lookup_join, union_all
from abasto.session import materialize, repartition_across_cores

TILE_SIZE = 300


def partition_into_tiles(
    left: DataFrame, right: DataFrame, key: str, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Union both sides, flagged by ``is_left``, and partition them by ``key`` and ``tile``.

    Each left/right pair of a key shares exactly one tile. Keys found on only one side are dropped.
    """
    sides = left.selectExpr("*", "true AS is_left"), right.selectExpr(
        "*", "false AS is_left"
    )
    combined = materialize(union_all(sides), "tiles")
    grid_sizes = combined.groupBy(key).agg(
        expr(f"ceil(count_if(is_left) / {tile_size}) AS _height"),
        expr(f"ceil(count_if(NOT is_left) / {tile_size}) AS _width"),
    )
    grid_row = "pmod(_hash, _height)"
    grid_column = "pmod(_hash, _width)"
    tile_ids = f"""IF(is_left,
        sequence({grid_row} * _width, ({grid_row} + 1) * _width - 1),
        sequence({grid_column}, _height * _width - 1, _width))"""
    tiled = (
        lookup_join(combined.selectExpr("*", "xxhash64(*) AS _hash"), grid_sizes, key)
        .filter("_height > 0 AND _width > 0")
        .selectExpr("* EXCEPT (_hash, _height, _width)", f"explode({tile_ids}) AS tile")
    )
    return repartition_across_cores(tiled, key, "tile")


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Inner join on ``key``, the only shared column, spreading skewed keys across many tasks."""
    tiles = partition_into_tiles(left, right, key, tile_size)
    left_tiles = tiles.filter("is_left").select("tile", *left.columns)
    right_tiles = tiles.filter("NOT is_left").select("tile", *right.columns)
    return left_tiles.join(right_tiles.hint("merge"), [key, "tile"]).drop("tile")
