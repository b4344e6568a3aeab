"""Sorted neighbourhood blocking for record linkage (Hernández and Stolfo, 1995).

Records are paired with targets that share a blocking key, such as amount and material. A plain join
would produce the Cartesian product within each block. Instead, both sides are sorted together,
using a distributed sort for skewed blocks, and each record is paired with the nearest targets in
its block. The work is linear in block size, and blocks with few targets still yield every pair.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    expr,
    isnotnull,
    least,
    lit,
    when,
    xxhash64,
)

from abasto.operators.lookups import lookup_join, union_all
from abasto.operators.ordering import scan_in_order
from abasto.session import materialize

# Approximate row count at which a block is split across tasks. Does not affect the result.
CROWDED_ROWS = 1 << 16
# Block sizes are estimated by sampling one in this many rows.
_SIZING_STEP = 256


def generate_candidate_pairs(
    records: DataFrame,
    targets: DataFrame,
    blocking_keys: Sequence[Sequence[str]],
    order: str,
    reach: int,
) -> DataFrame:
    """Return ``record_id``, ``target_id`` pairs, once per block in which they are neighbours.

    Both inputs must have a unique ``id``, the ``order`` column and the ``blocking_keys`` columns. A
    row with a null in a blocking key is excluded from that block. Each record is paired with up to
    ``reach`` targets on either side. Targets sort before records on ties, and nulls sort first.
    """
    if reach < 1:
        raise ValueError("reach must be at least 1")
    sides = (
        _assign_blocks(records, blocking_keys, order).selectExpr(
            "*", "id AS record_id", "0 AS is_target"
        ),
        _assign_blocks(targets, blocking_keys, order).selectExpr(
            "*", "id AS target_id", "1 AS is_target"
        ),
    )
    combined = union_all(side.drop("id") for side in sides)
    sort_cols = [order, desc("is_target"), "target_id", "record_id"]
    sampled_blocks = combined.filter(
        f"pmod(xxhash64(record_id, target_id), {_SIZING_STEP}) = 0"
    ).groupBy("block")
    skewed_blocks = (
        sampled_blocks.count()
        .filter(col("count") * _SIZING_STEP >= CROWDED_ROWS)
        .select("block")
    )
    # Small enough to broadcast: at most one skewed block per CROWDED_ROWS rows.
    skewed_blocks = materialize(skewed_blocks, "crowded-blocks")
    if skewed_blocks.isEmpty():
        return _pair_within_partitions(combined, sort_cols, reach)
    regular_df, skewed_df = (
        combined.join(broadcast(skewed_blocks), "block", how)
        for how in ("anti", "semi")
    )
    pairs = _pair_within_partitions(regular_df, sort_cols, reach)
    return pairs.union(_pair_across_partitions(skewed_df, sort_cols, reach))


def _pair_within_partitions(
    df: DataFrame, sort_cols: Sequence[Column | str], reach: int
) -> DataFrame:
    """Generate pairs with a single shuffle, for blocks that fit in one task."""
    block_window = Window.partitionBy("block")
    running_window = block_window.orderBy(*sort_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    neighbour_window = block_window.orderBy("place").rangeBetween(
        1 - int(reach), int(reach)
    )
    return (
        df.withColumn("place", F.sum("is_target").over(running_window))
        .withColumn("targets", collect_list("target_id").over(neighbour_window))
        .filter("is_target = 0")
        .selectExpr("record_id", "explode(targets) AS target_id")
    )


def _pair_across_partitions(
    df: DataFrame, sort_cols: Sequence[Column | str], reach: int
) -> DataFrame:
    """Generate pairs with a distributed sort, for blocks of any size."""
    ranked = scan_in_order(df, ["block"], sort_cols, running={"place": "is_target"})
    ranked = ranked.select("block", "record_id", "target_id", "place", "is_target")
    ranked = materialize(ranked, "neighbourhoods", "is_target")

    # Group targets into pages, sized so that a neighbourhood spans at most two.
    page_size = 2 * int(reach)
    target_pages = (
        ranked.filter("is_target = 1")
        .groupBy("block", expr(f"place div {page_size} AS page"))
        .agg(expr("collect_list(struct(target_id, place AS target_place)) AS targets"))
    )
    lower_bound = f"greatest(place - {reach - 1}, 0)"
    upper_bound = f"place + {reach}"
    record_pages = ranked.filter("is_target = 0").selectExpr(
        "*",
        f"explode(sequence({lower_bound} div {page_size}, ({upper_bound}) div {page_size})) AS page",
    )
    return (
        lookup_join(record_pages, target_pages, "block", "page")
        .selectExpr("record_id", "place", "inline(targets)")
        .filter(f"target_place BETWEEN {lower_bound} AND {upper_bound}")
        .select("record_id", "target_id")
    )


def _assign_blocks(
    rows: DataFrame, blocking_keys: Sequence[Sequence[str]], order: str
) -> DataFrame:
    """Emit one row per hashed blocking key. Hash collisions only add a few extra candidates."""
    block_hashes = (
        when(
            least(lit(True), *map(isnotnull, key_cols)), xxhash64(lit(index), *key_cols)
        )
        for index, key_cols in enumerate(blocking_keys)
    )
    exploded = rows.select("id", order, explode(array(*block_hashes)).alias("block"))
    return exploded.filter("block IS NOT NULL")
