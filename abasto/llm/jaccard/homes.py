"""Bucket candidate sets by prefix token and join them in tiles of bounded size.

Linked sets share at least one prefix token. Each such token maps to a bucket (``home``), keyed by
the smallest node with that token in its prefix. A set is assigned once to each bucket its prefix
maps to, so every link can be found within a single bucket.

A hot bucket of near-duplicates would make this join quadratic. To handle the skew, its members are
first clustered in linear time into groups whose internal links need no further search. Each bucket
then joins only the members outside its largest group against all of its members.
"""

from __future__ import annotations

from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, count, expr, size

from abasto.llm.corpus import join_materialized
from abasto.llm.jaccard.cliques import find_verified_cliques
from abasto.llm.jaccard.set_relations import LINKS_SCHEMA, link_tile
from abasto.operators.components import with_connected_components
from abasto.operators.lookups import lookup_join
from abasto.session import materialize, repartition_across_cores, get_parallelism

TILE_SETS = 256
TILE_TOKENS = 1 << 19

_MIN_BAND_SIZE = 32
_PROBES_PER_BUCKET = 16


def find_links(
    classes: DataFrame, ratio: Fraction, tile_sets: int, count_links: bool
) -> DataFrame:
    """Return rows with a linked ``node``, a partial ``n_links`` count and a reachable ``root``.

    Together the rows preserve the connected components of the similarity graph. With
    ``count_links``, each link is counted exactly once. A bucket is considered hot if it has more
    than ``tile_sets`` members.
    """
    bucket_members = _assign_buckets(classes)
    bucket_sizes = bucket_members.groupBy("home").agg(count("*").alias("crowd"))
    hot_buckets = materialize(bucket_sizes.filter(col("crowd") > tile_sets), "crowds")
    if hot_buckets.isEmpty():
        return _find_leader_links(bucket_members, ratio, tile_sets)
    groups = _probe_hot_buckets(bucket_members, hot_buckets, ratio, tile_sets)
    if count_links:
        groups = find_verified_cliques(classes, groups, ratio)
    cross_group_links = _find_leader_links(
        _assign_groups(bucket_members, groups), ratio, tile_sets
    )
    return groups.unionByName(cross_group_links)


def assign_component_roots(rows: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``root``, the smallest node in each row's connected component, and materialize."""
    edges = links.selectExpr("node AS a", "root AS b")
    return materialize(with_connected_components(rows, "node", edges, "root"), "roots")


def _assign_buckets(classes: DataFrame) -> DataFrame:
    """Return one row per class and bucket (``home``).

    ``own_positions`` lists the positions of the prefix tokens that map to the bucket. Each class
    starts in its own ``group`` with ``leads`` set to true.
    """
    prefixes = classes.selectExpr(
        "node", "posexplode(slice(shared, 1, n_prefix)) AS (at, token)"
    )
    token_buckets = (
        prefixes.groupBy("token")
        .agg(F.min("node").alias("home"), count("*").alias("n"))
        .filter("n > 1")
    )
    assignments = (
        lookup_join(prefixes, token_buckets, "token")
        .filter("home IS NOT NULL")
        .groupBy("node", "home")
        .agg(collect_list("at").alias("own_positions"))
    )
    bucket_members = assignments.join(
        classes.drop("class_key", "first_id"), "node", "left"
    )
    materialized = materialize(
        bucket_members.withColumn("n_tokens", size("shared")), "visits"
    )
    return materialized.selectExpr("*", "node AS group", "true AS leads")


def _probe_hot_buckets(
    bucket_members: DataFrame, hot_buckets: DataFrame, ratio: Fraction, tile_sets: int
) -> DataFrame:
    """Join a sample of each hot bucket against all its members; return one row per linked node."""
    is_sampled = expr(
        f"pmod(xxhash64(home, node), crowd) < {min(_PROBES_PER_BUCKET, tile_sets)}"
    )
    hot_members = bucket_members.join(hot_buckets, "home").withColumn(
        "leads", is_sampled
    )
    links = _find_leader_links(hot_members, ratio, tile_sets)
    return assign_component_roots(
        links.groupBy("node").agg(F.sum("n_links").alias("n_links")), links
    )


def _assign_groups(bucket_members: DataFrame, groups: DataFrame) -> DataFrame:
    """Assign each member's ``group``, and set ``leads`` to false for a bucket's largest group."""
    members_with_root = bucket_members.join(
        groups.select("node", "root"), "node", "left"
    )
    largest_groups = (
        members_with_root.filter("root IS NOT NULL")
        .groupBy("home", "root")
        .agg(count("*").alias("n"))
        .groupBy("home")
        .agg(expr("max(struct(n, root)).root AS largest"))
    )
    return (
        join_materialized(members_with_root, largest_groups, "home", "left")
        .withColumn("group", coalesce("root", "node"))
        .withColumn("leads", expr("NOT group <=> largest"))
    )


def _find_leader_links(
    bucket_members: DataFrame, ratio: Fraction, tile_sets: int
) -> DataFrame:
    """Materialize the links between each leader (``leads``) and the other groups in its bucket.

    Leaders and followers are hash-partitioned into separate bands. Each leader band is paired with
    every band in the bucket, and each pair forms one tile.
    """
    band_limits = tile_sets, get_parallelism(bucket_members.sparkSession)
    band_counts = bucket_members.groupBy("home").agg(
        _n_bands("leads", *band_limits).alias("n_leading"),
        _n_bands("NOT leads", *band_limits).alias("n_following"),
    )
    band_sql = "IF(leads, 0, n_leading) + pmod(xxhash64(node), IF(leads, n_leading, n_following))"
    last_paired_band_sql = "n_leading + IF(leads, n_following, 0) - 1"
    tiles = (
        join_materialized(
            bucket_members,
            band_counts.filter("n_leading > 1 OR n_following > 0"),
            "home",
            "left",
        )
        .fillna({"n_leading": 1, "n_following": 0})
        .filter("n_leading > 0")
        .withColumn("band", expr(band_sql))
        .withColumn("other", expr(f"explode(sequence(0, {last_paired_band_sql}))"))
        .selectExpr(
            *"home node group weight n_shingles shared n_prefix own_positions".split(),
            "greatest(band, other) * n_leading + least(band, other) AS tile",
            "band <= other AS probing",
            "band >= other AS indexed",
        )
    )

    def process_tile(tile: pa.Table) -> pa.Table:
        return link_tile(tile, ratio)

    grouped = repartition_across_cores(tiles, "home", "tile").groupBy("home", "tile")
    return materialize(grouped.applyInArrow(process_tile, LINKS_SCHEMA), "links")


def _n_bands(condition: str, tile_sets: int, n_tasks: int) -> Column:
    """Compute the number of bands for the bucket members that match ``condition``.

    Hot buckets may be split further than the size limits require, to get about two tiles per task.
    """
    n_sets = f"count_if({condition})"
    n_tokens = f"sum(IF({condition}, n_tokens, 0))"
    bands_for_parallelism = f"least({n_sets} / {_MIN_BAND_SIZE}, 2 * sqrt({n_tasks}))"
    bands_for_size_limits = f"{n_sets} / {tile_sets}, {n_tokens} / {TILE_TOKENS}"
    return expr(
        f"least(ceil(greatest({bands_for_size_limits}, {bands_for_parallelism})), {n_sets})"
    )
