"""Mine closed frequent itemsets and their rules by prefix-preserving closure (Uno et al., 2004).

An itemset is closed if adding any item reduces its support. Only closed itemsets are visited, so
three identical baskets of 200 items produce one itemset rather than 2**200. Items are ranked by
ascending frequency. Each search branch adds one item, its pivot, and then takes the closure: all
items common to its baskets. The branch is pruned if the closure adds an item ranked before the
pivot, because that itemset belongs to another branch.

Spark expands the search one level at a time with joins and aggregations. Once a branch is small
enough it is mined locally within a task, so no task holds all the baskets of a common item.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    bit_xor,
    collect_list,
    desc,
    expr,
    lit,
    row_number,
    xxhash64,
)

from abasto.operators.lookups import lookup_join, with_membership_flag, union_all
from abasto.operators.ordering import number_rows
from abasto.operators.python_rows import map_rows
from abasto.operators.tiles import tiled_join
from abasto.session import materialize, run_concurrently, repartition_across_cores

TASK_ROWS = 50_000

# Up to this rank limit, Spark selects the largest baskets within each task before the shuffle.
_MOST_SPARED = 1_000
_SETS_SCHEMA = "ranks array<bigint>, n_baskets bigint"


def mine_closed_itemset_rules(
    basket_items: DataFrame, min_baskets: int, max_task_rows: int = TASK_ROWS
) -> DataFrame:
    """Return one association rule per ``item`` of each closed frequent itemset of size two or more.

    ``basket_items`` has the columns ``basket`` and ``item``; duplicates and rows with a null are
    ignored. An itemset is described by its sorted ``items`` and its support ``n_baskets``, which is
    at least ``min_baskets``. ``confidence`` is the fraction of baskets containing all the other
    items that also contain this one, and ``lift`` divides that by the item's relative support.
    ``max_task_rows`` limits the rows a task holds in memory and does not affect the result.
    """
    if min_baskets < 1:
        raise ValueError("min_baskets must be at least 1")
    basket_items = materialize(
        basket_items.select("basket", "item").dropna().distinct(), "baskets"
    )
    ranked, total_baskets = run_concurrently(
        basket_items.sparkSession,
        lambda: materialize(_rank_frequent_items(basket_items, min_baskets), "items"),
        basket_items.select("basket").distinct().count,
    )
    basket_ranks = (
        lookup_join(basket_items, ranked, "item")
        .filter("item = first_twin")
        .select("basket", "rank")
    )
    itemsets = _mine_closed_itemsets(
        materialize(basket_ranks, "baskets"), min_baskets, max_task_rows
    )
    itemsets = materialize(
        itemsets.withColumn("set_key", _itemset_key("ranks")), "itemsets"
    )

    members = itemsets.selectExpr("set_key", "n_baskets", "explode(ranks) AS rank")
    # Removing one item from a closed itemset leaves either a closed itemset or the same support.
    antecedents = itemsets.selectExpr("set_key AS rest_key", "n_baskets AS n_with_rest")
    return (
        lookup_join(
            members.withColumn("rest_key", _itemset_key_without("rank")),
            antecedents,
            "rest_key",
        )
        .join(ranked, "rank")
        .selectExpr(
            "*",
            "IF(n_twins > 1, 1D, n_baskets / coalesce(n_with_rest, n_baskets)) AS confidence",
            f"confidence * {total_baskets} / n_holding AS lift",
        )
        .groupBy("set_key", "n_baskets")
        .agg(expr("sort_array(collect_list(struct(item, confidence, lift))) AS rules"))
        .filter("size(rules) > 1")
        .selectExpr("rules.item AS items", "n_baskets", "inline(rules)")
    )


def _rank_frequent_items(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Rank frequent items by ascending support. Items in exactly the same baskets share a rank."""
    fingerprint = array(*(bit_xor(xxhash64(lit(seed), "basket")) for seed in (0, 1)))
    items = basket_items.groupBy("item").agg(
        expr("count(*) AS n_holding"), fingerprint.alias("key")
    )
    items = materialize(items.filter(f"n_holding >= {min_baskets}"), "items")
    equivalence_classes = items.groupBy("n_holding", "key").agg(
        expr("count(*) AS n_twins"), expr("min(item) AS first_twin")
    )
    ranked = number_rows(equivalence_classes, ["n_holding", "first_twin"], "rank")
    return lookup_join(items, ranked, "n_holding", "key").drop("key")


def _mine_closed_itemsets(
    basket_ranks: DataFrame, min_baskets: int, max_task_rows: int
) -> DataFrame:
    """Return ``ranks`` and ``n_baskets`` for every closed frequent itemset, including singletons.

    A ``branch`` is identified by the ``path`` of its pivots. Its ``n_before`` field counts the
    items of the parent itemset that are ranked before the branch's pivot.
    """

    def mine_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (path, n_before), branch_rows in groupby(rows, lambda row: row[:2]):
            yield from _search(
                [row[2] for row in branch_rows], path[-1], n_before, min_baskets
            )

    results = []
    branches = basket_ranks.selectExpr(
        "struct(array(rank) AS path, 0 AS n_before) AS branch", "basket"
    )
    while True:
        cells = materialize(
            _filter_frequent_items(branches, basket_ranks, min_baskets), "branches"
        )
        large_branches = (
            cells.groupBy("branch").count().filter(f"count > {int(max_task_rows)}")
        )
        large_branches = materialize(large_branches, "large-branches")
        cells = with_membership_flag(cells, large_branches, "branch", "is_large")
        baskets = (
            repartition_across_cores(cells.filter("NOT is_large"), "branch")
            .groupBy("branch", "basket")
            .agg(collect_list("rank").alias("ranks"))
            .sortWithinPartitions("branch")
        )
        results.append(
            map_rows(baskets.select("branch.*", "ranks"), mine_partition, _SETS_SCHEMA)
        )
        if large_branches.isEmpty():
            return union_all(results)
        closed, branches = _expand_branches(cells.filter("is_large"))
        results.append(closed)


def _filter_frequent_items(
    branches: DataFrame, basket_ranks: DataFrame, min_baskets: int
) -> DataFrame:
    """Return each branch's baskets with the items frequent in that branch, and their support ``n``.

    A frequent item must appear in some basket other than the branch's ``min_baskets - 1`` largest.
    Those largest baskets are therefore never exploded, only probed for the items found in the
    others. This avoids copying a basket that contains most items into every item's branch.
    """
    sizes = basket_ranks.groupBy("basket").agg(expr("count(*) AS size"))
    by_size = Window.partitionBy("branch").orderBy(desc("size"), "basket")
    ranked = lookup_join(branches, sizes, "basket").withColumn(
        "turn", row_number().over(by_size)
    )
    largest = ranked.filter(f"turn < {min(min_baskets, _MOST_SPARED)}").select(
        branches.columns
    )
    largest = materialize(largest, "largest")
    remaining = branches.join(largest, branches.columns, "left_anti")
    exploded = materialize(tiled_join(remaining, basket_ranks, "basket"), "cells")

    probe_baskets = largest.groupBy("branch").agg(
        collect_list("basket").alias("baskets")
    )
    probe_matches = (
        lookup_join(
            exploded.select("branch", "rank").distinct(), probe_baskets, "branch"
        )
        .selectExpr("branch", "rank", "explode(baskets) AS basket")
        .join(basket_ranks, ["basket", "rank"], "left_semi")
    )
    cells = exploded.unionByName(materialize(probe_matches, "cells"))
    counts = cells.groupBy("branch", "rank").agg(expr("count(*) AS n"))
    return lookup_join(
        cells, counts.filter(f"n >= {min_baskets}"), "branch", "rank"
    ).dropna()


def _expand_branches(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the closed itemset of each unpruned branch, and the baskets of its child branches."""
    counts = cells.select("branch", "rank", "n").distinct()
    pivot = "element_at(branch.path, -1)"
    supports = counts.filter(f"rank = {pivot}").selectExpr("branch", "n AS n_baskets")
    closed = (
        lookup_join(counts, supports, "branch")
        .filter("n = n_baskets")
        .groupBy("branch", "n_baskets")
        .agg(collect_list("rank").alias("ranks"))
        .filter(f"size(filter(ranks, own -> own < {pivot})) = branch.n_before")
    )
    closed = materialize(closed, "closed")
    child_expr = """struct(array_append(branch.path, rank) AS path,
        size(filter(ranks, own -> own < rank)) AS n_before)"""
    children = lookup_join(cells.filter(f"rank > {pivot}"), closed, "branch").filter(
        "n < n_baskets"
    )
    return closed.drop("branch"), children.selectExpr(
        f"{child_expr} AS branch", "basket"
    )


def _search(
    baskets: list[list[int]], pivot: int, n_before: int, min_baskets: int
) -> Iterator[tuple[list[int], int]]:
    """Yield the closed itemsets of a branch and its descendants, depth first."""
    stack = [(baskets, pivot, n_before)]
    while stack:
        baskets, pivot, n_before = stack.pop()
        baskets_by_rank = defaultdict(list)
        for basket in baskets:
            for rank in basket:
                baskets_by_rank[rank].append(basket)
        closed = [
            rank
            for rank, subset in baskets_by_rank.items()
            if len(subset) == len(baskets)
        ]
        if sum(rank < pivot for rank in closed) == n_before:
            yield closed, len(baskets)
            stack += (
                (subset, rank, sum(other < rank for other in closed))
                for rank, subset in baskets_by_rank.items()
                if rank > pivot and min_baskets <= len(subset) < len(baskets)
            )


def _itemset_key(ranks_col: str) -> Column:
    """Return a 128-bit XOR hash of an itemset, from which an item can be removed by another XOR."""
    halves = (
        f"reduce({ranks_col}, 0L, (key, own) -> key ^ xxhash64({i}, own))"
        for i in (0, 1)
    )
    return array(*map(expr, halves))


def _itemset_key_without(rank_col: str) -> Column:
    return array(*(expr(f"set_key[{i}] ^ xxhash64({i}, {rank_col})") for i in (0, 1)))
