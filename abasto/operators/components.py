"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is an aggregation and a lookup join, so neither a component nor a node's neighbors have
to fit in one task's memory. The number of iterations is logarithmic in the path length.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterator
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from abasto.operators.lookups import lookup_join, with_membership_flag, union_all
from abasto.operators.python_rows import map_rows
from abasto.session import materialize


class DisjointSets:
    """In-memory union-find for a single task. Each set's root is its smallest member."""

    def __init__(self) -> None:
        self.parents: dict[Hashable, Hashable] = {}

    def find(self, member: Hashable) -> Hashable:
        root = member
        while root in self.parents:
            root = self.parents[root]
        while member != root:
            self.parents[member], member = root, self.parents[member]
        return root

    def union(self, a: Hashable, b: Hashable) -> None:
        smaller, larger = sorted((self.find(a), self.find(b)))
        if smaller != larger:
            self.parents[larger] = smaller


def with_connected_components(
    df: DataFrame,
    node_col: str,
    edges_df: DataFrame,
    component_col: str,
    local_links: int = 200_000,
) -> DataFrame:
    """Add ``component_col``: the smallest node reachable via ``edges_df`` (columns ``a``, ``b``).

    Between iterations, each task contracts paths within batches of ``local_links`` edges, similar
    to a partial aggregation. Converged components are removed from the loop, so one long path
    does not cause all the others to be reprocessed.
    """
    edges = edges_df.filter("a <> b").selectExpr(
        "greatest(a, b) AS child", "least(a, b) AS parent"
    )
    stars = []
    while True:
        edges = materialize(
            _contract_edges(edges.distinct(), local_links), "components"
        )
        if _find_unconverged_children(edges).isEmpty():
            break
        converged_edges, edges = _split_off_stars(edges)
        stars.append(converged_edges)
        edges = _small_star(_large_star(edges))
    joined_df = lookup_join(
        df, union_all([*stars, edges]).toDF(node_col, component_col), node_col
    )
    return joined_df.withColumn(component_col, coalesce(component_col, node_col))


def _contract_edges(edges: DataFrame, local_links: int) -> DataFrame:
    def contract_partition(pairs: Iterator[tuple]) -> Iterator[tuple]:
        while batch := list(islice(pairs, local_links)):
            union_find = DisjointSets()
            for child, parent in batch:
                union_find.union(child, parent)
            yield from ((child, union_find.find(child)) for child in union_find.parents)

    node_type = dict(edges.dtypes)["child"]
    # Edges spread thinly over many partitions rarely share a node, so coalesce into full batches.
    materialized_df = materialize(edges, "components")
    coalesced_df = materialized_df.coalesce(materialized_df.count() // local_links + 1)
    return map_rows(
        coalesced_df, contract_partition, f"child {node_type}, parent {node_type}"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each child to its parent's smallest parent, if there is one."""
    grandparents = _get_min_parents(edges).withColumnRenamed("child", "parent")
    joined_df = lookup_join(edges, grandparents, "parent")
    return joined_df.selectExpr(
        "child", "coalesce(smallest, parent) AS parent"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each child's smallest parent and attach its other parents to that node."""
    joined_df = lookup_join(edges, _get_min_parents(edges), "child")
    child_expr = "IF(parent = smallest, child, parent)"
    return joined_df.selectExpr(f"{child_expr} AS child", "smallest AS parent")


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("child").agg(expr("min(parent) AS smallest"))


def _find_unconverged_children(edges: DataFrame) -> DataFrame:
    """Return the child nodes that have multiple parents or children of their own."""
    endpoints = edges.selectExpr(
        "stack(2, child, true, parent, false) AS (child, has_parent)"
    )
    is_unconverged = expr("bool_or(has_parent) AND count(*) > 1 AS unsettled")
    return endpoints.groupBy("child").agg(is_unconverged).filter("unsettled")


def _split_off_stars(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``edges`` into converged star components (a root with only leaves) and the rest."""
    unconverged_edges = lookup_join(
        edges, _find_unconverged_children(edges), "child"
    ).filter("unsettled")
    active_nodes = unconverged_edges.selectExpr(
        "explode(array(child, parent)) AS parent"
    )
    flagged_df = materialize(
        with_membership_flag(edges, active_nodes, "parent", "busy"), "components"
    )
    return flagged_df.filter("NOT busy").drop("busy"), flagged_df.filter("busy").drop(
        "busy"
    )
