"""Detect likely duplicate materials, descriptions and requesters in the master data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from abasto.operators.components import with_connected_components
from abasto.operators.lookups import lookup_join
from abasto.operators.spellings import link_similar_spellings
from abasto.operators.word_sets import find_similar_texts
from abasto.plans import prepare
from abasto.plans.requesters import match_requesters
from abasto.session import materialize


def cluster_material_families(requisitions: DataFrame) -> DataFrame:
    """Cluster materials that are connected through shared descriptions into families.

    ``family_id`` is the smallest material code in the family. Materials that share a description
    get one edge to the smallest code among them, rather than pairwise edges.
    """
    materials = prepare.normalize_codes(requisitions.select("material", "description"))
    materials = materials.filter("material IS NOT NULL")
    material_descriptions = materials.filter("description <> ''").distinct()
    min_materials = material_descriptions.groupBy("description").agg(
        expr("min(material) AS b")
    )
    edges = lookup_join(material_descriptions, min_materials, "description").selectExpr(
        "material AS a", "b"
    )
    members = with_connected_components(
        materials.select("material").distinct(), "material", edges, "family_id"
    )
    family_sizes = members.groupBy("family_id").agg(expr("count(*) AS family_size"))
    return lookup_join(members, family_sizes, "family_id")


def find_similar_descriptions(
    requisitions: DataFrame, threshold: float = 0.8
) -> DataFrame:
    """Find near-duplicate descriptions, which cause one article to have several unit prices."""
    return find_similar_texts(requisitions, "description", threshold)


def cluster_unknown_requesters(
    requisitions: DataFrame, requester_master: DataFrame, threshold: int = 80
) -> DataFrame:
    """Cluster similar requester names that have no match in the master data.

    The most frequent spelling in each cluster becomes its ``proposed_name``.
    """
    name_counts = (
        requisitions.filter("requester <> ''")
        .groupBy(expr("upper(requester) AS requester"))
        .agg(expr("count(*) AS n_rows"))
    )
    matched_df = match_requesters([requisitions], requester_master, threshold)
    unmatched_df = materialize(
        name_counts.join(matched_df, "requester", "left_anti"), "unknown-requesters"
    )
    edges = link_similar_spellings(unmatched_df, "requester", threshold)
    members = with_connected_components(unmatched_df, "requester", edges, "cluster")
    clusters = members.groupBy("cluster").agg(
        expr("min_by(requester, struct(-n_rows, requester)) AS proposed_name"),
        expr("count(*) AS cluster_size"),
    )
    return lookup_join(members, clusters, "cluster").drop("cluster")
