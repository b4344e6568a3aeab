"""Verify that a group of similar sets forms a clique, without pairwise comparisons.

For any set ``C``, if ``A`` contains ``a`` of its members and ``B`` contains ``b``, their overlap is
at least ``a + b - |C|``. They link at threshold ``t`` if this reaches ``t / (1 + t)`` of
``|A| + |B|``. It is sufficient for each set to independently satisfy its side of the bound,
``2a - |C| >= 2 |A| t / (1 + t)``. That is easiest when ``C`` is the consensus set: the tokens
present in a majority of the sets.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from abasto.llm.corpus import join_materialized
from abasto.session import materialize


def find_verified_cliques(
    classes: DataFrame, groups: DataFrame, ratio: Fraction
) -> DataFrame:
    """Return the nodes that satisfy the consensus bound for their ``root`` in ``groups``.

    ``n_links`` is the total weight of the clique's other nodes, and ``root`` is its smallest node.
    """
    members = classes.join(groups.select("node", "root"), "node")
    postings = members.selectExpr(
        "node", "root", "weight", "n_shingles", "explode(shared) AS token"
    )
    consensus = _consensus_tokens(postings, groups)
    overlap_counts = (
        postings.join(consensus, ["root", "token"], "left_semi")
        .groupBy("node", "root", "weight", "n_shingles")
        .agg(count("*").alias("n_agreed"))
    )
    consensus_sizes = consensus.groupBy("root").agg(count("*").alias("n_consensus"))
    scaled_margin = expr("2 * n_agreed - n_consensus") * (
        ratio.numerator + ratio.denominator
    )
    meets_bound = scaled_margin >= col("n_shingles") * 2 * ratio.numerator
    verified = materialize(
        join_materialized(overlap_counts, consensus_sizes, "root").filter(meets_bound),
        "near-consensus",
    )

    clique_totals = verified.groupBy("root").agg(
        F.sum("weight").alias("total"), F.min("node").alias("first")
    )
    output_exprs = ("node", "total - weight AS n_links", "first AS root")
    return materialize(
        join_materialized(verified, clique_totals, "root").selectExpr(*output_exprs),
        "cliques",
    )


def _consensus_tokens(postings: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the tokens present in more than half of the nodes of each ``root``."""
    token_counts = postings.groupBy("root", "token").agg(count("*").alias("n_holders"))
    group_sizes = groups.groupBy("root").agg(count("*").alias("n_nodes"))
    majority_tokens = join_materialized(token_counts, group_sizes, "root").filter(
        "2 * n_holders > n_nodes"
    )
    return materialize(majority_tokens.select("root", "token"), "consensus")
