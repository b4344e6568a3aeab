"""Score propagation over weighted edges using damped power iteration.

Each iteration is a lookup join by node and a sum with map-side partial aggregation, so even a node
with a third of all edges is not a bottleneck. Every iteration is materialized, which truncates the
query plan and allows partitions to be reread after an executor is lost.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from abasto.operators.lookups import lookup_join
from abasto.session import materialize

log = logging.getLogger(__name__)


def propagate_scores(
    edges: DataFrame, scores: DataFrame, source_col: str, target_col: str
) -> DataFrame:
    """Return each target's ``score``, the weighted mean of its ``n_sources`` non-null scores."""
    return (
        lookup_join(edges, scores.select(source_col, "score"), source_col)
        .filter("score IS NOT NULL")
        .groupBy(target_col)
        .agg(
            expr("sum(weight * score) / sum(weight) AS score"),
            expr("count(*) AS n_sources"),
        )
    )


def propagate_until_converged(
    edges: DataFrame,
    base_scores: DataFrame,
    node_col: str,
    via_col: str,
    damping: float,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Add a ``score`` that blends each node's base score (``own``) with its neighbours' scores.

    ``edges`` connects ``node_col`` to ``via_col`` with a positive ``weight``. Each iteration runs
    :func:`propagate_scores` in both directions and gives the result a weight of ``damping`` in the
    new score. Isolated nodes keep their base score. Each iteration scales the error by at most
    ``damping``, which guarantees convergence. Stops once the error bound is within ``tolerance``.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must be from 0 to below 1, and tolerance above 0")
    scores = base_scores.selectExpr(
        node_col, "double(own) AS own", "double(own) AS score"
    )
    error_bound, n_iterations = math.inf, 0
    while error_bound > tolerance:
        neighbour_scores = propagate_scores(
            edges, propagate_scores(edges, scores, node_col, via_col), via_col, node_col
        )
        scores = scores.withColumnRenamed("score", "earlier").join(
            neighbour_scores, node_col, "left"
        )
        scores = scores.selectExpr(
            node_col,
            "own",
            "earlier",
            f"own + {float(damping)}D * zeroifnull(score - own) AS score",
        )
        scores = materialize(scores, "scores")
        max_delta = scores.agg(expr("zeroifnull(max(abs(score - earlier)))")).first()[0]
        error_bound = damping * min(error_bound, max_delta / (1 - damping))
        scores = scores.drop("earlier")
        n_iterations = n_iterations + 1
    log.info("The scores of %s settled after %d passes", node_col, n_iterations)
    return scores
