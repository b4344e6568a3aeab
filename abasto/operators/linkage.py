"""Unsupervised record linkage with the Fellegi-Sunter model (1969), fitted by EM.

Each comparison assigns a pair to one of a few levels, such as "equal" and "different". A level's
match weight depends on its probability among true matches (``m``) relative to random pairs (``u``).
A record matches at most one target, so probabilities are normalized over its candidates and the
no-match outcome.

``u`` is estimated from random pairs. ``m`` and the match rate are estimated by
expectation-maximization: Spark scores all candidates and aggregates them by comparison pattern,
and only those aggregates are collected to the driver.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, expr, lit, split, transform

from abasto.operators.lookups import lookup_join
from abasto.session import materialize, run_concurrently

log = logging.getLogger(__name__)

# Sentinel pattern that holds the total record count of a stratum.
_ALL_RECORDS = -1


class Comparison(NamedTuple):
    """A SQL expression over the ``record`` and ``target`` structs that indexes into ``levels``.

    The first level is the one expected for a true match. Null means the level is unknown.
    """

    name: str
    level: str
    levels: Sequence[str]


def equality(column: str) -> Comparison:
    """Build an exact-match comparison on ``column``."""
    return Comparison(
        column, f"int(record.{column} <> target.{column})", ("equal", "different")
    )


def banded_comparison(name: str, value_sql: str, limits: Sequence[int]) -> Comparison:
    """Build a comparison that buckets ``value_sql`` by the ascending, inclusive ``limits``.

    Values above the last limit and negative values each get a separate level.
    """
    bands = " ".join(
        f"WHEN {value_sql} <= {limit} THEN {i}" for i, limit in enumerate(limits)
    )
    n_bands = len(limits)
    level = f"CASE WHEN {value_sql} < 0 THEN {n_bands + 1} {bands} WHEN {value_sql} > 0 THEN {n_bands} END"
    return Comparison(
        name, level, (*(f"up to {limit}" for limit in limits), "more", "negative")
    )


@dataclass(frozen=True)
class LinkModel:
    """The ``m`` and ``u`` probabilities per comparison level, and the match rate per stratum."""

    comparisons: Sequence[Comparison]
    m: Sequence[np.ndarray]
    u: Sequence[np.ndarray]
    linked_shares: np.ndarray
    n_targets: int

    def weights(self) -> dict[str, dict[str, float]]:
        """Return the match weight, ``log2(m / u)``, of each comparison level."""
        return {
            comparison.name: dict(
                zip(comparison.levels, np.log2(m / u).round(2).tolist())
            )
            for comparison, m, u in zip(self.comparisons, self.m, self.u)
        }

    def with_chances(self, records: DataFrame) -> DataFrame:
        """Add ``chances``, the posterior match probability for each of a record's ``patterns``."""
        bayes_factors = np.ones(1)
        for m, u in zip(self.m, self.u):
            bayes_factors = np.outer(bayes_factors, [*m / u, 1]).ravel()
        no_match_odds = self.n_targets * (1 - self.linked_shares) / self.linked_shares
        odds = transform(
            "patterns", lambda pattern: _array_literal(bayes_factors)[pattern]
        )
        total = aggregate(
            "odds",
            _array_literal(no_match_odds)[col("stratum")],
            lambda acc, x: acc + x,
        )
        odds_df = records.withColumn("odds", odds).withColumn("total", total)
        return odds_df.selectExpr(
            "* EXCEPT (odds, total)",
            "zip_with(odds, array_repeat(total, size(odds)), (a, b) -> a / b) AS chances",
        )


class LinkageResult(NamedTuple):
    """The most likely ``target_id`` and its ``score`` for each record, and the fitted model."""

    links: DataFrame
    model: LinkModel


def link_records(
    records: DataFrame,
    targets: DataFrame,
    pairs: DataFrame,
    comparisons: Sequence[Comparison],
    n_strata: int = 1,
    max_iterations: int = 30,
    tolerance: float = 1e-3,
) -> LinkageResult:
    """Fit the model on all candidate ``pairs`` and select the best match for each record.

    Both inputs must have a unique ``id``. Records also need a ``stratum`` below ``n_strata``, which
    separates record types with different match rates. ``pairs`` must hold a bounded number of
    ``target_id`` values per ``record_id``; records without candidates are omitted. ``score`` is the
    match probability. Tied targets split that probability, and the smallest id is returned.
    """
    n_targets = max(targets.count(), 1)
    record_structs = _pack_as_struct(records, "record")
    target_structs = _pack_as_struct(targets, "target")
    # Group candidates into one array per record so the join does not shuffle individual pairs.
    candidate_ids = pairs.groupBy("record_id").agg(
        expr("collect_set(target_id) AS target_ids")
    )
    enriched_pairs = candidate_ids.join(record_structs, "record_id", "left").selectExpr(
        "record_id", "record", "explode(target_ids) AS target_id"
    )
    candidates = (
        _with_comparison_pattern(
            lookup_join(enriched_pairs, target_structs, "target_id"), comparisons
        )
        .groupBy("record_id", "stratum")
        .agg(expr("sort_array(collect_list(struct(pattern, target_id))) AS own"))
        .selectExpr("record_id", "stratum", "own.pattern", "own.target_id")
        .withColumnsRenamed({"pattern": "patterns", "target_id": "target_ids"})
    )
    random_pairs = _with_comparison_pattern(
        _sample_random_pairs(record_structs, target_structs, n_targets), comparisons
    )
    candidates, random_counts = run_concurrently(
        records.sparkSession,
        lambda: materialize(candidates, "candidates"),
        random_pairs.groupBy("stratum", "pattern").count().collect,
    )

    # Collapse records with identical candidate patterns into one weighted row for fitting.
    pattern_counts = lookup_join(
        records, candidates.selectExpr("record_id AS id", "patterns"), "id"
    )
    pattern_counts = materialize(
        pattern_counts.groupBy("stratum", "patterns").count(), "link-cases"
    )
    u = _estimate_level_probabilities(
        _tabulate_patterns(random_counts, comparisons, n_strata)[:, :_ALL_RECORDS],
        comparisons,
    )
    initial_m = [(probs + np.eye(len(probs))[0]) / 2 for probs in u]
    model = LinkModel(comparisons, initial_m, u, np.full(n_strata, 0.5), n_targets)
    model = _fit_model(model, pattern_counts, max_iterations, tolerance)

    best_match_sql = "array_min(zip_with(chances, target_ids, (chance, id) -> struct(-chance AS doubt, id)))"
    links = model.with_chances(candidates).selectExpr(
        "record_id", f"{best_match_sql} AS best"
    )
    links = links.selectExpr(
        "record_id", "best.id AS target_id", "-best.doubt AS score"
    )
    return LinkageResult(links, model)


def _fit_model(
    model: LinkModel, pattern_counts: DataFrame, max_iterations: int, tolerance: float
) -> LinkModel:
    """Run EM until no parameter changes by more than ``tolerance``, up to ``max_iterations``."""
    outcome_exprs = (
        f"array_append(coalesce(patterns, array()), {_ALL_RECORDS}) AS pattern",
        "array_append(coalesce(chances, array()), 1D) AS chance",
    )
    for _ in range(max_iterations):
        expected_counts = (
            model.with_chances(pattern_counts)
            .selectExpr("stratum", "count", *outcome_exprs)
            .selectExpr("stratum", "count", "inline(arrays_zip(pattern, chance))")
            .groupBy("stratum", "pattern")
            # Sum as decimal so the result does not depend on row order.
            .agg(expr("double(sum(CAST(count * chance AS decimal(28, 9))))"))
        )
        table = _tabulate_patterns(
            expected_counts.collect(), model.comparisons, len(model.linked_shares)
        )
        match_counts = table[:, :_ALL_RECORDS]
        n_records = table[:, _ALL_RECORDS]
        previous_model, model = model, replace(
            model,
            m=_estimate_level_probabilities(match_counts, model.comparisons),
            linked_shares=(match_counts.sum(axis=1) + 0.5) / (n_records + 1),
        )
        params = (
            np.concatenate([*fit.m, fit.linked_shares])
            for fit in (previous_model, model)
        )
        if np.allclose(*params, rtol=0, atol=tolerance):
            return model
    log.warning("The linkage weights still moved after %d iterations", max_iterations)
    return model


def _pack_as_struct(df: DataFrame, side: str) -> DataFrame:
    return df.selectExpr(f"id AS {side}_id", f"struct(*) AS {side}")


def _with_comparison_pattern(
    pairs: DataFrame, comparisons: Sequence[Comparison]
) -> DataFrame:
    """Add each pair's ``stratum`` and ``pattern``, a mixed-radix encoding of its levels."""
    pattern = "0"
    for comparison, radix in zip(comparisons, _get_pattern_radices(comparisons)):
        pattern = f"({pattern}) * {radix} + coalesce({comparison.level}, {radix - 1})"
    return pairs.selectExpr("*", "record.stratum", f"{pattern} AS pattern")


def _sample_random_pairs(
    records: DataFrame, targets: DataFrame, n_targets: int
) -> DataFrame:
    """Pair each record with one target by hash bucket, dropping records whose bucket is empty."""
    bucketed_targets = targets.groupBy(
        expr(f"pmod(xxhash64(0, target_id), {n_targets}) AS lot")
    ).agg(expr("min_by(target, xxhash64(1, target_id)) AS target"))
    bucketed_records = records.selectExpr(
        "record", f"pmod(xxhash64(2, record_id), {n_targets}) AS lot"
    )
    return bucketed_records.join(bucketed_targets, "lot").drop("lot")


def _get_pattern_radices(comparisons: Sequence[Comparison]) -> list[int]:
    """Return the number of levels in each comparison, plus one for "unknown"."""
    return [len(comparison.levels) + 1 for comparison in comparisons]


def _tabulate_patterns(
    rows: list[tuple], comparisons: Sequence[Comparison], n_strata: int
) -> np.ndarray:
    """Build a stratum-by-pattern count matrix, with an extra last column for ``_ALL_RECORDS``."""
    table = np.zeros((n_strata, math.prod(_get_pattern_radices(comparisons)) + 1))
    for stratum, pattern, count in rows:
        table[stratum, pattern] = count
    return table


def _estimate_level_probabilities(
    table: np.ndarray, comparisons: Sequence[Comparison]
) -> list[np.ndarray]:
    """Estimate the probabilities of each comparison's known levels, smoothed to avoid zeros."""
    joint_counts = table.sum(axis=0).reshape(_get_pattern_radices(comparisons))
    margins = (
        joint_counts.swapaxes(0, axis).reshape(size, -1)
        for axis, size in enumerate(joint_counts.shape)
    )
    smoothed_counts = [margin.sum(axis=1)[:-1] + 0.5 for margin in margins]
    return [counts / counts.sum() for counts in smoothed_counts]


def _array_literal(values: np.ndarray) -> Column:
    """Build an array from a single string literal; one literal per element would bloat the plan."""
    return split(lit(",".join(map(repr, values.tolist()))), ",").cast("array<double>")
