"""Cox proportional hazards regression on waiting times (Cox, 1972).

The hazard on any day is that day's baseline hazard times one hazard ratio per factor. The baseline
hazard cancels out of the fit. Ties are handled with the Breslow (1974) method, which estimates
exactly these ratios when durations are whole days, with conservative standard errors.

Identical observations are first aggregated into cells. In each Newton iteration, Spark weights the
cells and sums them per pair of levels, and only those sums are collected to the driver.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    row_number,
    struct,
    to_json,
    transform,
    when,
)

from abasto.operators.lookups import lookup_join, union_all
from abasto.session import materialize

log = logging.getLogger(__name__)

MAX_LEVELS = 200

# A weak normal prior on the log hazard ratios keeps the estimate finite for a level with no events.
PRIOR_PRECISION = 0.1


def estimate_hazard_ratios(
    df: DataFrame,
    keys: Sequence[str],
    factors: Sequence[str],
    duration_col: str,
    event_col: str,
    max_iterations: int = 30,
    tolerance: float = 1e-5,
) -> DataFrame:
    """Return the hazard ``ratio`` to the baseline per ``keys`` group, ``factor`` and ``level``.

    A separate model is fitted for each group. A factor's most frequent level is flagged
    ``is_baseline``, with ties broken by string order, and null is treated as an ordinary level.
    ``std_error`` is the standard error of the log hazard ratio, and is null for a baseline. Rows
    with a null or negative duration are excluded. More than ``MAX_LEVELS`` levels in total raise
    ``ValueError``; use ``survival.log_rank_test`` to compare any number of groups.
    """
    if not factors or max_iterations < 1:
        raise ValueError("The fit needs at least one factor and one iteration")
    cells = (
        df.filter(col(duration_col) >= 0)
        .groupBy(
            array(*map(_level_struct, factors)).alias("levels"),
            col(duration_col).alias("length"),
            *keys,
        )
        .agg(count("*").alias("n_waits"), count_if(event_col).alias("n_finished"))
    )
    cells = materialize(cells, "wait-cells")
    levels = materialize(_aggregate_levels(cells, keys), "wait-levels")
    if (n_levels := levels.count()) > MAX_LEVELS:
        raise ValueError(
            f"{n_levels} levels are more than the {MAX_LEVELS} that one fit takes"
        )

    level_rows = sorted(levels.select("name", "n_finished", "is_baseline").collect())
    names = lit([level.name for level in level_rows]).cast("array<string>")
    indexed = cells.withColumn(
        "levels",
        transform("levels", lambda x: array_position(names, _level_key(keys, x)) - 1),
    )
    observed = np.array([level.n_finished for level in level_rows])
    is_free = np.array([not level.is_baseline for level in level_rows], bool)
    coefs, std_errors = _fit_log_ratios(
        indexed, keys, observed, is_free, max_iterations, tolerance
    )

    level_index = array_position(names, col("name")) - 1
    estimates = {
        "ratio": _double_array_literal(np.exp(coefs))[level_index],
        "std_error": when(
            ~col("is_baseline"), _double_array_literal(std_errors)[level_index]
        ),
    }
    return levels.withColumns(estimates).drop("name")


def _level_struct(factor: str) -> Column:
    return struct(
        lit(factor).alias("factor"), col(factor).cast("string").alias("level")
    )


def _level_key(keys: Sequence[str], level: Column) -> Column:
    return to_json(struct(*keys, level.alias("of")))


def _double_array_literal(values: np.ndarray) -> Column:
    return lit(values.tolist()).cast("array<double>")


def _aggregate_levels(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    frequency_window = Window.partitionBy(*keys, "factor").orderBy(
        desc("n_waits"), "level"
    )
    return (
        cells.withColumn("own", explode("levels"))
        .groupBy(*keys, "own")
        .agg(F.sum("n_waits").alias("n_waits"), F.sum("n_finished").alias("n_finished"))
        .select(
            *keys,
            "own.*",
            "n_waits",
            "n_finished",
            _level_key(keys, col("own")).alias("name"),
        )
        .withColumn("is_baseline", row_number().over(frequency_window) == 1)
    )


def _fit_log_ratios(
    cells: DataFrame,
    keys: Sequence[str],
    observed: np.ndarray,
    is_free: np.ndarray,
    max_iterations: int,
    tolerance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the log hazard ratios by Newton's method and return them with their standard errors."""
    coefs, std_errors = np.zeros((2, len(observed)))
    if not is_free.any():
        return coefs, std_errors
    for _ in range(max_iterations):
        expected, information = _compute_expected_events(cells, keys, coefs)
        information += PRIOR_PRECISION * np.eye(len(coefs))
        covariance = np.linalg.inv(information[np.ix_(is_free, is_free)])
        step = covariance @ (observed - expected - PRIOR_PRECISION * coefs)[is_free]
        # Cap the step size, since a full Newton step can overshoot far from the solution.
        coefs[is_free] += step / max(np.abs(step).max(), 1)
        std_errors[is_free] = np.sqrt(covariance.diagonal())
        if np.abs(step).max() <= tolerance:
            return coefs, std_errors
    log.warning("The hazard ratios still moved after %d iterations", max_iterations)
    return coefs, std_errors


def _compute_expected_events(
    cells: DataFrame, keys: Sequence[str], coefs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the expected event count per level and the information matrix at ``coefs``."""
    ratios = _double_array_literal(np.exp(coefs))
    weight = aggregate(
        "levels", col("n_waits").cast("double"), lambda acc, i: acc * ratios[i]
    )
    weighted = cells.withColumn("weight", weight)

    window = Window.partitionBy(*keys)
    cumulative_window = window.orderBy("length")
    risk_window = window.orderBy(desc("length"))
    level_sums = (
        f"sum(sum(IF(array_contains(levels, {i}), weight, 0)))"
        for i in range(len(coefs))
    )
    risk_sets = weighted.groupBy(*keys, "length").agg(
        F.sum("n_finished").alias("n_ends"),
        F.sum(F.sum("weight")).over(risk_window).alias("at_risk"),
        array(*(expr(total).over(risk_window) for total in level_sums)).alias(
            "by_level"
        ),
    )

    baseline = risk_sets.select(
        *keys,
        "length",
        expr("sum(n_ends / at_risk)").over(cumulative_window).alias("base"),
    )
    second_moments = (
        lookup_join(weighted, baseline, *keys, "length", null_safe=True)
        .selectExpr("weight * base AS together", "levels", "explode(levels) AS one")
        .selectExpr("together", "one", "explode(levels) AS other")
    )
    mean_products = (
        risk_sets.filter("n_ends > 0")
        .selectExpr("*", "posexplode(by_level) AS (one, with_one)")
        .selectExpr("*", "posexplode(by_level) AS (other, with_other)")
        .selectExpr(
            "n_ends * with_one * with_other / pow(at_risk, 2) AS by_chance",
            "one",
            "other",
        )
    )
    sums = (
        union_all([second_moments, mean_products])
        .groupBy("one", "other")
        .sum("together", "by_chance")
    )
    moments = np.zeros((2, len(coefs), len(coefs)))
    for i, j, *values in sums.fillna(0).collect():
        moments[:, i, j] = values
    return moments[0].diagonal(), moments[0] - moments[1]
