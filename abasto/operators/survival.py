"""Survival analysis of right-censored durations (Kaplan and Meier, 1958).

Observations are aggregated by duration before any window runs, so a group of any size reduces to
one row per distinct duration. Durations should be in whole units, such as days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    product,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from abasto.operators.lookups import lookup_join
from abasto.session import materialize

# Floating-point error can push a product of exactly 0.5 slightly above it.
_ROUNDING_TOLERANCE = 1e-9


def kaplan_meier(
    df: DataFrame,
    keys: Sequence[str],
    duration: str,
    event: str,
    weight: str | None = None,
) -> DataFrame:
    """Estimate the survival function ``share_waiting`` per group and observed ``duration``.

    ``n_finished`` and ``n_unfinished`` count the events and censored observations at exactly that
    duration, and ``n_at_risk`` counts all that last at least as long. A censored observation is at
    risk only for its observed duration. ``std_error`` uses Greenwood's formula. Null or negative
    durations are dropped, and a null ``event`` is treated as false. The optional ``weight`` column
    gives the number of observations each row represents.
    """
    row_weight = col(weight) if weight else lit(1)
    n_total = F.sum(row_weight)
    n_events = F.sum(when(col(event), row_weight).otherwise(0))
    group_window = Window.partitionBy(*keys)
    asc_window = group_window.orderBy(duration)
    desc_window = group_window.orderBy(desc(duration))
    n_surviving = col("n_at_risk") - col("n_finished")
    variance_term = try_divide(col("n_finished") / col("n_at_risk"), n_surviving)
    return (
        df.filter(col(duration) >= 0)
        .groupBy(*keys, duration)
        .agg(
            F.sum(n_total).over(desc_window).alias("n_at_risk"),
            n_events.alias("n_finished"),
            (n_total - n_events).alias("n_unfinished"),
        )
        .withColumn(
            "share_waiting", product(n_surviving / col("n_at_risk")).over(asc_window)
        )
        .withColumn(
            "std_error",
            col("share_waiting")
            * sqrt(zeroifnull(F.sum(variance_term).over(asc_window))),
        )
    )


def duration_quantile(quantile: float, keys: Sequence[str], duration: str) -> Column:
    """Return each group's duration ``quantile`` on a survival curve, or null if never reached."""
    reached = col("share_waiting") < 1 - quantile + _ROUNDING_TOLERANCE
    return F.min(when(reached, col(duration))).over(Window.partitionBy(*keys))


def completion_probability(horizon: int, keys: Sequence[str], duration: str) -> Column:
    """Return the conditional probability of completing within ``horizon`` on a survival curve."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(duration)
        .rangeBetween(Window.currentRow, horizon)
    )
    return 1 - try_divide(F.min("share_waiting").over(window), "share_waiting")


def forecast_completions(
    curve: DataFrame, keys: Sequence[str], duration: str, horizons: Sequence[int]
) -> DataFrame:
    """Forecast how many open observations complete, per group and horizon (column ``within``).

    ``expected_done`` sums the completion probabilities of the ``n_open`` observations. ``std_dev``
    is the standard deviation of that count, assuming independent completions and a correct curve.
    No completions are expected beyond the longest observed duration. Groups with no open
    observations are omitted.
    """
    if not horizons or min(horizons) < 0:
        raise ValueError("Expected at least one horizon, and no negative one")
    probabilities = {
        f"_chance_{n}": completion_probability(n, keys, duration) for n in horizons
    }
    stack_args = ", ".join(f"{n}, _chance_{n}" for n in dict.fromkeys(horizons))
    return (
        curve.withColumns(probabilities)
        .filter("n_unfinished > 0")
        .selectExpr(
            "*", f"stack({len(probabilities)}, {stack_args}) AS (within, _chance)"
        )
        .groupBy(*keys, "within")
        .agg(*_forecast_aggregates("n_unfinished", "_chance"))
    )


def backtest(
    df: DataFrame,
    keys: Sequence[str],
    duration: str,
    event: str,
    age: Column,
    within: int,
    n_origins: int,
) -> DataFrame:
    """Backtest the forecast from ``n_origins`` past origins, spaced ``within`` apart.

    ``age`` is the time since an observation started. Observations are censored at each origin
    (column ``ago``) to prevent look-ahead bias. In addition to the metrics of
    :func:`forecast_completions`, each group gets ``n_done``, the actual completions, and
    ``brier_score``, the mean squared error of the predicted probabilities. ``skill`` is the Brier
    skill score against the group's base rate, and is null if all its outcomes are the same.
    """
    if within < 1 or n_origins < 1:
        raise ValueError("within and n_origins must be at least 1")
    group_keys = [*keys, "ago"]
    # Aggregate identical observations before exploding them by origin.
    snapshots = (
        df.filter(col(duration) >= 0)
        .groupBy(*keys, duration, col(event).eqNullSafe(True), age)
        .count()
        .toDF(*keys, "_length", "_ended", "_age", "_n")
        .selectExpr(
            "*", f"explode(sequence({within}, {within * n_origins}, {within})) AS ago"
        )
        .filter("_age >= ago")
        .groupBy(
            *group_keys,
            expr("least(_length, _age - ago) AS _then"),
            expr("_ended AND _length <= _age - ago AS _was_over"),
            expr(f"int(_ended AND _length <= _age - ago + {within}) AS _outcome"),
        )
        .agg(expr("sum(_n) AS _n"))
    )
    snapshots = materialize(snapshots, "replayed-waits")
    probs = kaplan_meier(snapshots, group_keys, "_then", "_was_over", "_n").select(
        *group_keys,
        "_then",
        completion_probability(within, group_keys, "_then").alias("_chance"),
    )
    baseline_error = "n_done / n_open * (1 - n_done / n_open)"
    return (
        lookup_join(
            snapshots.filter("NOT _was_over"),
            probs,
            *group_keys,
            "_then",
            null_safe=True,
        )
        .groupBy(*group_keys)
        .agg(
            *_forecast_aggregates("_n", "_chance"),
            expr("sum(_n * _outcome) AS n_done"),
            expr("sum(_n * pow(_outcome - _chance, 2)) / sum(_n) AS brier_score"),
        )
        .selectExpr("*", f"1 - try_divide(brier_score, {baseline_error}) AS skill")
    )


def log_rank_test(
    df: DataFrame,
    group_keys: Sequence[str],
    strata: Sequence[str],
    duration: str,
    event: str,
) -> DataFrame:
    """Run a stratified log-rank test of each group against the rest of its ``strata``.

    The events at each duration are allocated evenly across the stratum's risk set, which gives each
    group its ``n_expected`` (Mantel, 1966). ``z_score`` is the number of standard deviations by
    which ``n_finished`` exceeds that, so it is negative for a slow group. It is null if there is
    nothing to compare with. To avoid joining every group to every duration, each observation looks
    up cumulative sums at its own duration.
    """
    keys = list(dict.fromkeys([*group_keys, *strata]))
    counts = (
        df.filter(col(duration) >= 0)
        .groupBy(*keys, duration)
        .agg(count("*").alias("n"), count_if(event).alias("n_ends"))
    )
    counts = materialize(counts, "wait-cells")

    def at_risk_window(*columns: str) -> Window:
        return Window.partitionBy(*columns).orderBy(desc(duration))

    variance_factor = "ends * double(at_risk - ends) / greatest(at_risk - 1, 1)"
    terms = {
        "hazard": "ends / at_risk",
        "per_wait": f"{variance_factor} / at_risk",
        "per_pair": f"{variance_factor} / at_risk / at_risk",
    }
    window = Window.partitionBy(*strata).orderBy(duration)
    running_sums = (
        F.sum(expr(term)).over(window).alias(name) for name, term in terms.items()
    )
    at_risk = F.sum(F.sum("n")).over(at_risk_window(*strata))
    stratum_sums = (
        counts.groupBy(*strata, duration)
        .agg(F.sum("n_ends").alias("ends"), at_risk.alias("at_risk"))
        .select(*strata, duration, *running_sums)
    )
    # The variance at each duration has a negative term quadratic in the group's at-risk count.
    # Each ordered pair of at-risk observations is counted at the shorter of its two durations.
    group_counts = counts.withColumn(
        "n_as_long", F.sum("n").over(at_risk_window(*keys))
    )
    return (
        lookup_join(group_counts, stratum_sums, *strata, duration, null_safe=True)
        .groupBy(*group_keys)
        .agg(
            expr("sum(n) AS n_waits"),
            expr("sum(n_ends) AS n_finished"),
            expr("sum(n * hazard) AS n_expected"),
            expr("sum(n * per_wait) AS singly"),
            expr("sum(n * (per_wait - per_pair * (2 * n_as_long - n))) AS variance"),
        )
        .selectExpr(
            "* EXCEPT (singly, variance)",
            f"""IF(variance > {_ROUNDING_TOLERANCE} * singly,
                (n_finished - n_expected) / sqrt(variance), NULL) AS z_score""",
        )
    )


def _forecast_aggregates(weight: str, probability: str) -> list[Column]:
    return [
        expr(f"sum({weight}) AS n_open"),
        expr(f"sum({weight} * {probability}) AS expected_done"),
        expr(f"sqrt(sum({weight} * {probability} * (1 - {probability}))) AS std_dev"),
    ]
