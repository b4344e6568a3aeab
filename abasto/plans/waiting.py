"""Survival analysis of the time requisitions wait to be ordered and approved.

Averaging only completed waits underestimates wait times, because the slowest are still open.
So does treating open waits as if they ended today. This module treats them as right-censored.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    datediff,
    dayname,
    lit,
    quarter,
    when,
)

from abasto.functions.rules import APPROVAL_CHAINS
from abasto.functions.sqltext import literal
from abasto.operators.hazards import estimate_hazard_ratios
from abasto.operators.lookups import lookup_join
from abasto.operators.survival import (
    backtest,
    completion_probability,
    forecast_completions,
    kaplan_meier,
    duration_quantile,
    log_rank_test,
)
from abasto.plans import lines, prepare
from abasto.plans.postings import document_state, documents
from abasto.session import materialize

FACTORS = ("line_type", "chain", "weekday", "quarter")

# Standard normal quantile for a two-sided 95% confidence interval.
_Z_SCORE_95 = 1.959964


def compute_line_waits(
    requisitions: DataFrame, po_lines: DataFrame, postings: DataFrame, as_of: date
) -> DataFrame:
    """Compute each active line's order and approval wait times, one row per ``stage``.

    Waits still open on ``as_of`` are censored at that date and have ``is_finished`` set to false.
    Waits with no start date or a negative duration are dropped.
    """
    approvals = document_state(documents(postings, ["posting_date", "approval_date"]))
    enriched_lines = lines.with_order_facts(
        prepare.requisition_lines(requisitions),
        po_lines,
        approvals.select("order_ref", "approval_date"),
    )
    unpivot_sql = (
        "stack(2, 'order', req_date, po_date, 'approval', po_date, approval_date)"
    )
    return (
        enriched_lines.filter("req_deleted = '' AND po_deleted = ''")
        .selectExpr("*", f"{unpivot_sql} AS (stage, since, until)")
        .selectExpr(
            "* EXCEPT (until)",
            f"coalesce(until <= {literal(as_of)}, false) AS is_finished",
            f"datediff(least(until, {literal(as_of)}), since) AS wait_days",
        )
        .filter("wait_days >= 0")
    )


def estimate_survival_curves(
    waits: DataFrame, by: Sequence[str] = ("line_type",)
) -> DataFrame:
    """Estimate Kaplan-Meier survival curves of wait time, grouped by stage and ``by``.

    ``median_days`` is null if a group's survival estimate never drops to 0.5.
    """
    keys = ["stage", *by]
    curves = kaplan_meier(waits, keys, "wait_days", "is_finished")
    return curves.withColumn("median_days", duration_quantile(0.5, keys, "wait_days"))


def predict_open_waits(
    waits: DataFrame, horizon_days: int = 30, by: Sequence[str] = ("line_type",)
) -> DataFrame:
    """Predict each open wait's probability (``chance_in_time``) of ending within ``horizon_days``.

    The estimate is based on the risk set: the ``n_as_long`` waits in the same group that lasted at
    least as long. A probability near zero indicates a stalled line that needs manual follow-up.
    """
    if horizon_days < 0:
        raise ValueError("horizon_days must not be negative")
    keys = ["stage", *by]
    line_columns = dict.fromkeys(
        ["src_row", "req_no", "req_item", *keys, "since", "wait_days"]
    )
    waits = materialize(waits.select(*line_columns, "is_finished"), "waits")
    probabilities = kaplan_meier(waits, keys, "wait_days", "is_finished").select(
        *keys,
        "wait_days",
        "n_at_risk",
        completion_probability(horizon_days, keys, "wait_days").alias("chance_in_time"),
    )
    open_waits = waits.filter("NOT is_finished").drop("is_finished")
    predictions = lookup_join(
        open_waits, probabilities, *keys, "wait_days", null_safe=True
    )
    return predictions.withColumnRenamed("n_at_risk", "n_as_long")


def forecast_backlog(
    waits: DataFrame, as_of: date, n_weeks: int = 13, by: Sequence[str] = ("line_type",)
) -> DataFrame:
    """Forecast how many waits open on ``as_of`` will have ended by each week's ``until_date``.

    Each wait contributes its completion probability conditional on its current age, so an older
    backlog clears more slowly than a recent one. Future requisitions are not included.
    """
    keys = ["stage", *by]
    curves = kaplan_meier(waits, keys, "wait_days", "is_finished")
    completions = forecast_completions(
        curves, keys, "wait_days", range(7, 7 * n_weeks + 1, 7)
    )
    with_dates = completions.withColumn("within", date_add(lit(as_of), "within"))
    return with_dates.withColumnRenamed("within", "until_date")


def backtest_wait_predictions(
    waits: DataFrame,
    as_of: date,
    horizon_days: int = 30,
    n_origins: int = 12,
    by: Sequence[str] = ("line_type",),
) -> DataFrame:
    """Backtest :func:`predict_open_waits` from earlier forecast origins (``made_on``).

    Origins are ``horizon_days`` apart, and the last horizon ends on ``as_of``. The extracts do not
    record when a line was deleted or a date was entered, so the backtest uses their current state.
    """
    age_days = datediff(lit(as_of), "since")
    keys = ["stage", *by]
    scores = backtest(
        waits, keys, "wait_days", "is_finished", age_days, horizon_days, n_origins
    )
    with_dates = scores.withColumn("ago", date_sub(lit(as_of), "ago"))
    return with_dates.withColumnRenamed("ago", "made_on")


def wait_factors(waits: DataFrame, factors: Sequence[str] = FACTORS) -> DataFrame:
    """Estimate the hazard ratio for each ``level`` of each ``factor``, per stage.

    A ``ratio`` of 0.5 means half the daily completion rate of the factor's most frequent level,
    holding the other factors constant. ``ratio_low`` and ``ratio_high`` bound the 95% confidence
    interval. Factors can be columns of ``waits``, the approval ``chain``, or the ``weekday`` and
    ``quarter`` in which a wait began.
    """
    with_factors = _with_approval_chain(waits).withColumns(
        {"weekday": dayname("since"), "quarter": quarter("since")}
    )
    ratios = estimate_hazard_ratios(
        with_factors, ["stage"], factors, "wait_days", "is_finished"
    )
    return ratios.filter("stage = 'approval' OR factor <> 'chain'").selectExpr(
        "* EXCEPT (std_error)",
        f"ratio / exp({_Z_SCORE_95} * std_error) AS ratio_low",
        f"ratio * exp({_Z_SCORE_95} * std_error) AS ratio_high",
    )


def find_wait_bottlenecks(waits: DataFrame) -> DataFrame:
    """Find materials that are slow to be ordered and suppliers whose orders are slow to be approved.

    The log-rank test is stratified by line type and approval chain, so a supplier is not penalized
    for orders that need more approvals. Lines with a null ``name`` form their own group.
    """
    labeled_waits = _with_approval_chain(waits).selectExpr(
        "*",
        "IF(stage = 'order', 'material', 'supplier') AS kind",
        "IF(stage = 'order', material, supplier) AS name",
    )
    strata = ["stage", "line_type", "chain"]
    return log_rank_test(
        labeled_waits, ["stage", "kind", "name"], strata, "wait_days", "is_finished"
    )


def _with_approval_chain(waits: DataFrame) -> DataFrame:
    """Add the approval ``chain`` column, populated only for the approval stage.

    The chain is assigned when the order is created, so using it for the order stage would leak
    the outcome.
    """
    strategy = col("release_strategy")
    chain = when(strategy.isin(*APPROVAL_CHAINS), strategy.cast("string")).otherwise(
        "other"
    )
    return waits.withColumn("chain", when(col("stage") == "approval", chain))
