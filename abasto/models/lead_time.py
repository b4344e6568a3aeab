"""Predict lead time: the number of days from an order to its first receipt.

Effects on lead time are multiplicative, so the model is linear in its logarithm. The main feature
is a target encoding of the supplier. New suppliers fall back to the encoding of the currency,
because imports take longer.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expm1, expr, greatest, least, lit

from abasto.functions.rules import APPROVAL_CHAINS
from abasto.functions.sqltext import literal
from abasto.models.fitting import Predictions, fit_least_squares, log_scale
from abasto.operators.lookups import lookup_join
from abasto.plans import prepare
from abasto.plans.postings import compute_milestones
from abasto.session import materialize

# Smoothing weight: a group needs more than this many lines for its mean to outweigh the prior.
_PRIOR_LINES = 2

_FEATURES = (
    "record",
    "material IS NULL",
    *(f"release_strategy <=> {strategy}" for strategy in APPROVAL_CHAINS),
    log_scale("net_price"),
    log_scale("ordered_qty"),
)


def predict_lead_times(
    po_lines: DataFrame, postings: DataFrame, cutoff: date
) -> Predictions:
    """Predict lead times for active orders from ``cutoff`` on, training only on earlier orders."""
    labeled_df = materialize(
        _with_lead_time_labels(po_lines, postings, cutoff), "lead-times"
    )
    train_stats = (
        labeled_df.filter("is_past")
        .selectExpr("avg(y)", "median(lead_days)", "max(y)")
        .first()
    )
    mean_log_days, median_days, max_log_days = (value or 0.0 for value in train_stats)

    encoded_df = _with_target_encoding(labeled_df, mean_log_days)
    log_prediction = fit_least_squares(
        encoded_df.filter("y IS NOT NULL"), _FEATURES, "y"
    )
    predicted_days = expm1(greatest(lit(0.0), least(log_prediction, lit(max_log_days))))
    predictions_df = encoded_df.filter("NOT is_past").select(
        *prepare.ORDER_KEY, "lead_days", predicted_days.alias("predicted_days")
    )
    metrics_df = predictions_df.selectExpr(
        "avg(abs(predicted_days - lead_days)) AS model_mae",
        f"avg(abs({median_days}D - lead_days)) AS baseline_mae",
    )
    return Predictions(predictions_df, metrics_df.first().asDict())


def _with_lead_time_labels(
    po_lines: DataFrame, postings: DataFrame, cutoff: date
) -> DataFrame:
    """Return order lines with ``lead_days`` and the label ``y``, set only on training rows."""
    orders = prepare.filter_active_order_lines(po_lines).filter("po_date IS NOT NULL")
    feature_cols = (
        "supplier",
        "currency",
        "release_strategy",
        "ordered_qty",
        "net_price",
    )
    return orders.join(compute_milestones(postings), "order_ref", "left").selectExpr(
        *prepare.ORDER_KEY,
        *feature_cols,
        f"po_date < {literal(cutoff)} AS is_past",
        "IF(first_receipt >= po_date, datediff(first_receipt, po_date), NULL) AS lead_days",
        "IF(is_past, log1p(lead_days), NULL) AS y",
    )


def _with_target_encoding(labeled_df: DataFrame, global_mean: float) -> DataFrame:
    """Add ``record``, a smoothed target encoding of ``y`` by currency and then by supplier.

    Each training row is left out of its own encoding to prevent target leakage.
    """
    smoothed_mean = expr(f"""
        (coalesce(y_sum - coalesce(y, 0), 0) + {_PRIOR_LINES} * record)
        / (coalesce(y_count - int(y IS NOT NULL), 0) + {_PRIOR_LINES})
    """)
    encoded_df = labeled_df.withColumn("record", lit(global_mean))
    for key in ("currency", "supplier"):
        totals_df = labeled_df.groupBy(key).agg(
            expr("sum(y) AS y_sum"), expr("count(y) AS y_count")
        )
        encoded_df = lookup_join(encoded_df, totals_df, key).withColumn(
            "record", smoothed_mean
        )
        encoded_df = encoded_df.drop("y_sum", "y_count")
    return encoded_df
