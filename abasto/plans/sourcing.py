"""Sourcing analytics: supplier shortlists, price change points and supply risk propagation."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import datediff, expr, trunc

from abasto.functions import rules
from abasto.functions.sqltext import literal
from abasto.operators.change_points import segment_series
from abasto.operators.lookups import lookup_join, union_all
from abasto.operators.ordering import exact_median
from abasto.operators.propagation import propagate_scores, propagate_until_converged
from abasto.operators.skyline import with_dominating_row
from abasto.plans import prepare
from abasto.plans.postings import compute_milestones
from abasto.plans.pricing import get_priced_lines
from abasto.plans.spares import aggregate_machine_parts
from abasto.session import materialize, materialize_with_cleanup

CHANGE_POINT_PENALTY = 0.3
MIN_SEGMENT_LENGTH = 3
DELIVERY_DAYS = 60
MARKET_SHARE = 0.2


def build_sourcing_shortlist(
    po_lines: DataFrame, postings: DataFrame, fx_rates: DataFrame
) -> DataFrame:
    """Compare each material's suppliers by USD unit price, median lead time and fill rate.

    A supplier is ``shortlisted`` unless it is Pareto-dominated: another is better on one metric and
    worse on none. ``switch_to`` then names the cheapest dominating supplier, with ties broken by
    lead time, fill rate and name. A null lead time ranks worse than any known one.
    """
    priced_lines = get_priced_lines(po_lines, fx_rates).filter("supplier IS NOT NULL")
    supplier_metrics = (
        lookup_join(priced_lines, compute_milestones(postings), "order_ref")
        .withColumn("days", datediff("first_receipt", "po_date"))
        .groupBy("material", "supplier")
        .agg(
            expr("count(*) AS n_lines"),
            _divide_half_up("sum(spend_usd)", "sum(ordered_qty)").alias(
                "unit_price_usd"
            ),
            expr("median(IF(days >= 0, days, NULL)) AS lead_days"),
            expr(
                f"count_if(delivery_status <> '{rules.PENDING}') / count(*) AS fill_rate"
            ),
        )
    )
    cost_exprs = [
        "unit_price_usd",
        "coalesce(lead_days, double('infinity'))",
        "0 - fill_rate",
    ]
    dominance_df = with_dominating_row(
        supplier_metrics, "material", [*map(expr, cost_exprs)], "supplier", "switch_to"
    )
    return dominance_df.selectExpr(
        *supplier_metrics.columns, "switch_to IS NULL AS shortlisted", "switch_to"
    )


def detect_price_level_shifts(
    po_lines: DataFrame,
    fx_rates: DataFrame,
    cost_per_cut: float = CHANGE_POINT_PENALTY,
    min_segment_length: int = MIN_SEGMENT_LENGTH,
) -> DataFrame:
    """Segment each material's monthly median prices into periods of stable price.

    Prices are compared on a log scale. ``cost_per_cut`` is the penalty per change point; with the
    default, a 10% increase is detected once it has lasted four months. Months without orders are
    skipped, and materials with fewer than ``min_segment_length`` priced months are excluded.
    """
    prices = get_priced_lines(po_lines, fx_rates).withColumn(
        "month", trunc("po_date", "month")
    )
    monthly_medians = exact_median(
        prices, ["material", "month"], "unit_price_usd", "price"
    )
    series = monthly_medians.selectExpr(
        "material", "unix_date(month) AS month", "ln(price) AS log_price"
    )
    segments = segment_series(
        series, "material", "month", "log_price", cost_per_cut, min_segment_length
    )
    return segments.selectExpr(
        "material",
        "date_from_unix_date(first_step) AS first_month",
        "date_from_unix_date(last_step) AS last_month",
        "n_steps AS n_months",
        "exp(level) AS price_usd",
        "exp(shift) AS ratio_to_previous",
    )


def compute_supply_risk(
    po_lines: DataFrame,
    postings: DataFrame,
    work_orders: DataFrame,
    as_of: date,
    delivery_days: int = DELIVERY_DAYS,
    market_share: float = MARKET_SHARE,
) -> DataFrame:
    """Compute late-delivery ``risk`` per ``kind`` (supplier, material or equipment) and ``name``.

    A supplier's ``own_risk`` is the share of its goods lines with no receipt within
    ``delivery_days``, among lines at least that old. A material's risk averages its suppliers',
    weighted by order lines, and a machine's averages its parts', weighted by work orders. Shortages
    affect every supplier of a material, so a ``market_share`` fraction of a supplier's risk comes
    in turn from its materials. ``n_sources`` counts the entities a risk was propagated from.
    Entities not reachable from any eligible line are omitted.
    """

    def compute_risk_scores() -> DataFrame:
        deliveries = materialize(
            _aggregate_supplier_deliveries(po_lines, postings, as_of, delivery_days),
            "supplies",
        )
        late_rates = deliveries.groupBy("supplier").agg(
            expr("sum(n_late) / sum(weight) AS own"), expr("count(*) AS n_sources")
        )
        supplier_risk = propagate_until_converged(
            deliveries, late_rates, "supplier", "material", market_share
        )
        material_risk = materialize(
            propagate_scores(deliveries, supplier_risk, "supplier", "material"),
            "materials",
        )
        machine_parts = aggregate_machine_parts(
            postings, work_orders
        ).withColumnRenamed("n_work_orders", "weight")
        risk_by_kind = {
            "supplier": supplier_risk.join(late_rates.drop("own"), "supplier"),
            "material": material_risk,
            "equipment": propagate_scores(
                machine_parts, material_risk, "material", "equipment"
            ),
        }
        combined_df = union_all(
            df.selectExpr("*", f"'{kind}' AS kind", f"{kind} AS name")
            for kind, df in risk_by_kind.items()
        )
        return combined_df.selectExpr(
            "kind", "name", "score AS risk", "own AS own_risk", "n_sources"
        )

    return materialize_with_cleanup(
        po_lines.sparkSession, "supply-risk", compute_risk_scores
    )


def _aggregate_supplier_deliveries(
    po_lines: DataFrame, postings: DataFrame, as_of: date, delivery_days: int
) -> DataFrame:
    """Count due lines (``weight``) and late lines (``n_late``) per supplier and material."""
    due_lines = prepare.filter_active_order_lines(po_lines).dropna(
        subset=["supplier", "material"]
    )
    due_lines = due_lines.filter(
        f"po_date <= {literal(as_of - timedelta(delivery_days))}"
    )
    is_late = f"coalesce(datediff(first_receipt, po_date) > {int(delivery_days)}, true)"
    return (
        lookup_join(due_lines, compute_milestones(postings), "order_ref")
        .groupBy("supplier", "material")
        .agg(expr("count(*) AS weight"), expr(f"count_if({is_late}) AS n_late"))
    )


def _divide_half_up(amount: str, quantity: str) -> Column:
    """Divide positive sums, rounding half up to four places. Spark's division would round twice."""
    dividend = f"(CAST({amount} AS decimal(30,2)) * 20000 + {quantity})"
    divisor = f"(2 * {quantity})"
    integer_quotient = f"({dividend} - {dividend} % {divisor}) / {divisor}"
    return expr(f"CAST({integer_quotient} * 0.0001 AS decimal(38,4))")
