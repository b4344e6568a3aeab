"""Spend analysis by month, supplier, material, work order and machine."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, datediff, desc, expr, row_number

from abasto.functions import rules
from abasto.functions.measures import days_since, safe_divide, total
from abasto.operators.lookups import lookup_join, union_all
from abasto.operators.ordering import exact_median, scan_in_order
from abasto.plans import prepare
from abasto.plans.postings import (
    get_charges,
    documents,
    get_latest_charges,
    compute_milestones,
)
from abasto.plans.pricing import compute_order_values, get_priced_lines
from abasto.plans.stock import with_criticality
from abasto.session import checkpoint


def aggregate_monthly_spend(po_lines: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Roll up spend by year, month and line type; ``depth`` 0 is the grand total."""
    rollup_columns = ["po_year", "po_month", "line_type"]
    # Pre-aggregate by order so the rollup does not expand every line into four grouping sets.
    orders = (
        compute_order_values(po_lines, fx_rates)
        .withColumn("line_type", rules.line_type())
        .groupBy(*rollup_columns, "po_no")
        .agg(
            expr("count(*) AS n_lines"),
            expr("count_if(spend_usd IS NULL) AS n_unvalued"),
            total("spend_usd").alias("spend_usd"),
            total("open_usd").alias("open_usd"),
        )
    )

    def build_aggs(order_count_sql: str) -> list:
        return [
            expr("coalesce(sum(n_lines), 0) AS n_lines"),
            expr(f"coalesce({order_count_sql}, 0) AS n_orders"),
            expr("coalesce(sum(n_unvalued), 0) AS n_unvalued"),
            total("spend_usd").alias("spend_usd"),
            total("open_usd").alias("open_usd"),
        ]

    depth = expr("3 - bit_count(grouping_id()) AS depth")
    rollup = orders.rollup(*rollup_columns).agg(
        depth, *build_aggs("count(DISTINCT po_no)")
    )
    default_total = po_lines.sparkSession.sql("SELECT 0 AS depth")
    return (
        union_all([rollup, default_total])
        .groupBy("depth", *rollup_columns)
        .agg(*build_aggs("sum(n_orders)"))
    )


def build_supplier_scorecard(
    po_lines: DataFrame, postings: DataFrame, fx_rates: DataFrame
) -> DataFrame:
    """Aggregate orders, undelivered lines, spend and lead time to first receipt per supplier."""
    lines = lookup_join(
        compute_order_values(po_lines, fx_rates),
        compute_milestones(postings),
        "order_ref",
    )
    return (
        lines.withColumn("lead_days", datediff("first_receipt", "po_date"))
        .groupBy("supplier")
        .agg(
            expr("count(*) AS n_lines"),
            expr("count(DISTINCT po_no) AS n_orders"),
            expr(f"count_if(delivery_status = '{rules.PENDING}') AS n_pending"),
            total("spend_usd").alias("spend_usd"),
            expr("count(lead_days) AS n_timed"),
            # The exact median stores one counter per distinct lead time, regardless of group size.
            expr("median(lead_days) AS median_lead_days"),
            expr("max(lead_days) AS max_lead_days"),
        )
    )


def compute_receipt_percentiles(
    postings: DataFrame, po_lines: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute the given ``percentiles`` of days from order to receipt for each supplier.

    Day counts have low cardinality, so an exact histogram is as compact as an approximate sketch.
    Receipts are pre-aggregated by day before the join to reduce skew from blanket orders.
    """
    receipts = documents(postings).groupBy("order_ref", "receipt_date").count()
    orders = prepare.order_lines(po_lines).select("order_ref", "supplier", "po_date")
    supplier_window = Window.partitionBy("supplier")
    histogram = (
        receipts.join(orders, "order_ref")
        .withColumn("days", datediff("receipt_date", "po_date"))
        .filter("days IS NOT NULL")
        .groupBy("supplier", "days")
        .agg(
            F.sum(F.sum("count"))
            .over(supplier_window.orderBy("days"))
            .alias("arrived"),
            F.sum(F.sum("count")).over(supplier_window).alias("n_receipts"),
        )
    )
    percentile_exprs = (
        expr(f"min(days) FILTER (WHERE 100 * arrived >= {p} * n_receipts) AS p{p}_days")
        for p in map(int, percentiles)
    )
    return histogram.groupBy("supplier", "n_receipts").agg(*percentile_exprs)


def find_received_not_invoiced(
    po_lines: DataFrame, postings: DataFrame, fx_rates: DataFrame, as_of: date
) -> DataFrame:
    """Find order lines with a receipt but no invoice, which need an accrual at period close."""
    uninvoiced = compute_milestones(postings).filter(
        "first_receipt IS NOT NULL AND first_invoice IS NULL"
    )
    return (
        compute_order_values(po_lines, fx_rates)
        .join(uninvoiced, "order_ref")
        .selectExpr(
            *prepare.ORDER_KEY, "supplier", "spend_usd", "first_receipt", "last_receipt"
        )
        .withColumn("waiting_days", days_since("first_receipt", as_of))
    )


def build_unit_price_history(po_lines: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Return each order line's USD unit price with its material's previous and median price."""
    prices = get_priced_lines(po_lines, fx_rates)
    prices = prices.select(*prepare.ORDER_KEY, "po_date", "unit_price_usd")
    history = scan_in_order(
        prices,
        ["material"],
        ["po_date", "po_no", asc_nulls_last("po_item")],
        previous={"previous_price_usd": "unit_price_usd"},
    )
    medians = exact_median(history, ["material"], "unit_price_usd", "median_price_usd")
    return lookup_join(history, medians, "material").withColumn(
        "ratio_to_median", safe_divide("unit_price_usd", "median_price_usd")
    )


def classify_materials_abc(
    po_lines: DataFrame,
    fx_rates: DataFrame,
    critical_parts: DataFrame,
    a_percent: int = 80,
    b_percent: int = 95,
) -> DataFrame:
    """Rank materials by spend and assign ABC classes by cumulative share of the total.

    Materials are class A until ``a_percent`` is reached, B until ``b_percent``, and C after that.
    """
    spend = (
        compute_order_values(po_lines, fx_rates)
        .filter("material IS NOT NULL")
        .groupBy("material")
        .agg(total("spend_usd").alias("spend_usd"))
        .filter("spend_usd > 0")
    )
    ranked = scan_in_order(
        spend,
        [],
        [desc("spend_usd"), "material"],
        position="spend_rank",
        running={"running_usd": "spend_usd"},
    )
    scaled_prior_spend = "100 * (running_usd - spend_usd)"
    abc_class = expr(f"""CASE
        WHEN {scaled_prior_spend} < {int(a_percent)} * total_usd THEN 'A'
        WHEN {scaled_prior_spend} < {int(b_percent)} * total_usd THEN 'B'
        ELSE 'C'
    END""")
    classified = (
        ranked.withColumn("total_usd", ranked.agg(F.sum("spend_usd")).scalar())
        .withColumn("abc_class", abc_class)
        .drop("total_usd")
    )
    return with_criticality(classified, critical_parts)


def aggregate_work_order_costs(
    po_lines: DataFrame,
    postings: DataFrame,
    work_orders: DataFrame,
    fx_rates: DataFrame,
) -> DataFrame:
    """Aggregate goods and services spend per work order.

    Each order line is counted once, against the work order of its latest charge.
    """
    latest_charges = get_latest_charges(get_charges(postings), "order_ref").select(
        "order_ref", "work_order"
    )
    costs = (
        compute_order_values(po_lines, fx_rates)
        .join(latest_charges, "order_ref")
        .groupBy("work_order")
        .agg(
            expr("count(*) AS n_lines"),
            total("IF(material IS NULL, NULL, spend_usd)").alias("goods_usd"),
            total("IF(material IS NULL, spend_usd, NULL)").alias("services_usd"),
            total("open_usd").alias("open_usd"),
        )
    )
    machine_columns = ["work_order", "work_center", "equipment"]
    machines = prepare.deduplicate_by_code(work_orders, "work_order").select(
        *machine_columns
    )
    return costs.join(machines, "work_order", "left").selectExpr(
        *machine_columns, *costs.columns[1:]
    )


def rank_equipment_by_spend(costs: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` machines by spend in each work center.

    ``costs`` is the output of :func:`aggregate_work_order_costs`.
    """
    machines = (
        costs.filter("equipment IS NOT NULL")
        .groupBy("work_center", "equipment")
        .agg(
            expr("count(*) AS n_work_orders"),
            total("goods_usd + services_usd").alias("spend_usd"),
        )
    )
    machines = checkpoint(machines)
    # Filtering on the rank lets Spark keep only each task's top rows before the shuffle.
    rank_window = Window.partitionBy("work_center").orderBy(
        desc("spend_usd"), "equipment"
    )
    top_machines = machines.withColumn("spend_rank", row_number().over(rank_window))
    top_machines = top_machines.filter(f"spend_rank <= {int(top_n)}").selectExpr(
        "work_center", "equipment", "spend_rank", "n_work_orders", "spend_usd"
    )
    center_totals = machines.groupBy("work_center").agg(
        total("spend_usd").alias("center_usd")
    )
    return lookup_join(top_machines, center_totals, "work_center", null_safe=True)
