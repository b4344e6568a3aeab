"""Inventory analyses comparing stock on hand with requisitions, orders and write-downs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, datediff, expr, lag, zeroifnull

from abasto.extracts import QUANTITY
from abasto.functions import rules
from abasto.functions.measures import total
from abasto.functions.sqltext import literal
from abasto.functions.write_down import (
    CRITICAL,
    IDLE,
    NOT_CRITICAL,
    STANDARD_POLICY,
    WriteDownPolicy,
)
from abasto.operators.dedupe import latest_per_key
from abasto.operators.lookups import lookup_join
from abasto.operators.ordering import scan_in_order
from abasto.plans import lines, prepare, pricing
from abasto.plans.stock import (
    get_critical_materials,
    build_free_stock_lookup,
    material_facts,
)
from abasto.session import materialize


def summarize_write_downs(
    idle_report: DataFrame, policy: WriteDownPolicy = STANDARD_POLICY
) -> DataFrame:
    """Roll up the idle-stock report by currency, area and age band, never across currencies."""
    levels = ["currency", "area", "age_band"]
    totals = (
        idle_report.withColumn("age_band", policy.age_band())
        .groupingSets([levels[:depth] for depth in (1, 2, 3)], *levels)
        .agg(
            expr("3 - bit_count(grouping_id()) AS depth"),
            expr("count(*) AS n_rows"),
            expr(f"count_if(idle_status = '{IDLE}') AS n_idle"),
            total("stock_value").alias("stock_value"),
            total("deduction", policy.scale).alias("deduction"),
            total("balance", policy.scale).alias("balance"),
        )
    )
    return totals.selectExpr("depth", "* EXCEPT (depth)")


def project_write_downs(
    idle_report: DataFrame,
    as_of: date,
    months: int = 12,
    policy: WriteDownPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Project the write-down per currency and month, assuming no idle stock moves.

    Rows with the same aging attributes are aggregated before being evaluated at each date.
    """
    dates = (
        f"transform(sequence(0, {int(months)}), n -> add_months({literal(as_of)}, n))"
    )
    per_month = (
        idle_report.groupBy(
            "currency", "last_movement", "declared_type", "computed_type"
        )
        .agg(expr("count(*) AS n_rows"), expr("sum(stock_value) AS stock_value"))
        .selectExpr("*", f"explode({dates}) AS as_of")
        .withColumn("idle_days", datediff("as_of", "last_movement"))
        .withColumns({"rate": policy.rate(), "idle_status": policy.idle_status()})
        .groupBy("as_of", "currency")
        .agg(
            expr(f"sum(IF(idle_status = '{IDLE}', n_rows, 0)) AS n_idle"),
            total("stock_value * rate", policy.scale).alias("deduction"),
        )
    )
    prev_deduction = lag("deduction").over(
        Window.partitionBy("currency").orderBy("as_of")
    )
    return per_month.withColumn("added_deduction", col("deduction") - prev_deduction)


def find_criticality_conflicts(
    idle_report: DataFrame, policy: WriteDownPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return rows whose declared type conflicts with the critical list, with both deductions."""
    return (
        idle_report.filter("declared_type IS DISTINCT FROM computed_type")
        .withColumn("deduction_by_list", policy.deduction("computed_type"))
        .selectExpr(
            "src_row",
            "material",
            "declared_type",
            "computed_type",
            f"""CASE declared_type
                WHEN '{NOT_CRITICAL}' THEN 'listed_not_declared'
                WHEN '{CRITICAL}' THEN 'declared_not_listed'
                ELSE 'unknown_label'
            END AS conflict""",
            "currency",
            "stock_value",
            "deduction",
            "deduction_by_list",
        )
    )


def find_critical_stockouts(
    critical_parts: DataFrame,
    stock: DataFrame,
    po_lines: DataFrame,
    requisitions: DataFrame,
) -> DataFrame:
    """Return critical spares with no free stock, and whether more is ordered or requested."""
    inbound = (
        prepare.filter_active_order_lines(po_lines)
        .filter("open_qty > 0")
        .groupBy("material")
        .agg(
            total("open_qty", scale=3).alias("inbound"),
            expr("min(po_date) AS oldest_po_date"),
        )
    )
    requested = _get_unordered_lines(requisitions).groupBy("material").count()
    return (
        get_critical_materials(critical_parts)
        .join(build_free_stock_lookup(stock), "material", "left")
        .filter("coalesce(free_qty, 0) <= 0")
        .join(inbound, "material", "left")
        .join(requested, "material", "left")
        .selectExpr(
            "material",
            "coalesce(free_qty, 0) AS free_qty",
            "coalesce(inbound, 0) AS inbound_qty",
            "oldest_po_date",
            "coalesce(count, 0) AS n_unordered",
            """CASE
                WHEN inbound > 0 THEN 'ordered' WHEN count > 0 THEN 'requested' ELSE 'none'
            END AS supply""",
        )
    )


def find_single_source_spares(
    critical_parts: DataFrame,
    po_lines: DataFrame,
    stock: DataFrame,
    fx_rates: DataFrame,
) -> DataFrame:
    """Return critical spares that were ordered more than once, always from the same supplier."""
    return (
        pricing.compute_order_values(po_lines, fx_rates)
        .filter("supplier IS NOT NULL")
        .groupBy("material")
        .agg(
            expr("IF(min(supplier) = max(supplier), min(supplier), NULL) AS supplier"),
            expr("count(DISTINCT po_no) AS n_orders"),
            total("spend_usd").alias("spend_usd"),
            expr("max(po_date) AS last_po_date"),
        )
        .filter("supplier IS NOT NULL AND n_orders > 1")
        .join(get_critical_materials(critical_parts), "material", "left_semi")
        .join(build_free_stock_lookup(stock), "material", "left")
        .withColumn("free_qty", zeroifnull("free_qty"))
    )


def find_orders_for_idle_stock(
    po_lines: DataFrame,
    fx_rates: DataFrame,
    idle_stock: DataFrame,
    critical_parts: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return open orders for materials that are already idle, as candidates for cancellation."""
    idle = material_facts(idle_stock, critical_parts, as_of).filter(
        f"idle_status = '{IDLE}'"
    )
    open_orders = pricing.compute_order_values(po_lines, fx_rates).filter(
        "open_qty > 0"
    )
    matched_orders = lookup_join(open_orders, idle, "material").filter(
        "idle_days IS NOT NULL"
    )
    return matched_orders.selectExpr(
        *prepare.ORDER_KEY,
        "supplier",
        "po_date",
        "open_qty",
        "open_usd",
        "idle_days",
        "stock_qty",
    )


def compute_pickup_costs(
    requisitions: DataFrame, po_lines: DataFrame, stock: DataFrame, fx_rates: DataFrame
) -> DataFrame:
    """Return requisition lines with the value of the stock awaiting pickup."""
    ordered = lines.build_ordered_lines(requisitions, po_lines).select(
        *(
            "src_row",
            "req_no",
            "req_item",
            "material",
            "description",
            "line_type",
            "req_deleted",
        ),
        *("po_date", "currency", "net_price", "ordered_qty", "open_qty"),
        *("po_deleted", "delivery_status"),
    )
    ordered = materialize(ordered, "ordered-lines")
    priced = lines.with_unit_price(
        ordered, pricing.get_latest_unit_prices(ordered, fx_rates)
    )
    with_stock = lookup_join(priced, build_free_stock_lookup(stock), "material")
    return with_stock.withColumn("pickup_cost", rules.pickup_cost())


def compute_pickup_exposure(pickup_costs: DataFrame) -> DataFrame:
    """Value uncollected stock once per material, from the output of :func:`compute_pickup_costs`.

    Each line is valued at its material's entire stock, so ``summed_line_cost`` shows the overcount.
    """
    pending = pickup_costs.filter(rules.purchase_to_pick_up()).selectExpr(
        "material", "src_row", "po_date", "free_qty", "pickup_cost AS exposure_usd"
    )
    latest = latest_per_key(
        pending,
        ["material"],
        "po_date",
        expr("count(*) AS n_lines"),
        expr("coalesce(sum(exposure_usd), 0) AS summed_line_cost"),
    )
    return latest.selectExpr(
        "material", "n_lines", *pending.columns[1:], "summed_line_cost"
    )


def compute_stock_coverage(requisitions: DataFrame, stock: DataFrame) -> DataFrame:
    """Allocate free stock to unordered requisitions (FIFO) and compute the quantity left to buy."""
    requests = _get_unordered_lines(requisitions).filter("requested_qty > 0")
    cumulative_demand = scan_in_order(
        requests.select("src_row", "material", "req_date", "requested_qty"),
        ["material"],
        [asc_nulls_last("req_date"), "src_row"],
        running={"requested_so_far": "requested_qty"},
    )
    # greatest() ignores nulls, so a material with no stock record has zero available.
    available_qty = "greatest(free_qty - (requested_so_far - requested_qty), 0)"
    return (
        lookup_join(cumulative_demand, build_free_stock_lookup(stock), "material")
        .selectExpr(
            "src_row",
            "material",
            "requested_qty",
            f"CAST(least(requested_qty, {available_qty}) AS {QUANTITY}) AS covered_qty",
        )
        .selectExpr(
            "*", f"CAST(requested_qty - covered_qty AS {QUANTITY}) AS to_buy_qty"
        )
    )


def _get_unordered_lines(requisitions: DataFrame) -> DataFrame:
    return prepare.requisition_lines(requisitions).filter(
        "material IS NOT NULL AND po_no IS NULL AND req_deleted = ''"
    )
