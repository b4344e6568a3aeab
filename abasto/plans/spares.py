"""Spare parts planning: replenishment, equipment-to-part mapping and kit mining."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import datediff, expr, lit

from abasto.functions import codes, write_down
from abasto.functions.measures import total
from abasto.functions.sqltext import literal
from abasto.operators.containment import find_missing_items
from abasto.operators.itemsets import mine_closed_itemset_rules
from abasto.operators.lookups import combine_lookups, lookup_join, union_all
from abasto.plans import prepare
from abasto.plans.postings import compute_milestones
from abasto.plans.stock import (
    get_critical_materials,
    build_free_stock_lookup,
    material_facts,
)
from abasto.session import materialize, materialize_with_cleanup

# Standard normal quantiles (z-scores) for cycle service levels of 95% and 99%.
SAFETY_FACTOR = 1.65
CRITICAL_SAFETY_FACTOR = 2.33

MIN_WORK_ORDERS = 3
MIN_CONFIDENCE = 0.6


def build_replenishment_plan(
    requisitions: DataFrame,
    po_lines: DataFrame,
    postings: DataFrame,
    stock: DataFrame,
    critical_parts: DataFrame,
    first_day: date,
    last_day: date,
    safety_factor: float = SAFETY_FACTOR,
    critical_safety_factor: float = CRITICAL_SAFETY_FACTOR,
) -> DataFrame:
    """Compute the reorder point and quantity to buy for each material with demand in the period.

    The reorder point is the mean demand during the median lead time, plus the safety factor times
    that demand's standard deviation. Materials without a lead time fall back to the global median.
    """
    orders = prepare.filter_active_order_lines(po_lines).filter("material IS NOT NULL")
    lead_time_histogram = (
        lookup_join(orders, compute_milestones(postings), "order_ref")
        .withColumn("days", datediff("first_receipt", "po_date"))
        .groupBy("material", expr("IF(days >= 0, days, NULL) AS days"))
        .agg(
            expr("count(*) AS n"),
            total("IF(open_qty > 0, open_qty, 0)", 3).alias("quantity"),
        )
    )
    lead_time_histogram = materialize(lead_time_histogram, "lead-times")
    median_lead_time = expr("percentile(days, 0.5, n)")
    supply = (
        union_all(
            [
                lead_time_histogram,
                build_free_stock_lookup(stock).toDF("material", "quantity"),
            ]
        )
        .groupBy("material")
        .agg(median_lead_time.alias("own_days"), total("quantity", 3).alias("quantity"))
    )
    critical = get_critical_materials(critical_parts).withColumn("listed", lit(True))
    demand = _compute_daily_demand_stats(requisitions, first_day, last_day)
    factor_sql = (
        f"IF(is_critical, {float(critical_safety_factor)}D, {float(safety_factor)}D)"
    )
    return (
        lookup_join(demand, combine_lookups("material", supply, critical), "material")
        .withColumn("usual_days", lead_time_histogram.agg(median_lead_time).scalar())
        .selectExpr(
            *demand.columns,
            "coalesce(own_days, usual_days, 0) AS lead_days",
            "listed IS NOT NULL AS is_critical",
            f"daily_mean * lead_days + {factor_sql} * daily_sd * sqrt(lead_days) AS reorder_point",
            "coalesce(quantity, 0) AS available_qty",
            "greatest(reorder_point - available_qty, 0) AS to_buy_qty",
        )
    )


def build_equipment_spares(
    postings: DataFrame,
    work_orders: DataFrame,
    stock: DataFrame,
    idle_stock: DataFrame,
    critical_parts: DataFrame,
    as_of: date,
) -> DataFrame:
    """List each machine's spare parts: all materials ever posted to one of its work orders.

    A part is ``at_risk`` if it is critical and has no free stock.
    """
    machine_parts = aggregate_machine_parts(postings, work_orders)
    facts = material_facts(
        idle_stock, critical_parts, as_of, build_free_stock_lookup(stock)
    )
    spares = lookup_join(machine_parts, facts, "material").select(
        *machine_parts.columns,
        "free_qty",
        "idle_status",
        write_down.critical_flag().alias("critical_flag"),
        expr("is_critical IS TRUE AND coalesce(free_qty, 0) <= 0 AS at_risk"),
    )
    spares = materialize(spares, "equipment-spares")
    per_material = spares.groupBy("material").agg(expr("count(*) AS n_equipment"))
    per_machine = spares.groupBy("equipment").agg(
        expr("count_if(at_risk) AS n_at_risk")
    )
    enriched = lookup_join(
        lookup_join(spares, per_material, "material"), per_machine, "equipment"
    )
    stock_columns = spares.drop(*machine_parts.columns).columns
    return enriched.select(
        *machine_parts.columns, "n_equipment", *stock_columns, "n_at_risk"
    )


def aggregate_machine_parts(postings: DataFrame, work_orders: DataFrame) -> DataFrame:
    """Return the work order count and latest receipt date per machine and material."""
    charges = _filter_work_order_postings(postings).groupBy("work_order", "material")
    charges = charges.agg(expr("max(receipt_date) AS last_receipt"))
    machines = prepare.deduplicate_by_code(work_orders, "work_order").select(
        "work_order", "equipment"
    )
    return (
        lookup_join(charges, machines, "work_order")
        .dropna(subset=["equipment", "material"])
        .groupBy("equipment", "material")
        .agg(
            expr("count(*) AS n_work_orders"), expr("max(last_receipt) AS last_receipt")
        )
    )


def mine_spare_kits(
    postings: DataFrame, min_work_orders: int = MIN_WORK_ORDERS
) -> DataFrame:
    """Mine kits: sets of materials used together in at least ``min_work_orders`` work orders.

    Returns one row per kit and material. Kits are closed itemsets, so no superset has the same
    support. ``confidence`` is the probability of the material given the rest of the kit, and
    ``lift`` is the ratio of that confidence to the material's overall frequency.
    """

    def build_kits() -> DataFrame:
        return mine_closed_itemset_rules(
            _build_baskets(postings), min_work_orders
        ).selectExpr(
            "items AS kit",
            "item AS material",
            "n_baskets AS n_work_orders",
            "confidence",
            "lift",
        )

    return materialize_with_cleanup(postings.sparkSession, "kits", build_kits)


def find_missing_kit_parts(
    postings: DataFrame,
    stock: DataFrame,
    min_confidence: float = MIN_CONFIDENCE,
    min_work_orders: int = MIN_WORK_ORDERS,
) -> DataFrame:
    """Find materials missing from work orders that have the rest of a kit, with their free stock.

    Only association rules with at least ``min_confidence`` apply, so the material may have been
    forgotten or charged elsewhere. If several kits match, the highest-confidence one is returned.
    """

    def build_missing_parts() -> DataFrame:
        baskets = materialize(_build_baskets(postings).distinct(), "baskets")
        # Rules with confidence 1 have no violations in the baskets they were mined from.
        rules = mine_closed_itemset_rules(baskets, min_work_orders).filter(
            "confidence < 1"
        )
        missing_parts = find_missing_items(baskets, rules, min_confidence).toDF(
            "work_order", "material", "kit", "n_work_orders", "confidence", "lift"
        )
        return lookup_join(missing_parts, build_free_stock_lookup(stock), "material")

    return materialize_with_cleanup(
        postings.sparkSession, "missing-parts", build_missing_parts
    )


def _build_baskets(postings: DataFrame) -> DataFrame:
    return _filter_work_order_postings(postings).selectExpr(
        "work_order AS basket", "material AS item"
    )


def _filter_work_order_postings(postings: DataFrame) -> DataFrame:
    return prepare.normalize_codes(postings.filter(codes.is_numeric_code("work_order")))


def _compute_daily_demand_stats(
    requisitions: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute each material's daily demand mean and standard deviation, including zero-demand days."""
    if first_day > last_day:
        raise ValueError("The first day of demand lies after the last")
    nonzero_ratio = f"count(*) / {(last_day - first_day).days + 1}"
    variance = f"{nonzero_ratio} * (var_pop(demand) + (1 - {nonzero_ratio}) * pow(avg(demand), 2))"
    return (
        prepare.requisition_lines(requisitions)
        .filter("material IS NOT NULL AND req_deleted = '' AND requested_qty > 0")
        .filter(f"req_date BETWEEN {literal(first_day)} AND {literal(last_day)}")
        .groupBy("material", "req_date")
        .agg(expr("double(sum(requested_qty)) AS demand"))
        .groupBy("material")
        .agg(
            expr(f"{nonzero_ratio} * avg(demand) AS daily_mean"),
            expr(f"sqrt({variance}) AS daily_sd"),
        )
    )
