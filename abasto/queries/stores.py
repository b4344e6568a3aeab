"""Inventory queries on idle stock, critical spares and stock awaiting pickup."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from abasto.plans import inventory, spares, stock
from abasto.queries import DEFAULT_AS_OF, DEFAULT_FIRST_DAY, DEFAULT_LAST_DAY
from abasto.sources.tables import read_table, read_tables


def write_down_rollup(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Aggregate idle stock and its write-down by currency, area and age band."""
    return inventory.summarize_write_downs(_build_idle_report(spark, folder, as_of))


def write_down_outlook(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Project write-downs over the next twelve months, assuming no idle stock moves."""
    return inventory.project_write_downs(
        _build_idle_report(spark, folder, as_of), as_of
    )


def criticality_conflicts(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Find idle stock whose declared type conflicts with the critical parts list."""
    return inventory.find_criticality_conflicts(
        _build_idle_report(spark, folder, as_of)
    )


def critical_stockouts(spark: SparkSession, folder: str) -> DataFrame:
    """Find critical spares with no available stock and flag any pending replenishment."""
    tables = read_tables(
        spark, folder, "critical_parts", "stock", "po_lines", "requisitions"
    )
    return inventory.find_critical_stockouts(**tables)


def single_source_spares(spark: SparkSession, folder: str) -> DataFrame:
    """Find single-sourced critical spares and the stock available to cover a supply disruption."""
    tables = read_tables(
        spark, folder, "critical_parts", "po_lines", "stock", "fx_rates"
    )
    return inventory.find_single_source_spares(**tables)


def orders_for_idle_stock(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Find undelivered orders for materials that already have idle stock."""
    tables = read_tables(
        spark, folder, "po_lines", "fx_rates", "idle_stock", "critical_parts"
    )
    return inventory.find_orders_for_idle_stock(**tables, as_of=as_of)


def pickup_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the value of stock awaiting pickup, counting each material once."""
    tables = read_tables(spark, folder, "requisitions", "po_lines", "stock", "fx_rates")
    return inventory.compute_pickup_exposure(inventory.compute_pickup_costs(**tables))


def stock_cover(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate available stock to requests with no order yet, to identify avoidable purchases."""
    return inventory.compute_stock_coverage(
        **read_tables(spark, folder, "requisitions", "stock")
    )


def replenishment_plan(
    spark: SparkSession,
    folder: str,
    first_day: date = DEFAULT_FIRST_DAY,
    last_day: date = DEFAULT_LAST_DAY,
    safety_factor: float = spares.SAFETY_FACTOR,
    critical_safety_factor: float = spares.CRITICAL_SAFETY_FACTOR,
) -> DataFrame:
    """Compute material reorder points and quantities from demand, lead time and criticality."""
    table_names = ("requisitions", "po_lines", "postings", "stock", "critical_parts")
    tables = read_tables(spark, folder, *table_names).values()
    safety_factors = safety_factor, critical_safety_factor
    return spares.build_replenishment_plan(
        *tables, first_day, last_day, *safety_factors
    )


def equipment_spares(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """List the spares for each piece of equipment, flagging critical ones that are out of stock."""
    table_names = ("postings", "work_orders", "stock", "idle_stock", "critical_parts")
    return spares.build_equipment_spares(
        **read_tables(spark, folder, *table_names), as_of=as_of
    )


def spare_kits(
    spark: SparkSession, folder: str, min_work_orders: int = spares.MIN_WORK_ORDERS
) -> DataFrame:
    """Mine frequent itemsets of spares from work orders, with the confidence for each part."""
    return spares.mine_spare_kits(
        read_table(spark, folder, "postings"), min_work_orders
    )


def missing_kit_parts(
    spark: SparkSession, folder: str, min_confidence: float = spares.MIN_CONFIDENCE
) -> DataFrame:
    """Find spares missing from work orders that have the rest of a kit, with their stock levels."""
    tables = read_tables(spark, folder, "postings", "stock")
    return spares.find_missing_kit_parts(**tables, min_confidence=min_confidence)


def _build_idle_report(spark: SparkSession, folder: str, as_of: date) -> DataFrame:
    tables = read_tables(spark, folder, "idle_stock", "critical_parts")
    return stock.build_idle_stock_report(**tables, as_of=as_of)
