"""Free stock, idle stock write-downs and material attribute lookups."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from abasto.extracts import IDLE_STOCK, MOVEMENTS
from abasto.functions import write_down
from abasto.functions.measures import days_since, total
from abasto.functions.write_down import STANDARD_POLICY, WriteDownPolicy
from abasto.operators.dedupe import deduplicate_rows
from abasto.operators.lookups import combine_lookups, with_membership_flag
from abasto.plans import prepare


def stock_by_material(stock: DataFrame) -> DataFrame:
    """Sum free quantity and value per normalized material code across all storage locations."""
    return (
        prepare.normalize_codes(stock)
        .filter("material IS NOT NULL")
        .groupBy("material")
        .agg(
            total("free_qty", scale=3).alias("free_qty"),
            total("free_value").alias("free_value"),
        )
    )


def build_free_stock_lookup(stock: DataFrame) -> DataFrame:
    """Build a lookup of ``free_qty`` keyed by material."""
    return stock_by_material(stock).drop("free_value")


def get_critical_materials(critical_parts: DataFrame) -> DataFrame:
    """Return the distinct normalized material codes in the critical parts list."""
    return (
        prepare.normalize_codes(critical_parts.select("material")).dropna().distinct()
    )


def with_criticality(rows: DataFrame, critical_parts: DataFrame) -> DataFrame:
    """Add a boolean ``is_critical`` column. Material codes in ``rows`` must already be normalized."""
    return with_membership_flag(
        rows, prepare.normalize_codes(critical_parts), "material", "is_critical"
    )


def deduplicate_idle_stock(idle_stock: DataFrame) -> DataFrame:
    """Drop duplicate idle stock rows, keeping all distinct rows for each material."""
    normalized = prepare.normalize_codes(
        idle_stock.selectExpr("src_row", *IDLE_STOCK.columns)
    )
    return deduplicate_rows(normalized).drop("n_copies")


def build_idle_stock_report(
    idle_stock: DataFrame,
    critical_parts: DataFrame,
    as_of: date,
    policy: WriteDownPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return deduplicated idle stock with its computed type, age, deduction, balance and status."""
    return (
        with_criticality(deduplicate_idle_stock(idle_stock), critical_parts)
        .withColumn("computed_type", write_down.computed_spare_type())
        .withColumn("idle_days", days_since("last_movement", as_of))
        .withColumn("deduction", policy.deduction())
        .withColumns({"balance": policy.balance(), "idle_status": policy.idle_status()})
        .drop("is_critical")
    )


def material_facts(
    idle_stock: DataFrame,
    critical_parts: DataFrame,
    as_of: date,
    *others: DataFrame,
    policy: WriteDownPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Combine criticality, the first idle stock row and ``others`` into one lookup by material.

    The idle columns are null for materials that are not in ``idle_stock``.
    """
    idle = prepare.deduplicate_by_code(idle_stock, "material").select(
        "material",
        "stock_value",
        "stock_qty",
        days_since("last_movement", as_of).alias("idle_days"),
        expr("true AS on_idle_list"),
    )
    critical = prepare.normalize_codes(critical_parts).selectExpr(
        "material", "true AS is_critical"
    )
    return (
        combine_lookups("material", idle, critical, *others)
        .withColumn("computed_type", write_down.computed_spare_type())
        .withColumn("idle_status", when(col("on_idle_list"), policy.idle_status()))
        .drop("computed_type", "on_idle_list")
    )


def build_last_movement_lookup(movements: DataFrame) -> DataFrame:
    """Build a lookup of each material's last issue, consumption and movement dates."""
    return prepare.deduplicate_by_code(movements, "material").select(*MOVEMENTS.columns)
