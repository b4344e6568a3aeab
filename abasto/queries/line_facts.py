"""Standalone queries for parts of the report, each reading only the extracts it needs.

A requested item is identified by the ``src_row`` of its first requisition row.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from abasto.extracts import WORK_ORDERS
from abasto.functions import rules
from abasto.operators.lookups import lookup_join
from abasto.plans import inventory, lines, postings, prepare, pricing
from abasto.queries import DEFAULT_AS_OF
from abasto.sources.tables import read_table, read_tables


def line_order_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each requested item with the status of its order line."""
    ordered_lines = _read_ordered_lines(spark, folder)
    return ordered_lines.selectExpr(
        "src_row", *lines.ORDER_FACTS, "po_deleted", "delivery_status"
    )


def line_document_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the receipt, invoice and accounting status of each requested item."""
    status_lines = lines.build_document_status_lines(
        **read_tables(spark, folder, "requisitions", "postings")
    )
    status_columns = ("invoice_status", "receipt_status", "accounting_status")
    return status_lines.selectExpr("src_row", *postings.DOCUMENT_FACTS, *status_columns)


def work_order_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Join each requested item to its maintenance work order and equipment via the postings."""
    charges = postings.get_charges(read_table(spark, folder, "postings"))
    links = postings.build_work_order_links(
        postings.get_latest_charges(charges, "work_order"),
        read_table(spark, folder, "work_orders"),
    )
    requisition_lines = prepare.requisition_lines(
        read_table(spark, folder, "requisitions")
    )
    return lookup_join(requisition_lines, links, "order_ref").selectExpr(
        "src_row", *WORK_ORDERS.columns
    )


def line_stock_facts(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Report whether each requested material is in stock, moving, idle or critical."""
    return lines.with_stock_facts(
        prepare.requisition_lines(read_table(spark, folder, "requisitions")),
        **read_tables(
            spark, folder, "stock", "movements", "idle_stock", "critical_parts"
        ),
        as_of=as_of,
    ).selectExpr("src_row", *lines.STOCK_FACTS)


def pending_approver(spark: SparkSession, folder: str) -> DataFrame:
    """Return the next approver for each requested item's order."""
    status_columns = ("src_row", "release_strategy", "release_state", "delivery_status")
    approver = rules.pending_approver().alias("pending_approver")
    return _read_ordered_lines(spark, folder).select(*status_columns, approver)


def commitment_type(spark: SparkSession, folder: str) -> DataFrame:
    """Classify requested items as unfinished services or purchases pending delivery or pickup."""
    tables = read_tables(spark, folder, "requisitions", "po_lines", "postings", "stock")
    commitment_lines = lines.build_commitment_lines(**tables)
    return commitment_lines.select(
        "src_row", "line_type", "delivery_status", "commitment"
    )


def line_delays(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the order creation and approval delays of open items, in days."""
    tables = read_tables(spark, folder, "requisitions", "po_lines", "postings")
    lines_with_delays = lines.with_delays(lines.build_commitment_lines(**tables), as_of)
    return lines_with_delays.select("src_row", "po_creation_days", "approval_days")


def price_in_usd(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each requested item's order price to USD at the order month's exchange rate."""
    fx_rates = read_table(spark, folder, "fx_rates")
    priced_lines = pricing.with_dollar_price(
        _read_ordered_lines(spark, folder), fx_rates
    )
    return priced_lines.select("src_row", "po_year", "po_month", "fx_rate", "price_usd")


def latest_unit_price(spark: SparkSession, folder: str) -> DataFrame:
    """Return the USD unit price of the latest order for each description."""
    fx_rates = read_table(spark, folder, "fx_rates")
    return pricing.get_latest_unit_prices(_read_ordered_lines(spark, folder), fx_rates)


def pickup_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the stock value of purchases that were delivered but not picked up."""
    tables = read_tables(spark, folder, "requisitions", "po_lines", "stock", "fx_rates")
    return inventory.compute_pickup_costs(**tables).select(
        "src_row", "unit_price_usd", "pickup_cost"
    )


def line_posting_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build an audit trail of each requested item's postings, numbered chronologically."""
    return postings.build_line_posting_history(
        **read_tables(spark, folder, "requisitions", "postings")
    )


def _read_ordered_lines(spark: SparkSession, folder: str) -> DataFrame:
    return lines.build_ordered_lines(
        **read_tables(spark, folder, "requisitions", "po_lines")
    )
