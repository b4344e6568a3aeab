"""Enrichment steps for requisition lines. Each adds columns without adding or removing rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from abasto.functions import rules, write_down
from abasto.functions.write_down import STANDARD_POLICY, WriteDownPolicy
from abasto.operators.lookups import lookup_join
from abasto.plans import prepare
from abasto.plans.postings import DOCUMENT_FACTS, document_state, documents
from abasto.plans.stock import (
    build_free_stock_lookup,
    build_last_movement_lookup,
    material_facts,
)

ORDER_FACTS = (
    "po_item",
    "supplier",
    "release_strategy",
    "release_state",
    "po_date",
    "ordered_qty",
    "open_qty",
    "open_value",
    "net_price",
    "currency",
)
ORDER_COLUMNS = ("po_deletion_flag", *ORDER_FACTS)
STOCK_FACTS = (
    "free_qty",
    "last_issue",
    "last_consumption",
    "last_movement",
    "idle_days",
    "idle_status",
    "stock_value",
    "stock_qty",
    "critical_flag",
)


def with_order_facts(
    lines: DataFrame, po_lines: DataFrame, posting_lookup: DataFrame | None = None
) -> DataFrame:
    """Add the columns and status labels of the matching order line to each requisition line.

    ``posting_lookup`` is an optional second lookup keyed by ``order_ref``, added in the same join.
    """
    order_lookup = build_order_lookup(prepare.order_lines(po_lines), posting_lookup)
    return prepare.with_order_labels(lookup_join(lines, order_lookup, "order_ref"))


def build_order_lookup(
    order_lines: DataFrame, posting_lookup: DataFrame | None = None
) -> DataFrame:
    """Build a lookup on ``order_ref`` from order lines and an optional posting lookup.

    See :func:`build_posting_lookup` for the latter.
    """
    facts = order_lines.selectExpr("order_ref", *ORDER_COLUMNS)
    return (
        facts
        if posting_lookup is None
        else facts.join(posting_lookup, "order_ref", "full")
    )


def build_ordered_lines(requisitions: DataFrame, po_lines: DataFrame) -> DataFrame:
    """Return requisition lines enriched with their order facts."""
    return with_order_facts(prepare.requisition_lines(requisitions), po_lines)


def build_posting_lookup(
    state_df: DataFrame, work_order_links: DataFrame | None = None
) -> DataFrame:
    """Build a lookup on ``order_ref`` from the document state and optional work-order links."""
    facts = state_df.drop("src_row").withColumns(
        {
            "has_posting": lit(True),
            "invoice_status": rules.invoice_status(),
            "receipt_status": rules.receipt_status("last_receipt"),
        }
    )
    return (
        facts
        if work_order_links is None
        else facts.join(work_order_links, "order_ref", "left")
    )


def with_document_status(lines: DataFrame) -> DataFrame:
    """Fill null invoice and receipt statuses, and add ``accounting_status``.

    ``lines`` must already be joined to the output of :func:`build_posting_lookup`.
    """
    filled_df = lines.fillna(rules.NO_ORDER, ["invoice_status", "receipt_status"])
    return filled_df.withColumn("accounting_status", rules.accounting_status())


def build_document_status_lines(
    requisitions: DataFrame, postings: DataFrame, facts: Sequence[str] = DOCUMENT_FACTS
) -> DataFrame:
    """Return requisition lines with their invoice, receipt and accounting statuses.

    ``facts`` lists the columns to include from the latest posting.
    """
    posting_lookup = build_posting_lookup(document_state(documents(postings, facts)))
    return with_document_status(
        lookup_join(
            prepare.requisition_lines(requisitions), posting_lookup, "order_ref"
        )
    )


def with_stock_facts(
    lines: DataFrame,
    stock: DataFrame,
    movements: DataFrame,
    idle_stock: DataFrame,
    critical_parts: DataFrame,
    as_of: date,
    policy: WriteDownPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Add each material's stock, movement, idle and criticality columns in a single join."""
    lookups = build_free_stock_lookup(stock), build_last_movement_lookup(movements)
    facts = material_facts(idle_stock, critical_parts, as_of, *lookups, policy=policy)
    return with_material_facts(lines, facts)


def with_material_facts(lines: DataFrame, facts: DataFrame) -> DataFrame:
    """Like :func:`with_stock_facts`, but takes precomputed ``facts`` with one row per material."""
    joined_df = lookup_join(lines, facts, "material")
    return joined_df.withColumn("critical_flag", write_down.critical_flag()).drop(
        "is_critical"
    )


def with_commitment(lines: DataFrame) -> DataFrame:
    """Add ``pending_approver`` and ``commitment``. Requires order, posting and stock facts."""
    return lines.withColumns(
        {"pending_approver": rules.pending_approver(), "commitment": rules.commitment()}
    )


def with_delays(lines: DataFrame, as_of: date) -> DataFrame:
    """Add the order creation and approval delays of open lines, in days."""
    return lines.withColumns(
        {
            "po_creation_days": rules.po_creation_days(as_of),
            "approval_days": rules.approval_days(as_of),
        }
    )


def build_commitment_lines(
    requisitions: DataFrame,
    po_lines: DataFrame,
    postings: DataFrame,
    stock: DataFrame | None = None,
) -> DataFrame:
    """Return requisition lines with order facts, approval date, pending approver and commitment.

    If ``stock`` is omitted, no line is marked as awaiting pickup. Open lines are unaffected.
    """
    approvals = documents(postings, ["posting_date", "approval_date"])
    posting_lookup = document_state(approvals).selectExpr(
        "order_ref", "approval_date", "true AS has_posting"
    )
    lines = with_order_facts(
        prepare.requisition_lines(requisitions), po_lines, posting_lookup
    )
    if stock is None:
        return with_commitment(lines.withColumn("free_qty", lit(0)))
    return with_commitment(
        lookup_join(lines, build_free_stock_lookup(stock), "material")
    )


def with_unit_price(lines: DataFrame, unit_prices: DataFrame) -> DataFrame:
    """Add the latest unit price by joining on ``description``.

    The price may come from a different material that has the same description.
    """
    return lookup_join(
        lines, unit_prices.select("description", "unit_price_usd"), "description"
    )
