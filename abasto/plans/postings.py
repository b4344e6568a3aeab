"""Deduplicate and aggregate postings per order line or work order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, expr, lit, trunc

from abasto.extracts import WORK_ORDERS
from abasto.functions import codes, rules
from abasto.functions.measures import elapsed_days
from abasto.operators.dedupe import latest_per_key
from abasto.operators.lookups import (
    Lookup,
    guarded_join,
    lookup_join,
    with_membership_flag,
    union_all,
)
from abasto.operators.ordering import number_rows, scan_in_order
from abasto.operators.tiles import TILE_SIZE, tiled_join
from abasto.plans import prepare
from abasto.session import materialize

DOCUMENT_FACTS = (
    "posting_date",
    "receipt_date",
    "invoice_date",
    "approval_date",
    "payment_terms",
    "req_net_value",
    "asset_no",
)


def get_latest_postings(postings: DataFrame) -> DataFrame:
    """Return the latest posting per order line by posting date, with ``invoice_status``.

    Postings without an order number form a single group.
    """
    latest_df = latest_per_key(
        prepare.normalize_keys(postings), ["order_ref"], "posting_date"
    )
    return latest_df.withColumn("invoice_status", rules.invoice_status())


def get_latest_receipts(postings: DataFrame) -> DataFrame:
    """Return the latest posting per order line by receipt date, with ``receipt_status``."""
    latest_df = latest_per_key(
        prepare.normalize_keys(postings), ["order_ref"], "receipt_date"
    )
    return latest_df.withColumn("receipt_status", rules.receipt_status())


def get_latest_per_work_order(postings: DataFrame) -> DataFrame:
    """Return the latest posting per work order. Postings without one form a single group."""
    return latest_per_key(
        _with_numeric_work_order(postings), ["work_order"], "posting_date"
    )


def documents(
    postings: DataFrame, fact_columns: Sequence[str] = DOCUMENT_FACTS
) -> DataFrame:
    """Prepare postings for :func:`document_state`, which takes all ``fact_columns`` from one row."""
    return prepare.normalize_keys(postings.filter("po_no IS NOT NULL")).selectExpr(
        "order_ref", "src_row", *fact_columns, "receipt_date AS last_receipt"
    )


def document_state(documents_df: DataFrame, *aggregates: Column) -> DataFrame:
    """Return each order line's latest posting and maximum receipt date, in a single pass.

    The output has the same columns as the input, so a stored state can be merged with new documents.
    """
    last_receipt = expr("max(last_receipt) AS _last_receipt")
    state_df = latest_per_key(
        documents_df, ["order_ref"], "posting_date", last_receipt, *aggregates
    )
    return state_df.drop("last_receipt").withColumnRenamed(
        "_last_receipt", "last_receipt"
    )


def get_charges(postings: DataFrame) -> DataFrame:
    """Return the work order, order line and date of each posting with a numeric work order."""
    charges = prepare.normalize_keys(
        postings.filter(codes.is_numeric_code("work_order"))
    )
    return charges.select("work_order", "order_ref", "posting_date", "src_row")


def get_latest_charges(charges: DataFrame, key: str) -> DataFrame:
    """Return the latest :func:`get_charges` row per ``key`` (``work_order`` or ``order_ref``)."""
    return latest_per_key(charges, [key], "posting_date")


def build_work_order_links(
    latest_charges: DataFrame, work_orders: DataFrame
) -> DataFrame:
    """Map each order line to a work order and its equipment, given each work order's latest charge.

    A work order is therefore linked only to the order line last posted to it. If several work
    orders link to the same order line, the most recent charge is kept.
    """
    equipment_lookup = prepare.deduplicate_by_code(work_orders, "work_order").select(
        *WORK_ORDERS.columns
    )
    enriched_df = lookup_join(latest_charges, equipment_lookup, "work_order")
    return get_latest_charges(enriched_df, "order_ref").drop("posting_date", "src_row")


def compute_milestones(postings: DataFrame) -> DataFrame:
    """Return each order line's first approval, first and last receipt, and first invoice dates."""
    return (
        prepare.normalize_keys(postings.filter("po_no IS NOT NULL"))
        .groupBy("order_ref")
        .agg(
            expr("min(approval_date) AS first_approval"),
            expr("min(receipt_date) AS first_receipt"),
            expr("max(receipt_date) AS last_receipt"),
            expr("min(invoice_date) AS first_invoice"),
        )
    )


def sort_by_recency(postings: DataFrame) -> DataFrame:
    """Return all raw postings with a ``sort_pos`` that orders them by ``po_key``, newest first."""
    normalized_df = prepare.normalize_codes(
        postings.selectExpr("struct(*) AS stored", *prepare.ORDER_KEY)
    )
    keyed_df = prepare.with_published_keys(normalized_df).select("stored.*", "po_key")
    sort_order = [asc_nulls_last("po_key"), desc_nulls_last("posting_date"), "src_row"]
    return number_rows(keyed_df, sort_order, "sort_pos")


def build_line_posting_history(
    requisitions: DataFrame, postings: DataFrame, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return the postings of each requisition line, numbered chronologically.

    A line without postings gets one row with null posting columns. Postings are numbered per order
    line before the join fans them out to the requisition lines that share it. The tiled join handles
    skew by spreading a blanket order with many lines and many postings across tasks.
    """
    date_columns = ("posting_date", "receipt_date", "invoice_date")
    posting_dates = documents(postings).selectExpr(
        "order_ref", "src_row AS posting_row", *date_columns
    )
    numbered_df = scan_in_order(
        posting_dates,
        ["order_ref"],
        [asc_nulls_last("posting_date"), "posting_row"],
        position="seq",
        previous={"previous_date": "posting_date"},
    )
    lines = prepare.requisition_lines(requisitions).select("src_row", "order_ref")
    lines = materialize(
        with_membership_flag(lines, posting_dates, "order_ref", "is_posted"), "lines"
    )
    joined_df = tiled_join(
        lines.filter("is_posted"), numbered_df, "order_ref", tile_size
    )
    return union_all([joined_df, lines.filter("NOT is_posted")]).selectExpr(
        "src_row AS line_row",
        "posting_row",
        "seq",
        *date_columns,
        "datediff(posting_date, previous_date) AS days_since_previous",
    )


def with_maintenance_facts(
    postings: DataFrame,
    work_orders: DataFrame,
    movements: DataFrame,
    strict: bool = False,
) -> DataFrame:
    """Look up each posting's work center, equipment and last stock movement in the raw extracts.

    A lookup with duplicate keys is skipped and listed in ``skipped``; with ``strict`` it raises.
    """
    lookups = [
        Lookup(
            "work_orders",
            prepare.normalize_codes(work_orders),
            "work_order",
            ["work_center", "equipment"],
        ),
        Lookup(
            "movements",
            prepare.normalize_codes(movements),
            "material",
            ["last_movement"],
        ),
    ]
    posting_keys = _with_numeric_work_order(postings).select(
        "src_row", *prepare.CODE_COLUMNS
    )
    joined_df, skipped = guarded_join(
        posting_keys, lookups, "raise" if strict else "skip"
    )
    skipped_col = lit(list(skipped)).cast("array<string>")
    return joined_df.drop(*prepare.CODE_COLUMNS).withColumn("skipped", skipped_col)


def summarize_entry_lag(postings: DataFrame) -> DataFrame:
    """Return a histogram of entry lag per accounting month, with cumulative shares.

    The lag is the number of whole days from posting date to entry, negative for early entries.
    """
    histogram = (
        postings.filter("posting_date IS NOT NULL AND entered_at IS NOT NULL")
        .groupBy(
            trunc("posting_date", "month").alias("posting_month"),
            elapsed_days("posting_date", "entered_at").alias("lag_days"),
        )
        .agg(expr("count(*) AS n_postings"))
    )
    # Each month has one row per distinct lag, so window partition size is bounded by the date range.
    month_window = Window.partitionBy("posting_month")
    n_postings = F.sum("n_postings")
    cumulative_share = n_postings.over(
        month_window.orderBy("lag_days")
    ) / n_postings.over(month_window)
    return histogram.withColumn("share_so_far", cumulative_share)


def _with_numeric_work_order(postings: DataFrame) -> DataFrame:
    df = postings.withColumn("_numeric", codes.numeric_code_or_null("work_order"))
    return (
        prepare.normalize_keys(df)
        .withColumn("work_order", col("_numeric"))
        .drop("_numeric")
    )
