"""Queries that normalize codes, keys and names in the extracts and deduplicate them by key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from abasto.extracts import EXTRACT_NAMES, FX_RATES, PO_LINES, REQUISITIONS
from abasto.operators.dedupe import deduplicate_rows
from abasto.operators.fuzzy import DEFAULT_THRESHOLD
from abasto.plans import postings, prepare, quality, requesters, stock
from abasto.plans.prepare import ORDER_KEY
from abasto.sources.tables import read_table, read_tables

_PURCHASING_TABLES = ("requisitions", "po_lines", "postings")


def normalize_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Map each raw material or work order code to its normalized form."""
    tables_with_codes = (name for name in EXTRACT_NAMES if name != FX_RATES.name)
    return quality.count_code_spellings(read_tables(spark, folder, *tables_with_codes))


def composite_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hashed keys that identify a line across requisitions, orders and postings."""
    return quality.get_published_keys(read_tables(spark, folder, *_PURCHASING_TABLES))


def requester_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the similarity of each raw requester name to every known requester."""
    tables = read_tables(spark, folder, *_PURCHASING_TABLES).values()
    return requesters.score_requesters(
        tables, read_table(spark, folder, "requester_master")
    )


def fuzzy_correct(
    spark: SparkSession, folder: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Correct each row's free-text requester to its best fuzzy match in the requester master."""
    requester_master = read_table(spark, folder, "requester_master")
    tables = read_tables(spark, folder, *_PURCHASING_TABLES)
    return requesters.correct_requesters(tables, requester_master, threshold)


def ambiguous_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Find requester corrections where the top two candidates have similar scores."""
    tables = read_tables(spark, folder, *_PURCHASING_TABLES).values()
    return requesters.find_ambiguous_corrections(
        tables, read_table(spark, folder, "requester_master")
    )


def requisition_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per requisition line, with its line type and deletion status."""
    lines = prepare.requisition_lines(read_table(spark, folder, "requisitions"))
    return lines.selectExpr(
        "src_row", *REQUISITIONS.columns, "line_type", "req_deleted", "n_rows"
    )


def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per purchase order line, with its deletion and delivery status."""
    lines = prepare.order_lines(read_table(spark, folder, "po_lines"))
    return lines.selectExpr(
        "src_row", *PO_LINES.columns, "po_deleted", "delivery_status"
    )


def stock_by_material(spark: SparkSession, folder: str) -> DataFrame:
    """Sum free stock quantity and value per material."""
    return stock.stock_by_material(read_table(spark, folder, "stock"))


def distinct_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate postings and count the occurrences of each."""
    return deduplicate_rows(read_table(spark, folder, "postings"))


def latest_posting(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest posting for each order line, with its invoice status."""
    df = _read_postings(spark, folder, *ORDER_KEY, "src_row", *postings.DOCUMENT_FACTS)
    return postings.get_latest_postings(df).drop("order_ref")


def latest_receipt(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest receipt for each order line, with its receipt status."""
    date_columns = ("receipt_date", "posting_date", "invoice_date")
    df = _read_postings(spark, folder, *ORDER_KEY, "src_row", *date_columns)
    return postings.get_latest_receipts(df).drop("order_ref")


def latest_per_work_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest posting charged to each work order."""
    df = _read_postings(
        spark, folder, "work_order", "src_row", *ORDER_KEY, "posting_date"
    )
    return postings.get_latest_per_work_order(df).drop("order_ref")


def _read_postings(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return read_table(spark, folder, "postings").selectExpr(*columns)
