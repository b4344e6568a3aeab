"""Backfills that run each streaming job over the stored tables in micro-batches until caught up."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from abasto.plans.report import ReportSettings
from abasto.queries import DEFAULT_AS_OF
from abasto.session import new_scratch_path
from abasto.sources.tables import read_extracts, read_table, read_tables
from abasto.streaming.alerts import RequisitionAlerts
from abasto.streaming.approvals import APPROVAL_SLA_DAYS, OverdueApprovals
from abasto.streaming.landing import WorkbookIngestion
from abasto.streaming.postings import DailyPostings, PostingStatus
from abasto.streaming.receipts import OrderReceipts
from abasto.streaming.report import IncrementalReport
from abasto.streaming.runner import backfill


def stream_latest_posting(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Update each order line's invoice and receipt status as postings arrive."""
    job = PostingStatus(spark, output or new_scratch_path(spark, "posting-status"))
    return backfill(spark, job, folder, "postings")


def stream_daily_postings(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Count deduplicated receipts, invoices and ledger entries per day."""
    job = DailyPostings(spark, output or new_scratch_path(spark, "daily-postings"))
    return backfill(spark, job, folder, "postings")


def stream_procurement_report(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Incrementally update the stored report with each micro-batch of postings."""
    job = IncrementalReport(
        read_extracts(spark, folder),
        read_table(spark, folder, "requester_master"),
        ReportSettings(as_of),
        output or new_scratch_path(spark, "live-report"),
    )
    return backfill(spark, job, folder, "postings")


def stream_land_workbooks(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest workbooks as they are uploaded and maintain a running summary per submission."""
    job = WorkbookIngestion(spark, output or new_scratch_path(spark, "intake"))
    return backfill(spark, job, folder, "uploads")


def stream_requisition_alerts(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Flag requisitions for materials that are idle, in stock, or critical and out of stock."""
    job = RequisitionAlerts(
        **read_tables(spark, folder, "stock", "idle_stock", "critical_parts"),
        as_of=as_of,
        output=output or new_scratch_path(spark, "alerts"),
    )
    return backfill(spark, job, folder, "requisitions")


def stream_order_receipts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Join orders to receipts dated within the next 60 days, regardless of arrival order."""
    job = OrderReceipts(spark, output or new_scratch_path(spark, "order-receipts"))
    return backfill(spark, job, folder, "po_lines", "postings")


def stream_overdue_approvals(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AS_OF,
    days_allowed: int = APPROVAL_SLA_DAYS,
    output: str | None = None,
) -> DataFrame:
    """Raise alerts for orders past the approval SLA (default 14 days) and close them on approval."""
    output = output or new_scratch_path(spark, "overdue-approvals")
    job = OverdueApprovals(spark, output, as_of, days_allowed)
    return backfill(spark, job, folder, "po_lines", "postings")
