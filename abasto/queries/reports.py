"""Jobs that write the procurement report and the idle-stock report."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from abasto.extracts import EXTRACT_NAMES
from abasto.functions.write_down import STANDARD_POLICY, WriteDownPolicy
from abasto.plans import audit, postings, publishing, report, requesters, side_tables
from abasto.plans.report import ReportSettings
from abasto.queries import DEFAULT_AS_OF
from abasto.session import new_scratch_path
from abasto.sources.store import publish_dataset
from abasto.sources.tables import read_extracts, read_table, read_tables


def procurement_report(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AS_OF,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Publish each requested item's order, approval, receipt, invoice, delays, cost and stock."""
    return publishing.publish_report(
        read_extracts(spark, folder),
        read_table(spark, folder, "requester_master"),
        ReportSettings(as_of),
        output or new_scratch_path(spark, "report"),
        strict=strict,
    )[publishing.REPORT_DATASET]


def procurement_report_from_workbooks(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AS_OF,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Publish the report and its side tables from the uploaded workbooks."""
    return publishing.publish_from_workbooks(
        read_table(spark, folder, "uploads"),
        read_table(spark, folder, "requester_master"),
        ReportSettings(as_of),
        output or new_scratch_path(spark, "report"),
        strict=strict,
    )[publishing.REPORT_DATASET]


def publish_tables(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AS_OF,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Publish the report with its eleven side tables and return the row count of each."""
    published = publishing.publish_report(
        read_extracts(spark, folder),
        read_table(spark, folder, "requester_master"),
        ReportSettings(as_of),
        output or new_scratch_path(spark, "report"),
        with_side_tables=True,
        strict=strict,
    )
    return publishing.count_dataset_rows(published)


def stage_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the report's rows at five pipeline stages to detect join fan-out."""
    requester_master = read_table(spark, folder, "requester_master")
    return audit.count_rows_by_stage(
        read_extracts(spark, folder), requester_master, ReportSettings(DEFAULT_AS_OF)
    )


def report_csv_export(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Write the report as CSV with Spanish headers, and read it back."""
    report_df = report.build_procurement_report(
        read_extracts(spark, folder),
        read_table(spark, folder, "requester_master"),
        ReportSettings(as_of),
    )
    return publishing.export_report_csv(
        report_df, output or new_scratch_path(spark, "report-csv")
    )


def side_tables_csv_export(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Write the eleven side tables as CSV with Spanish headers, and return control totals."""
    extracts = read_tables(
        spark, folder, *(name for name in EXTRACT_NAMES if name != "fx_rates")
    )
    matches = requesters.materialize_matches(
        [extracts[name] for name in side_tables.EXTRACTS_WITH_REQUESTER],
        read_table(spark, folder, "requester_master"),
    )
    tables = side_tables.build_side_tables(extracts, matches, ReportSettings(as_of))
    output = output or new_scratch_path(spark, "side-tables-csv")
    return side_tables.compute_control_totals(
        side_tables.export_side_tables_csv(tables, output)
    )


def idle_stock_report(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AS_OF,
    output: str | None = None,
    policy: WriteDownPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Publish the idle-stock aging report with write-downs and remaining balances."""
    return publishing.publish_idle_stock(
        **read_tables(spark, folder, "idle_stock", "critical_parts"),
        as_of=as_of,
        output=output or new_scratch_path(spark, "idle-stock"),
        policy=policy,
    )


def idle_stock_report_from_sheets(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Publish the idle-stock report directly from raw sheets that include banner rows."""
    return publishing.publish_idle_stock_from_sheets(
        read_table(spark, folder, "sheet_rows"),
        as_of,
        output or new_scratch_path(spark, "idle-stock"),
    )


def sort_key_recency(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export postings sorted by order line, newest first. File names preserve the sort order."""
    sorted_postings = postings.sort_by_recency(read_table(spark, folder, "postings"))
    published = publish_dataset(
        sorted_postings, output or new_scratch_path(spark, "sorted"), "postings"
    )
    return published.select("src_row", "po_key", "posting_date", "sort_pos")
