"""Ingestion queries that parse uploaded files and raw sheets into typed rows."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from abasto.extracts import MOVEMENTS, POSTINGS, REQUISITIONS, SheetLayout
from abasto.plans import landing
from abasto.session import new_scratch_path
from abasto.sources import scans, sheets
from abasto.sources.store import publish_dataset
from abasto.sources.tables import read_table

FILLED_POSTING_COLUMNS = {
    column: POSTINGS.types[column]
    for column in (
        "work_order",
        "posting_date",
        "receipt_date",
        "approval_date",
        "req_net_value",
    )
}


def land_workbooks(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the uploaded workbooks into nine typed tables and return the file manifest."""
    landing_area = landing.LandingArea(
        spark, output or new_scratch_path(spark, "landing")
    )
    landing_area.land(read_table(spark, folder, "uploads"))
    return landing_area.manifest().select(
        "file_id", "batch_id", "kind", "status", "n_rows"
    )


def upload_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Report which upload batches have all nine workbooks and when they became complete."""
    return landing.check_upload_completeness(read_table(spark, folder, "uploads"))


def resent_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Find byte-identical duplicate uploads. Duplicate workbooks get double-counted."""
    return landing.find_duplicate_uploads(read_table(spark, folder, "uploads"))


def xlsx_scan(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Read the raw rows of each workbook's first sheet, listing unreadable files in ``output``."""
    uploads = read_table(spark, folder, "uploads")
    return scans.scan_files(
        uploads, "xlsx", output or new_scratch_path(spark, "scan")
    ).rows


def csv_scan(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Parse CSV postings into typed rows, quarantining malformed records in ``output``."""
    uploads = read_table(spark, folder, "uploads")
    scan = scans.scan_files(uploads, "csv", output or new_scratch_path(spark, "scan"))
    return scan.rows.drop("record_no")


def standardize_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sheet's headers, with duplicates numbered and aliases resolved."""
    return sheets.extract_header_cells(read_table(spark, folder, "sheet_rows"))


def required_columns(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Report the required headers missing from each sheet."""
    validation_results = sheets.validate_sheets(
        read_table(spark, folder, "sheet_rows"), strict=strict
    )
    return validation_results.drop("n_rows")


def typed_requisition_sheets(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Parse requisition sheets into typed rows, listing incomplete sheets in ``output``."""
    sheet_rows = read_table(spark, folder, "sheet_rows")
    rejected = sheets.rejected_sheets(sheet_rows, [REQUISITIONS])
    publish_dataset(
        rejected, output or new_scratch_path(spark, "sheets"), "rejected_sheets"
    )
    return sheets.parse_typed_rows(sheet_rows, REQUISITIONS)


def promote_header(
    spark: SparkSession, folder: str, layout: SheetLayout = MOVEMENTS.layout
) -> DataFrame:
    """Parse movement sheets into typed rows, skipping the banner above the header."""
    sheet_rows = read_table(spark, folder, "sheet_rows")
    return sheets.parse_typed_rows(sheet_rows, replace(MOVEMENTS, layout=layout))


def cast_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Find the columns in each sheet with values that fail to cast to the expected type."""
    return sheets.find_cast_failures(read_table(spark, folder, "sheet_rows"))


def fill_and_cast(
    spark: SparkSession, folder: str, types: Mapping[str, str] = FILLED_POSTING_COLUMNS
) -> DataFrame:
    """Cast the given postings columns, filling empty cells with each type's default value."""
    return sheets.parse_rows_with_defaults(
        read_table(spark, folder, "sheet_rows"), POSTINGS, types
    )
