"""Ingest CSV extracts, resolving columns from each file's own header."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from abasto.extracts import EXTRACTS, SheetLayout
from abasto.operators.lookups import lookup_join, union_all
from abasto.sources import csv_files, sheets
from abasto.sources.store import VersionedFolder, write_datasets

# CSV files are parsed as sheets with no banner rows above the header.
_PLAIN_EXTRACTS = [replace(extract, layout=SheetLayout()) for extract in EXTRACTS]


def land_csv_folders(
    spark: SparkSession, paths: Mapping[str, str], output_path: str
) -> dict[str, DataFrame]:
    """Publish and return nine typed tables, read from one file, folder or glob per extract.

    Rows include ``file_id`` and ``record_no``, the record's position after the header. ``files``
    maps ids to files. ``rejected_files`` lists each file's missing headers, and
    ``rejected_records`` holds the records whose field count differs from their header's.
    Files whose names start with ``_`` or ``.`` are ignored and appear in no output.
    """
    files, headers, records = csv_files.read_folders(spark, paths)
    header_counts = headers.selectExpr("file_id", "size(fields) AS n_headers")
    with_counts = lookup_join(records, header_counts, "file_id").selectExpr(
        "*", "size(fields) AS n_fields"
    )
    sheet_columns = (*sheets.SHEET_KEY, "record_no AS sheet_row", "fields AS cells")
    valid_records = with_counts.filter("n_fields = n_headers").selectExpr(
        *sheet_columns
    )
    # Empty files have no header record, so they only appear in the file listing.
    all_headers = union_all([headers.selectExpr(*sheet_columns), files])
    missing_headers = sheets.rejected_sheets(all_headers, _PLAIN_EXTRACTS).select(
        "file_id", "missing"
    )

    datasets = {
        extract.name: sheets.parse_typed_rows(valid_records, extract).selectExpr(
            "file_id", "sheet_row - 1 AS record_no", *extract.columns
        )
        for extract in _PLAIN_EXTRACTS
    }
    datasets["files"] = files
    datasets["rejected_files"] = files.join(missing_headers, "file_id")
    datasets["rejected_records"] = with_counts.filter(
        "n_fields <> n_headers"
    ).selectExpr(
        "file_id",
        "kind",
        "record_no - 1 AS record_no",
        "record",
        "n_fields",
        "n_headers",
    )
    with VersionedFolder(spark, output_path).new_version() as path:
        return write_datasets(spark, datasets, path)
