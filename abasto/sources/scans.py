"""Read many files of one format, quarantining unreadable input instead of failing the job."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, when

from abasto.extracts import POSTINGS, ExtractSpec
from abasto.session import materialize
from abasto.sources import csv_files, workbooks
from abasto.sources.files import read_uploads
from abasto.sources.store import publish_dataset

log = logging.getLogger(__name__)


class ScanResult(NamedTuple):
    """The parsed rows and the persisted quarantine table of rejected input."""

    rows: DataFrame
    rejected: DataFrame


def scan_files(
    uploads: DataFrame,
    file_format: str,
    quarantine_path: str,
    extract: ExtractSpec = POSTINGS,
) -> ScanResult:
    """Read all ``xlsx`` uploads as raw sheet rows, or the extract's ``csv`` uploads, typed."""
    if file_format == "csv":
        # Parse the records once and materialize them; only malformed ones keep their raw text.
        text_if_malformed = when(size("fields") != len(extract.fields), col("record"))
        records = csv_files.split_records(uploads, extract).withColumn(
            "record", text_if_malformed
        )
        return _scan_records(
            materialize(records, "csv-records"), extract, quarantine_path
        )
    if file_format != "xlsx":
        raise ValueError(f"Unknown file format {file_format!r}; use 'xlsx' or 'csv'")
    decoded_df = materialize(workbooks.decode_workbooks(uploads), "sheet-rows")
    rejected_df = _write_quarantine(
        workbooks.get_unreadable_files(decoded_df), "workbooks", quarantine_path
    )
    return ScanResult(workbooks.get_readable_rows(decoded_df), rejected_df)


def scan_folder(
    spark: SparkSession,
    path: str,
    extract: ExtractSpec,
    file_format: str,
    quarantine_path: str,
) -> ScanResult:
    """Like :func:`scan_files`, but read the files of ``extract`` from a folder or glob."""
    paths = {extract.name: path}
    if file_format != "csv":
        return scan_files(
            read_uploads(spark, paths), file_format, quarantine_path, extract
        )
    records = csv_files.read_folders(spark, paths, "*.[cC][sS][vV]").records
    return _scan_records(
        records.filter("record_no > 1").drop("kind"), extract, quarantine_path
    )


def _scan_records(
    records: DataFrame, extract: ExtractSpec, quarantine_path: str
) -> ScanResult:
    malformed_df = csv_files.find_malformed_records(
        records.filter("record IS NOT NULL"), extract
    )
    rejected_df = _write_quarantine(malformed_df, "CSV records", quarantine_path)
    return ScanResult(csv_files.cast_records(records, extract), rejected_df)


def _write_quarantine(
    rejected_df: DataFrame, item_label: str, quarantine_path: str
) -> DataFrame:
    quarantined_df = publish_dataset(rejected_df, quarantine_path, "rejected")
    if count := quarantined_df.count():
        log.warning(
            "%d %s could not be read; they are listed under %s",
            count,
            item_label,
            quarantine_path,
        )
    return quarantined_df
