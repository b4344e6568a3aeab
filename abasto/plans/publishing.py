"""Jobs that publish the reports.

Each run writes a new version under its ``output`` folder, which replaces the previous version only
once it is complete. :func:`abasto.sources.store.read_published` reads the current version.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from abasto.extracts import CRITICAL_PARTS, EXTRACT_NAMES, IDLE_STOCK
from abasto.functions.sqltext import literal
from abasto.functions.write_down import STANDARD_POLICY, WriteDownPolicy
from abasto.operators.checks import InputError, count_surplus_rows
from abasto.operators.lookups import union_all
from abasto.plans import report, requesters, stock
from abasto.plans.audit import ReportAudit
from abasto.plans.landing import LandingArea
from abasto.plans.report import Extracts, ReportParts, ReportSettings
from abasto.plans.side_tables import (
    IDLE_REPORT_NAME,
    EXTRACTS_WITH_REQUESTER,
    derive_reduced_extracts,
    build_side_tables,
)
from abasto.session import run_concurrently
from abasto.sources import csv_files, sheets
from abasto.sources.files import read_uploads
from abasto.sources.store import (
    VersionedFolder,
    write_dataset,
    write_datasets,
    write_json,
)

log = logging.getLogger(__name__)

REPORT_DATASET = "Result"


def publish_report(
    extracts: Extracts,
    requester_master: DataFrame,
    settings: ReportSettings,
    output: str,
    *,
    with_side_tables: bool = False,
    strict: bool = False,
) -> dict[str, DataFrame]:
    """Validate the nine extracts, write the report and ``audit.json``, and return the datasets.

    Duplicate keys are logged and the first row is kept; with ``strict`` they fail the job.
    """
    with VersionedFolder(requester_master.sparkSession, output).new_version() as path:
        return _write_report(
            extracts, requester_master, settings, path, with_side_tables, strict
        )


def publish_from_workbooks(
    workbooks: DataFrame | Mapping[str, str],
    requester_master: DataFrame,
    settings: ReportSettings,
    output: str,
    *,
    strict: bool = False,
) -> dict[str, DataFrame]:
    """Run the end-to-end job: ingest workbooks, then publish the report and its eleven side tables.

    ``workbooks`` is a DataFrame of uploads or a mapping of extract name to path. The typed tables,
    manifest and quarantined files are stored under ``landed`` in the same version. An extract with
    no ingested workbook is treated as empty; with ``strict`` it fails the job, as do duplicate keys.
    """
    spark = requester_master.sparkSession
    uploads = (
        workbooks
        if isinstance(workbooks, DataFrame)
        else read_uploads(spark, workbooks)
    )
    with VersionedFolder(spark, output).new_version() as path:
        landing_area = LandingArea(spark, f"{path}/landed")
        landing_area.land(uploads)
        if missing := sorted(set(EXTRACT_NAMES) - landing_area.landed_kinds()):
            if strict:
                raise InputError(f"no workbook landed for {', '.join(missing)}")
            log.warning(
                "No workbook landed for %s; treating them as empty", ", ".join(missing)
            )
        write_json(spark, f"{path}/landing.json", {"extracts_without_file": missing})
        return _write_report(
            landing_area.extracts(), requester_master, settings, path, True, strict
        )


def count_dataset_rows(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each dataset."""
    return union_all(
        df.selectExpr(f"{literal(name)} AS dataset", "count(*) AS n_rows")
        for name, df in datasets.items()
    )


def export_report_csv(report_df: DataFrame, output: str) -> DataFrame:
    """Write the report as CSV files with Spanish headers, then read it back and return it."""
    with VersionedFolder(report_df.sparkSession, output).new_version() as path:
        csv_files.write_csv(report_df, path, report.REPORT_HEADERS)
        return csv_files.read_csv(report_df.sparkSession, path, report_df.schema)


def publish_idle_stock(
    idle_stock: DataFrame,
    critical_parts: DataFrame,
    as_of: date,
    output: str,
    policy: WriteDownPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Write the stock ageing and write-down report, then read it back and return it."""
    report_df = stock.build_idle_stock_report(idle_stock, critical_parts, as_of, policy)
    return _publish_idle_report({IDLE_REPORT_NAME: report_df}, output)


def publish_idle_stock_from_sheets(
    sheet_rows: DataFrame,
    as_of: date,
    output: str,
    policy: WriteDownPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Publish the idle-stock report from raw sheets. Incomplete sheets go to ``rejected_sheets``."""
    idle_stock = sheets.with_src_row(sheets.parse_typed_rows(sheet_rows, IDLE_STOCK))
    critical_parts = sheets.parse_typed_rows(sheet_rows, CRITICAL_PARTS)
    report_df = stock.build_idle_stock_report(idle_stock, critical_parts, as_of, policy)
    datasets = {
        IDLE_REPORT_NAME: report_df.select("src_row.*", "*").drop("src_row"),
        "rejected_sheets": sheets.rejected_sheets(
            sheet_rows, [IDLE_STOCK, CRITICAL_PARTS]
        ),
    }
    return _publish_idle_report(datasets, output)


def _write_report(
    extracts: Extracts,
    requester_master: DataFrame,
    settings: ReportSettings,
    path: str,
    with_side_tables: bool,
    strict: bool,
) -> dict[str, DataFrame]:
    spark = requester_master.sparkSession
    report.validate_inputs(extracts, requester_master)
    audit = ReportAudit()

    def write_outputs() -> dict[str, DataFrame]:
        inputs = extracts, requester_master, settings
        if with_side_tables:
            side_tables, parts = _write_side_tables(*inputs, path, audit)
        else:
            side_tables = {}
            parts = report.build_parts_from_extracts(*inputs, audit.observe)
        report_df = report.select_report_columns(
            report.build_enriched_lines(parts, settings, audit.observe)
        )
        return {
            REPORT_DATASET: write_dataset(report_df, f"{path}/{REPORT_DATASET}"),
            **side_tables,
        }

    if strict:
        audit.check_keys(extracts, strict=True)
        outputs = write_outputs()
    else:
        outputs, _ = run_concurrently(
            spark, write_outputs, lambda: audit.check_keys(extracts, strict=False)
        )
    write_json(
        spark, f"{path}/audit.json", {"as_of": str(settings.as_of), **audit.findings()}
    )
    return outputs


def _write_side_tables(
    extracts: Extracts,
    requester_master: DataFrame,
    settings: ReportSettings,
    path: str,
    audit: ReportAudit,
) -> tuple[dict[str, DataFrame], ReportParts]:
    """Write the side tables and build the report parts from the persisted output."""
    requester_extracts = [extracts[name] for name in EXTRACTS_WITH_REQUESTER]
    matches = requesters.materialize_matches(
        requester_extracts, requester_master, settings.match_threshold
    )
    side_tables = write_datasets(
        matches.sparkSession, build_side_tables(extracts, matches, settings), path
    )
    reduced_extracts = derive_reduced_extracts(side_tables)
    return side_tables, report.materialize_parts(
        reduced_extracts, lambda: matches, extracts, settings, audit.observe
    )


def _publish_idle_report(datasets: Mapping[str, DataFrame], output: str) -> DataFrame:
    spark = datasets[IDLE_REPORT_NAME].sparkSession
    with VersionedFolder(spark, output).new_version() as path:
        report_df = write_datasets(spark, datasets, path)[IDLE_REPORT_NAME]
        if n_duplicates := count_surplus_rows(report_df, "material"):
            log.warning(
                "The idle-stock report has %d more rows than materials", n_duplicates
            )
        write_json(spark, f"{path}/audit.json", {"surplus_rows": n_duplicates})
        return report_df
