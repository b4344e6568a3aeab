"""Tests for the procurement and idle stock reports and their published artifacts."""

import csv
import json
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from abasto.operators import checks
from abasto.plans import publishing
from abasto.plans.report import REPORT_HEADERS, ReportSettings, build_procurement_report
from abasto.queries import reports
from abasto.sources.store import VersionedFolder, read_published
from abasto.sources.tables import read_table
from tests.support import (
    AS_OF,
    extracts,
    make_requester_master,
    collect_sorted,
)

SETTINGS = ReportSettings(AS_OF)


def current(spark, output_dir) -> Path:
    return Path(VersionedFolder(spark, output_dir).current())


def test_procurement_report_matches_hand_computed_rows(spark):
    old_order, new_order = (
        {"po_no": n, "material": "7", "po_item": 10} for n in (1, 2)
    )
    tables = extracts(
        spark,
        requisitions=[
            {
                "req_no": n,
                "po_no": n,
                "material": "007",
                "req_po_item": 10,
                "description": "BOLT",
            }
            for n in (1, 2)
        ],
        po_lines=[
            {
                **old_order,
                "po_date": "2023-01-05",
                "net_price": 100,
                "ordered_qty": 10,
                "open_qty": 0,
            },
            {
                **new_order,
                "po_date": "2023-02-05",
                "net_price": 240,
                "ordered_qty": 5,
                "open_qty": 0,
                "currency": "PEN",
            },
        ],
        postings=[
            {
                **old_order,
                "posting_date": "2023-03-01",
                "receipt_date": "2023-02-20",
                "work_order": "41",
            },
            {**old_order, "posting_date": "2023-03-09", "work_order": "41"},
            {**new_order, "work_order": "41.0"},
        ],
        work_orders=[{"work_order": "0041", "equipment": "PUMP"}],
        stock=[{"material": "7.0", "free_qty": 1}, {"material": "7", "free_qty": 3}],
        fx_rates=[{"rate_year": 2023, "rate_month": 2, "pen_per_usd": 4}],
    )
    report_df = build_procurement_report(tables, make_requester_master(spark), SETTINGS)
    columns = (
        "req_no",
        "receipt_date",
        "receipt_status",
        "accounting_status",
        "equipment",
        "price_usd",
        "pickup_cost",
    )
    assert collect_sorted(report_df, *columns) == [
        (1, None, "ACEPTADO", "CONTABILIZADO", "PUMP", 100, 48),
        (2, None, "SIN HES/EM", "CON OC NO CONTAB", None, 60, 48),
    ]


def test_invalid_inputs_fail_fast_with_descriptive_errors(spark):
    tables = extracts(spark)
    master_df = make_requester_master(spark)
    with pytest.raises(checks.InputError, match="no table given for fx_rates"):
        build_procurement_report(
            {k: v for k, v in tables.items() if k != "fx_rates"}, master_df, SETTINGS
        )
    with pytest.raises(
        checks.MissingColumnsError, match="stock lacks the columns free_qty"
    ):
        build_procurement_report(
            {**tables, "stock": tables["stock"].drop("free_qty")}, master_df, SETTINGS
        )
    wrong_type_df = tables["postings"].withColumn("po_no", col("po_no").cast("double"))
    with pytest.raises(checks.KeyMismatchError, match="po_no of postings is double"):
        build_procurement_report(
            {**tables, "postings": wrong_type_df}, master_df, SETTINGS
        )


def test_strict_mode_raises_on_duplicate_key_and_writes_nothing(spark, tmp_path):
    tables = extracts(spark, movements=[{"material": "7"}, {"material": "07"}])
    with pytest.raises(
        checks.DuplicateKeyError, match=r"movements has 1 repeated keys \(material\)"
    ):
        publishing.publish_report(
            tables, make_requester_master(spark), SETTINGS, str(tmp_path), strict=True
        )
    assert list(tmp_path.iterdir()) == []


def test_csv_export_is_readable_by_standard_csv_parser(spark, awkward, tmp_path):
    exported_df = reports.report_csv_export(spark, awkward, output=str(tmp_path))
    descriptions = []
    for file in current(spark, tmp_path).glob("*.csv"):
        with file.open(encoding="utf-8", newline="") as csv_file:
            reader = csv.DictReader(csv_file)
            assert reader.fieldnames == list(REPORT_HEADERS.values())
            descriptions += [record["Descripcion Material"] for record in reader]
    assert " Últ.mov." in reader.fieldnames and len(reader.fieldnames) == 60
    assert sorted(descriptions) == sorted(
        row.description or "" for row in exported_df.collect()
    )


def test_idle_stock_report_uses_as_of_date_and_audits_surplus_rows(
    spark, awkward, tmp_path
):
    rows = reports.idle_stock_report(
        spark, awkward, date(2030, 1, 1), str(tmp_path)
    ).collect()
    dated_rows = [row for row in rows if row.last_movement]
    assert {row.last_movement + timedelta(row.idle_days) for row in dated_rows} == {
        date(2030, 1, 1)
    }
    assert all(
        row.deduction + row.balance == row.stock_value
        for row in rows
        if row.deduction is not None
    )
    surplus_count = len(rows) - len({row.material for row in rows} - {None})
    audit = json.loads((current(spark, tmp_path) / "audit.json").read_text())
    assert audit == {"surplus_rows": surplus_count}
