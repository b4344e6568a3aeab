"""Tests for reading and writing workbooks and CSV files."""

import csv
import io
import tracemalloc
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from abasto.extracts import MOVEMENTS, POSTINGS, STOCK, SheetLayout
from abasto.operators.checks import MissingColumnsError
from abasto.queries import ingestion
from abasto.sources import csv_files, sheets
from abasto.sources.scans import scan_files, scan_folder
from abasto.sources.store import read_published
from abasto.sources.tables import read_table, standardize_columns
from abasto.sources.xlsx import read_first_sheet
from tests.support import (
    assert_same_rows,
    database,
    create_df,
    collect_sorted,
    get_sql_rows,
    table,
)
from tests.workbook import to_sheet_rows, build_workbook_from_xml, build_workbook

text_strategy = st.text('ab ,"\\\n\r\t#é🔧', max_size=8)


def test_all_cell_types_are_read_as_strings():
    shared_strings = (
        "<si><r><t>for</t></r><r><rPr><b/></rPr><t>matted &amp; </t></r><rPh><t>no</t></rPh></si>"
        "<si><t>a_x000D_b_x005F_x0041_</t></si><si><t/></si>"
    )
    cells = {
        '<c t="s"><v>0</v></c>': "formatted & ",
        '<c t="s"><v>1</v></c>': "a\rb_x0041_",
        '<c t="s"><v>2</v></c>': None,
        '<c t="inlineStr" s="1"><is><t> 45000</t></is></c>': " 45000",
        '<c t="str"><f>A1</f><v>computed</v></c>': "computed",
        '<c t="b"><v>1</v></c>': "True",
        '<c t="b"><v>0</v></c>': "False",
        '<c t="e"><v>#N/A</v></c>': "#N/A",
        '<c s="1"/>': None,
        '<c s="1"><v>45047</v></c>': "2023-05-01",
        '<c s="2"><v>45047.5000116</v></c>': "2023-05-01 12:00:01",
        '<c s="2"><v>45046.9999999</v></c>': "2023-05-01",
        '<c s="1"><v>1E20</v></c>': "1E20",
        '<c t="d"><v>2023-05-01T08:30:00Z</v></c>': "2023-05-01 08:30:00",
        '<c s="3"><v>4.500012345E9</v></c>': "4.500012345E9",
    }
    payload = build_workbook_from_xml(f"<row>{''.join(cells)}</row>", shared_strings)
    assert read_first_sheet(payload) == [(1, list(cells.values()))]


def test_row_and_cell_positions_are_preserved():
    rows_xml = '<row r="2"><c r="A2" s="1"/></row><row r="5"><c r="AB5"><v>1</v></c><c r="AD5"/></row>'
    assert read_first_sheet(build_workbook_from_xml(rows_xml)) == [
        (5, [None] * 27 + ["1"])
    ]


@given(st.lists(st.integers(1, 9), max_size=12), st.integers(0, 12))
@settings(deadline=None)
def test_two_pass_read_keeps_last_row_per_row_number(row_numbers, max_buffered_cells):
    rows_xml = "".join(
        f'<row r="{n}"><c><v>{index}</v></c></row>'
        for index, n in enumerate(row_numbers)
    )
    expected = {row_no: [str(index)] for index, row_no in enumerate(row_numbers)}
    assert sorted(
        read_first_sheet(build_workbook_from_xml(rows_xml), max_buffered_cells)
    ) == sorted(expected.items())


def test_corruption_at_end_of_large_sheet_raises_before_first_row():
    # Synthetic corruption: the last cell references a shared string that does not exist.
    payload = build_workbook_from_xml(
        "<row><c><v>1</v></c></row>" * 50 + '<row><c t="s"><v>7</v></c></row>'
    )
    with pytest.raises(IndexError):
        read_first_sheet(payload, held_cells=10)


def test_large_sheet_is_streamed_with_bounded_memory():
    n_rows, cell_length = 4_000, 5_000
    payload = build_workbook_from_xml(
        f'<row><c t="str"><v>{"x" * cell_length}</v></c></row>' * n_rows
    )
    tracemalloc.start()
    try:
        n_characters = sum(
            len(cells[0]) for _, cells in read_first_sheet(payload, held_cells=10)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert n_characters == n_rows * cell_length > 10 * peak_bytes


def test_supports_1904_date_system():
    payload = build_workbook_from_xml(
        '<row><c s="1"><v>1</v></c></row>', settings='<workbookPr date1904="1"/>'
    )
    assert read_first_sheet(payload) == [(1, ["1904-01-02"])]


@settings(database=None, deadline=None)
@given(st.lists(text_strategy.filter(bool), min_size=1, max_size=26), st.booleans())
def test_text_round_trips_through_workbook(cells, inline):
    assert read_first_sheet(build_workbook({3: cells}, inline)) == [(3, cells)]


def test_scan_folder_reads_workbooks_and_reports_corrupt_files(spark, tmp_path, caplog):
    valid_workbook = build_workbook({1: ["x"], 4: [None, 2]})
    # The truncated and malformed workbooks are synthetic test cases.
    files = {
        "a.xlsx": valid_workbook,
        "b.XLSX": valid_workbook,
        "c.xlsx": valid_workbook[:300],
        "d.xlsx": build_workbook_from_xml("<row>"),
        "e.txt": valid_workbook,
    }
    (tmp_path / "in").mkdir()
    for name, payload in files.items():
        (tmp_path / "in" / name).write_bytes(payload)
    scan = scan_folder(
        spark, str(tmp_path / "in"), STOCK, "xlsx", str(tmp_path / "out")
    )
    assert collect_sorted(scan.rows) == [
        (file_id, "stock", row_no, cells)
        for file_id in (1, 2)
        for row_no, cells in [(1, ["x"]), (4, [None, "2"])]
    ]
    assert collect_sorted(scan.rejected, "file_id") == [(3,), (4,)]
    assert "c.xlsx: BadZipFile" in collect_sorted(scan.rejected)[0][1]
    assert "2 workbooks could not be read" in caplog.text


def test_unknown_file_format_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="Unknown file format 'ods'"):
        scan_files(table(spark, "uploads"), "ods", str(tmp_path))


def test_split_records_matches_stdlib_csv_reader(spark, folder):
    files = database(folder).sql(
        "SELECT file_id, payload FROM uploads WHERE lower(file_name) LIKE '%.csv'"
    )
    expected = [
        (file_id, record_no, fields)
        for file_id, payload in files.fetchall()
        for record_no, fields in enumerate(
            csv.reader(io.StringIO(payload.decode("utf-8-sig"), newline="")), 1
        )
        if record_no > 1 and fields
    ]
    records_df = csv_files.split_records(read_table(spark, folder, "uploads"), POSTINGS)
    assert_same_rows(
        records_df.select("file_id", "record_no", "fields").collect(), expected
    )


def test_postings_round_trip_through_csv(spark, awkward, awkward_as_filed, tmp_path):
    scanned_df = ingestion.csv_scan(spark, awkward, str(tmp_path)).drop("file_id")
    assert_same_rows(
        scanned_df.collect(),
        read_table(spark, awkward_as_filed, "postings").drop("src_row").collect(),
    )
    rejected_df = read_published(spark, tmp_path, "rejected")
    assert collect_sorted(rejected_df, "n_fields", "record") == [(2, "too,few")]


def test_csv_folder_scan_matches_uploads_table_scan(spark, folder, tmp_path):
    uploads_df = read_table(spark, folder, "uploads").filter("kind = 'postings'")
    (tmp_path / "in").mkdir()
    for file in uploads_df.collect():
        (tmp_path / "in" / f"{file.file_id} {file.file_name[-5:]}").write_bytes(
            file.payload
        )
    table_scan = scan_files(uploads_df, "csv", f"{tmp_path}/a")
    folder_scan = scan_folder(spark, f"{tmp_path}/in", POSTINGS, "csv", f"{tmp_path}/b")
    columns = POSTINGS.columns
    assert (
        collect_sorted(folder_scan.rows, *columns)
        == collect_sorted(table_scan.rows, *columns)
        != []
    )
    rejected_columns = "record", "n_fields"
    assert collect_sorted(folder_scan.rejected, *rejected_columns) == collect_sorted(
        table_scan.rejected, *rejected_columns
    )


def test_csv_folder_scan_handles_unescaped_quotes_and_long_fields(spark, tmp_path):
    long_text = 'x""' * 100_000
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "p.csv").write_bytes(
        f'header\r\n\r\n1.0,DISCO 7",x,,"{long_text}",2023-05-01,,,,,"",2.005, z'.encode()
        + b"\xff"
    )
    scan = scan_folder(
        spark, str(tmp_path / "in"), POSTINGS, "csv", str(tmp_path / "out")
    )
    (row,) = scan.rows.collect()
    assert (row.po_no, row.material, row.po_item) == (1, 'DISCO 7"', None)
    assert row.requester == 'x"' * 100_000
    assert (row.entered_at, row.req_net_value) == (
        datetime(2023, 5, 1),
        Decimal("2.01"),
    )
    assert (row.payment_terms, row.asset_no) == (None, " z\N{REPLACEMENT CHARACTER}")


@settings(max_examples=4, database=None, deadline=None)
@given(
    rows=st.lists(
        st.tuples(text_strategy, text_strategy | st.text(max_size=4)),
        min_size=100,
        max_size=100,
    )
)
def test_text_round_trips_through_csv(spark, tmp_path_factory, rows):
    path = str(tmp_path_factory.mktemp("csv") / "out")
    schema = "a string, b string"
    csv_files.write_csv(create_df(spark, schema, rows), path)
    assert_same_rows(
        csv_files.read_csv(spark, path, schema).collect(),
        [(a or None, b or None) for a, b in rows],
    )


def make_sheet_rows(file_id, kind, rows):
    return [
        {"file_id": file_id, "kind": kind, "sheet_row": n, "cells": cells}
        for n, cells in rows.items()
    ]


def test_sheet_layout_is_configurable(spark):
    custom_extract = replace(
        MOVEMENTS, layout=SheetLayout(header_row=2, first_data_row=9, ignored_columns=2)
    )
    rows = to_sheet_rows(
        custom_extract, [{"material": "007", "last_movement": "2023-05-01"}, {}]
    )
    typed_df = sheets.parse_typed_rows(
        table(spark, "sheet_rows", *make_sheet_rows(1, "movements", rows)),
        custom_extract,
    )
    assert collect_sorted(typed_df) == [(1, 9, "007", None, None, date(2023, 5, 1))]


def test_strict_validation_reports_missing_headers(spark):
    valid_rows = make_sheet_rows(1, "stock", to_sheet_rows(STOCK, []))
    validated_df = sheets.validate_sheets(
        table(spark, "sheet_rows", *valid_rows), strict=True
    )
    assert collect_sorted(validated_df, "accepted") == [(True,)]
    missing_header_df = table(
        spark,
        "sheet_rows",
        *valid_rows,
        *make_sheet_rows(2, "stock", {1: ["Material", "Libre utilización"]}),
    )
    with pytest.raises(
        MissingColumnsError, match=r"sheet 2 \(stock\).*Valor libre util\."
    ):
        sheets.validate_sheets(missing_header_df, strict=True)


def test_requisition_sheets_with_missing_columns_are_rejected(spark, awkward, tmp_path):
    ingestion.typed_requisition_sheets(spark, awkward, str(tmp_path))
    validation_rows = get_sql_rows(
        awkward, "required_columns", "kind", "file_id", "missing"
    )
    expected = [
        (file_id, missing)
        for kind, file_id, missing in validation_rows
        if kind == "requisitions" and missing
    ]
    assert expected
    assert_same_rows(
        collect_sorted(
            read_published(spark, tmp_path, "rejected_sheets"), "file_id", "missing"
        ),
        expected,
    )


def test_fill_and_cast_accepts_custom_types_and_logs_cast_failures(
    spark, awkward, caplog
):
    filled_df = ingestion.fill_and_cast(
        spark, awkward, {"po_item": "double", "asset_no": "string"}
    )
    assert filled_df.dtypes[2:] == [("po_item", "double"), ("asset_no", "string")]
    assert (
        "postings.po_item are no double" in caplog.text
        and "asset_no" not in caplog.text
    )


def test_standardize_columns_maps_erp_headers_and_inferred_types_to_extract_schema(
    spark,
):
    column_exprs = dict.fromkeys(POSTINGS.headers, "NULL") | {
        "Nro Pedido": "4500012345D",
        "Material": "10000031D",
        "Pos. Pedido": "double('NaN')",
        "Fecha contable": "TIMESTAMP_NTZ '2023-05-01 10:00:00'",
        "Fecha de registro.1": "'Unknown'",
        "Valor net. Solped": "12.345D",
        "Numero de orden": "41",
        "Centro": "1",
    }
    del column_exprs["Orden de mantenimiento"]
    raw_df = spark.range(1).selectExpr(
        *(f"{expr} AS `{name}`" for name, expr in column_exprs.items())
    )
    row = standardize_columns(raw_df, POSTINGS).first().asDict()
    assert list(row) == POSTINGS.columns
    assert {column: value for column, value in row.items() if value is not None} == {
        "po_no": 4500012345,
        "material": "10000031",
        "work_order": "41",
        "posting_date": date(2023, 5, 1),
        "req_net_value": Decimal("12.35"),
    }
    with pytest.raises(MissingColumnsError, match="Material"):
        standardize_columns(raw_df.drop("Material"), POSTINGS)


def test_read_table_raises_on_missing_column(spark, tmp_path):
    table(spark, "stock").drop("free_qty").write.parquet(f"{tmp_path}/stock.parquet")
    with pytest.raises(MissingColumnsError, match="stock lacks the columns free_qty"):
        read_table(spark, str(tmp_path), "stock")
