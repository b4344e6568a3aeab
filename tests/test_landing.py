"""Tests for landing source files and upserting follow-up sheets into stored order lines."""

import pytest

from abasto.extracts import EXTRACTS, STOCK
from abasto.plans import landing
from abasto.plans.csv_landing import land_csv_folders
from abasto.plans.landing import LandingArea
from abasto.plans.order_changes import OrderBook
from abasto.queries import ingestion
from abasto.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    create_df,
    get_physical_plan,
    collect_sorted,
    settings,
    get_sql_rows,
    stopped_at,
    table,
)
from tests.workbook import to_sheet_rows, make_upload_row, build_workbook


def make_stock_workbook(*materials):
    return build_workbook(
        to_sheet_rows(STOCK, [{"material": material} for material in materials])
    )


def test_landed_workbooks_match_source_rows(spark, awkward, awkward_as_filed, tmp_path):
    manifest_df = ingestion.land_workbooks(spark, awkward, str(tmp_path))
    area = LandingArea(spark, tmp_path)
    row_counts = dict(manifest_df.groupBy("kind").sum("n_rows").collect())
    for extract in EXTRACTS:
        source_df = read_table(spark, awkward_as_filed, extract.name).select(
            extract.columns
        )
        expected = [tuple(row) for row in source_df.dropna(how="all").collect()]
        assert [
            row[1:] for row in collect_sorted(area.extracts()[extract.name])
        ] == expected
        assert row_counts[extract.name] == len(expected)

    quarantined = {row.file_name: row for row in area.quarantine().collect()}
    assert {name: row.status for name, row in quarantined.items()} == {
        "postings.CSV": "not_workbook",
        "stock.xlsx.txt": "not_workbook",
        "cut off.xlsx": "unreadable",
        "wrong kind.xlsx": "bad_header",
        "blank.xlsx": "bad_header",
        "unknown kind.xlsx": "bad_header",
    }
    assert all(
        row.reason and row.payload and row.n_rows == 0 for row in quarantined.values()
    )
    assert "Libre utilización" in quarantined["wrong kind.xlsx"].reason
    assert manifest_df.count() == read_table(spark, awkward, "uploads").count()


def test_files_land_exactly_once_across_interrupted_and_repeated_loads(spark, tmp_path):
    files = [make_upload_row(n, "stock", make_stock_workbook("7")) for n in (1, 2)]
    area = LandingArea(spark, tmp_path)
    area.land(table(spark, "uploads", files[0]))
    with stopped_at("v0000000001"):
        area.land(table(spark, "uploads", *files))
    assert collect_sorted(area.table(STOCK), "file_id") == [(1,)]
    for _ in range(2):
        area.land(table(spark, "uploads", *files))
    assert collect_sorted(area.table(STOCK), "file_id") == [(1,), (2,)]
    assert collect_sorted(area.manifest(), "file_id") == [(1,), (2,)]


@pytest.mark.parametrize("max_broadcast", [2, 1])
def test_failed_uploads_use_broadcast_semi_join_only_within_limit(
    spark, monkeypatch, max_broadcast
):
    monkeypatch.setattr(landing, "MAX_BROADCAST_FILES", max_broadcast)
    uploads_df = table(
        spark, "uploads", *(make_upload_row(n, "stock", bytes([n])) for n in range(4))
    )
    statuses = enumerate(["landed", "unreadable", "landed", "bad_header"])
    manifest_df = create_df(spark, "file_id bigint, status string", statuses)
    no_auto_broadcast_conf = {
        f"spark.sql.{prefix}autoBroadcastJoinThreshold": "-1"
        for prefix in ("", "adaptive.")
    }
    with settings(spark, no_auto_broadcast_conf):
        failed_df = landing.get_failed_uploads(uploads_df, manifest_df)
        assert collect_sorted(failed_df) == [
            (1, "unreadable", b"\1"),
            (3, "bad_header", b"\3"),
        ]
    assert ("LeftSemi, BuildRight" in get_physical_plan(failed_df)) == (
        max_broadcast == 2
    )


def test_land_folders_loads_only_new_files(spark, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    area = LandingArea(spark, tmp_path / "landed")
    for name in ("z", "a"):
        (inbox / f"{name}.xlsx").write_bytes(make_stock_workbook(name))
        area.land_folders({"stock": inbox})
    assert collect_sorted(area.table(STOCK), "file_id", "material") == [
        (1, "z"),
        (2, "a"),
    ]
    assert collect_sorted(area.manifest(), "batch_id") == [(1,), (2,)]


def test_land_folders_reloads_modified_files_and_skips_unchanged_files(spark, tmp_path):
    (tmp_path / "other.xlsx").write_bytes(make_stock_workbook("same"))
    area = LandingArea(spark, tmp_path / "landed")
    for time_zone, materials in {
        "Asia/Tokyo": ["old"],
        "UTC": ["new", "newer"],
    }.items():
        (tmp_path / "stock.xlsx").write_bytes(make_stock_workbook(*materials))
        with settings(spark, {"spark.sql.session.timeZone": time_zone}):
            area.land_folders({"stock": f"{tmp_path}/*.xlsx"})
    landed_rows = collect_sorted(area.table(STOCK), "file_id", "material")
    assert landed_rows == [(1, "same"), (2, "old"), (3, "new"), (3, "newer")]
    assert collect_sorted(area.manifest(), "file_id", "n_rows") == [
        (1, 1),
        (2, 1),
        (3, 2),
    ]


def test_csv_landing_maps_columns_by_per_file_header(spark, tmp_path):
    files = {
        "stock/a.csv": 'Valor libre util.,x,Material,Libre utilización\n1.5,," 7,\n8",2\nfew\n,,9,',
        "stock/b.csv": "Material,Libre utilización\n1,2\n",
        "stock/c.csv": "",
        "stock/_unfinished.csv": "Material,Libre utilización,Valor libre util.\n1,2,3\n",
        "critical_parts/d e.csv": '\N{BYTE ORDER MARK}"Código SAP."\r\n007\r\n\r\n"a""b"\r\n \r\n',
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    paths = {kind: tmp_path / kind for kind in ("stock", "critical_parts")}
    landed = land_csv_folders(spark, paths, f"{tmp_path}/out")
    assert landed["files"].count() == len(files) - 1
    assert collect_sorted(landed["stock"]) == [
        (1, 1, " 7,\n8", 2, 1.5),
        (1, 3, "9", None, None),
    ]
    assert collect_sorted(landed["critical_parts"]) == [
        (4, 1, "007"),
        (4, 2, 'a"b'),
        (4, 3, " "),
    ]
    missing_headers = collect_sorted(landed["rejected_files"], "file_id", "missing")
    assert missing_headers == [(2, ["Valor libre util."]), (3, sorted(STOCK.headers))]
    assert collect_sorted(
        landed["rejected_records"], "file_id", "record_no", "n_fields"
    ) == [(1, 2, 1)]
    assert landed["postings"].isEmpty()


def test_order_upsert_handles_late_sheets_replays_and_interruptions(
    spark, awkward, tmp_path
):
    po_lines_df, sheet_rows_df = (
        read_table(spark, awkward, name) for name in ("po_lines", "sheet_rows")
    )
    order_book = OrderBook(spark, str(tmp_path))
    order_book.start(po_lines_df)
    order_book.merge(sheet_rows_df.filter("file_id >= 40"))
    with stopped_at("changes"):
        order_book.merge(sheet_rows_df)
    order_book.start(po_lines_df)
    order_book.merge(sheet_rows_df.filter("file_id < 50"))
    assert_matches_sql(order_book.read(), awkward, "order_lines_upsert")

    records = get_sql_rows(
        awkward, "sheet_records", "kind", "v['po_no']", "file_id", "sheet_row"
    )
    null_po_no_rows = [row[2:] for row in records if row[:2] == ("po_lines", None)]
    assert (
        collect_sorted(order_book.rejected_rows(), "file_id", "sheet_row")
        == sorted(null_po_no_rows)
        != []
    )
    sheets = get_sql_rows(awkward, "required_columns", "kind", "accepted", "file_id")
    incomplete_sheets = [row[2:] for row in sheets if row[:2] == ("po_lines", False)]
    assert (
        collect_sorted(order_book.rejected_sheets(), "file_id")
        == sorted(incomplete_sheets)
        != []
    )
