"""End-to-end tests for the CLI, from argument parsing to written output."""

import json
import re
from pathlib import Path

import pytest

from abasto.cli import main
from abasto.extracts import REQUISITIONS, STOCK
from abasto.plans.landing import LandingArea
from abasto.queries.catalog import get_all_queries
from abasto.sources.store import read_published
from tests.support import collect_sorted
from tests.workbook import to_sheet_rows, build_workbook

pytestmark = pytest.mark.usefixtures("spark")


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, summary in entries if summary.endswith(".")] == list(
        get_all_queries()
    )


def test_every_query_is_documented():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"^\| `(\w+)`", docs, re.MULTILINE) == list(get_all_queries())


@pytest.mark.parametrize(
    ("query", "message"),
    [
        ("lookup_guards", "po_lines has"),
        ("stock_by_material", "does not take --strict"),
    ],
)
def test_errors_print_message_and_exit_nonzero(awkward, capsys, query, message):
    assert main(["run", query, "--tables", awkward, "--strict"]) == 1
    assert message in capsys.readouterr().err


def test_error_message_names_missing_table(tmp_path, capsys):
    assert main(["run", "stock_by_material", "--tables", str(tmp_path)]) == 1
    assert "stock.parquet" in capsys.readouterr().err


def test_builds_report_from_workbook_folders(spark, tmp_path, caplog, capsys):
    request = {"req_no": 1, "material": "007", "requester": "aloepzr"}
    (tmp_path / "r.xlsx").write_bytes(
        build_workbook(to_sheet_rows(REQUISITIONS, [request]))
    )
    for name in ("s1.xlsx", "s2.xlsx"):
        (tmp_path / name).write_bytes(
            build_workbook(to_sheet_rows(STOCK, [{"material": 7, "free_qty": 2}]))
        )
    (tmp_path / "known.csv").write_text("user_id,list_pos\nALOPEZR,1\n")
    options = {
        "requisitions": "r.xlsx",
        "stock": "s*.xlsx",
        "requesters": "known.csv",
        "output": "out",
        "csv": "csv",
        "side-csv": "sides",
    }
    args = [f"--{option}={tmp_path / path}" for option, path in options.items()]
    assert main(["report", "--as-of=2024-01-01", *args]) == 0

    report_df = read_published(spark, tmp_path / "out", "Result")
    assert collect_sorted(report_df, "material", "requester_corrected", "free_qty") == [
        ("7", "ALOPEZR", 4)
    ]
    assert "ALOPEZR" in "".join(
        file.read_text() for file in tmp_path.glob("csv/*/*.csv")
    )
    (landing_json,) = tmp_path.glob("out/*/landing.json")
    assert len(json.loads(landing_json.read_text())["extracts_without_file"]) == 7
    assert "No workbook landed for critical_parts" in caplog.text
    (write_down_csv,) = tmp_path.glob("sides/*/inmovilizados/*.csv")
    assert "Deducción,SALDO" in write_down_csv.read_text(encoding="utf-8")

    assert main(["report", "--as-of=2024-01-01", "--strict", *args]) == 1
    assert "no workbook landed for critical_parts" in capsys.readouterr().err
    assert len(list(tmp_path.glob("out/*/_COMPLETE"))) == 1


def test_land_csv_ingests_csv_files(spark, tmp_path):
    (tmp_path / "c.csv").write_text("x,Código SAP.\n1,007\n", encoding="utf-8")
    assert (
        main(
            [
                "land-csv",
                f"--critical-parts={tmp_path}/c.csv",
                f"--output={tmp_path}/out",
            ]
        )
        == 0
    )
    assert collect_sorted(
        read_published(spark, tmp_path / "out", "critical_parts")
    ) == [(1, 1, "007")]


def test_land_is_idempotent(spark, tmp_path):
    (tmp_path / "s.xlsx").write_bytes(
        build_workbook(to_sheet_rows(STOCK, [{"material": 7}]))
    )
    for _ in range(2):
        assert (
            main(["land", f"--stock={tmp_path}/*.xlsx", f"--output={tmp_path}/out"])
            == 0
        )
    assert collect_sorted(
        LandingArea(spark, f"{tmp_path}/out").table(STOCK), "material"
    ) == [("7",)]
