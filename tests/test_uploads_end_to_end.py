"""End-to-end tests on the sample uploads, checked against a reference XLSX parser and SQL."""

from collections import Counter

import pytest

from abasto.queries import backfills, ingestion
from tests import brute_force
from tests.support import assert_same_rows, database, get_sql_rows, write_folder


def records(folder, table_name):
    relation = database(folder).sql(f"FROM {table_name}")
    return [dict(zip(relation.columns, row)) for row in relation.fetchall()]


@pytest.fixture(scope="module")
def tabs(sample):
    """Map (file_id, kind) to the workbook's first sheet, or None if it is unreadable."""
    return {
        (upload["file_id"], upload["kind"]): brute_force.parse_first_sheet(
            upload["payload"]
        )
        for upload in records(sample, "uploads")
        if upload["file_name"].lower().endswith(".xlsx")
    }


@pytest.fixture(scope="module")
def decoded(spark, tabs, tmp_path_factory):
    """Write the parsed workbook rows to a ``sheet_rows`` table and return its parent directory."""
    rows = [
        {"file_id": file_id, "kind": kind, "sheet_row": row_number, "cells": cells}
        for (file_id, kind), sheet in tabs.items()
        for row_number, cells in (sheet or {}).items()
    ]
    return write_folder(tmp_path_factory.mktemp("decoded"), {"sheet_rows": rows})


@pytest.fixture(scope="module")
def manifest(sample, tabs, decoded):
    accepted = dict(get_sql_rows(decoded, "required_columns", "file_id", "accepted"))
    n_rows = Counter(
        file_id for (file_id,) in get_sql_rows(decoded, "sheet_records", "file_id")
    )

    def get_status(file_id, kind):
        if (file_id, kind) not in tabs:
            return "not_workbook"
        if tabs[file_id, kind] is None:
            return "unreadable"
        return "landed" if accepted.get(file_id) else "bad_header"

    return [
        {
            **file,
            "status": get_status(file["file_id"], file["kind"]),
            "n_rows": n_rows[file["file_id"]],
        }
        for file in records(sample, "uploads")
    ]


def test_every_readable_upload_is_scanned(spark, sample, decoded):
    expected = [row.values() for row in records(decoded, "sheet_rows")]
    assert_same_rows(ingestion.xlsx_scan(spark, sample).collect(), expected)


def test_manifest_includes_every_upload(spark, sample, manifest):
    result = ingestion.land_workbooks(spark, sample)
    assert_same_rows(
        result.collect(), [[file[c] for c in result.columns] for file in manifest]
    )


def test_streaming_ingestion_summarizes_each_upload_batch(spark, sample, manifest):
    expected = []
    for batch_id in {file["batch_id"] for file in manifest}:
        files = [file for file in manifest if file["batch_id"] == batch_id]
        kinds = Counter(file["kind"] for file in files if file["status"] == "landed")
        n_rows = sum(file["n_rows"] for file in files)
        last_upload = max(file["uploaded_at"] for file in files)
        expected.append(
            (
                batch_id,
                len(files),
                kinds.total(),
                n_rows,
                len(kinds),
                len(kinds) == 9,
                last_upload,
            )
        )
    assert_same_rows(backfills.stream_land_workbooks(spark, sample).collect(), expected)
