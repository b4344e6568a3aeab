"""Streaming jobs match the batch result regardless of arrival order, failures and restarts."""

import random
import re
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from abasto.extracts import POSTINGS
from abasto.operators.checks import InputError
from abasto.plans.report import ReportSettings
from abasto.queries import backfills
from abasto.sources.tables import read_table
from abasto.streaming.approvals import OverdueApprovals
from abasto.streaming.landing import WorkbookIngestion
from abasto.streaming.postings import DailyPostings, PostingStatus
from abasto.streaming.receipts import OrderReceipts
from abasto.streaming.report import IncrementalReport
from abasto.streaming.runner import read_stream
from tests.awkward import awkward_tables
from tests.support import (
    AS_OF,
    assert_matches_sql,
    extracts,
    make_requester_master,
    collect_sorted,
    stopped_at,
    write_folder,
    write_table,
)


@pytest.fixture
def rough_run(spark, tmp_path):
    """Stream the edge-case tables in three shuffled batches, restarting the job after each.

    The second batch is interrupted while the job writes ``stop_at``. The third is processed, but
    its checkpoint commit file is deleted, so Spark replays it.
    """

    def run(job_factory, *table_names, stop_at=None, tables=None):
        output = tmp_path / "output"

        def process_available():
            job = job_factory(str(output))
            streams = (
                read_stream(spark, tmp_path / name, name) for name in table_names
            )
            job.start(*streams).awaitTermination()
            return job

        for batch in range(3):
            for name in table_names:
                rows = (tables or awkward_tables())[name]
                if name != "uploads":
                    rows = [{"src_row": n, **row} for n, row in enumerate(rows, 1)]
                shuffled = random.Random(name).sample(rows, len(rows))
                write_table(
                    tmp_path / name / f"{batch}.parquet", name, shuffled[batch::3]
                )
            if batch == 1 and stop_at:
                with stopped_at(stop_at):
                    process_available()
            process_available()
        for commit_file in (output / "progress" / "commits").glob("*2*"):
            commit_file.unlink()
        return process_available()

    return run


def test_posting_status(spark, awkward, rough_run):
    job = rough_run(
        lambda output: PostingStatus(spark, output), "postings", stop_at="status"
    )
    assert_matches_sql(job.read(), awkward, "stream_latest_posting")


def test_daily_postings(spark, awkward, rough_run):
    job = rough_run(
        lambda output: DailyPostings(spark, output), "postings", stop_at="batches"
    )
    assert_matches_sql(job.read(), awkward, "stream_daily_postings")
    undated_df = read_table(spark, awkward, "postings").filter("entered_at IS NULL")
    assert collect_sorted(job.quarantine()) == collect_sorted(undated_df)


def test_overdue_approvals(spark, tmp_path, rough_run):
    choice = random.Random(1).choice
    dates = [None, *(AS_OF + timedelta(days) for days in range(-50, 10))]
    value_pools = {
        "po_lines": {
            "po_no": [None, *range(0, 90_000, 600)],
            "material": ["7", "007", None],
            "po_date": dates,
            "release_strategy": [0, 1, 2, 3, None],
            "po_deletion_flag": ["L", "S", None, None],
        },
        "postings": {"po_no": [None, *range(0, 180_000, 600)], "approval_date": dates},
    }
    tables = {
        name: [
            {column: choice(values) for column, values in pools.items()}
            for _ in range(500)
        ]
        for name, pools in value_pools.items()
    }
    as_of_dates = (AS_OF - timedelta(days) for days in (30, 12, 12))

    def create_job(output):
        return OverdueApprovals(spark, output, next(as_of_dates, AS_OF))

    job = rough_run(create_job, *tables, stop_at="alerts", tables=tables)
    batch_dir = write_folder(tmp_path / "all", tables)
    assert_matches_sql(job.read(), batch_dir, "stream_overdue_approvals")
    assert job.alerts().select("status").distinct().count() == 3


def test_alerts_fire_without_new_data_then_close_or_are_withdrawn(spark, tmp_path):
    names = ("po_lines", "postings")
    base_line = {"po_date": "2023-05-01", "release_strategy": 1}
    orders = [{**base_line, "src_row": 10 + n, "po_no": n} for n in range(1, 6)]
    write_table(tmp_path / "po_lines/0.parquet", "po_lines", orders)
    future_approval = {"po_no": 5, "approval_date": "2023-06-01"}
    write_table(tmp_path / "postings/0.parquet", "postings", [future_approval])
    job = OverdueApprovals(
        spark, str(tmp_path / "output"), date(2023, 5, 11), days_allowed=10
    )
    query = job.start(
        *(read_stream(spark, tmp_path / n, n) for n in names), every="1 second"
    )

    def advance_and_collect(as_of):
        job.advance_to(as_of)
        query.processAllAvailable()
        return collect_sorted(job.read(), "po_no", "status", "days_overdue")

    def write_batch(name, *rows):
        write_table(tmp_path / f"{name}.parquet", name, rows)
        (tmp_path / f"{name}.parquet").rename(tmp_path / name / "1.parquet")

    try:
        assert advance_and_collect(date(2023, 5, 11)) == []
        assert advance_and_collect(date(2023, 5, 12)) == [
            (n, "waiting", 1) for n in range(1, 6)
        ]
        write_batch(
            "postings",
            *({"po_no": n, "approval_date": f"2023-05-1{n}"} for n in (1, 2)),
        )
        write_batch("po_lines", {**base_line, "po_no": 3, "po_deletion_flag": "L"})
        overdue = [
            (2, "approved_late", 1),
            (4, "waiting", 22),
            (5, "approved_late", 21),
        ]
        assert advance_and_collect(date(2023, 6, 2)) == overdue
    finally:
        query.stop()
    assert collect_sorted(job.alerts().filter("status = 'withdrawn'"), "po_no") == [
        (1,),
        (3,),
    ]
    with pytest.raises(InputError, match="already past"):
        job.advance_to(date(2023, 6, 1))


@pytest.mark.parametrize(
    ("next_order", "expected"), [(2, [None, "41", None]), (None, [None] * 3)]
)
def test_later_posting_reassigns_work_order(spark, tmp_path, next_order, expected):
    tables = extracts(
        spark, requisitions=[{"req_no": n, "po_no": n} for n in (1, 2, 3)]
    )
    job = IncrementalReport(
        tables,
        make_requester_master(spark),
        ReportSettings(AS_OF),
        str(tmp_path / "output"),
    )
    for n, po_no in enumerate([1, next_order], 1):
        posting = {
            "src_row": n,
            "po_no": po_no,
            "work_order": "41",
            "posting_date": f"2023-01-0{n}",
        }
        write_table(tmp_path / "postings" / f"{n}.parquet", "postings", [posting])
        job.start(
            read_stream(spark, tmp_path / "postings", "postings")
        ).awaitTermination()
    assert [
        row[1] for row in collect_sorted(job.read(), "req_no", "work_order")
    ] == expected
    changes_df = spark.read.parquet(
        f"{job.output}/report/changes", recursiveFileLookup=True
    )
    assert (3,) not in collect_sorted(changes_df, "req_no")


def test_workbook_ingestion(spark, rough_run):
    job = rough_run(
        lambda output: WorkbookIngestion(spark, output), "uploads", stop_at="accounts"
    )
    summaries = collect_sorted(
        job.read(), "batch_id", "n_files", "n_landed", "n_kinds", "ready"
    )
    assert summaries == [
        (1, 9, 9, 9, True),
        (2, 10, 9, 9, True),
        (3, 4, 0, 0, False),
        (4, 1, 0, 0, False),
    ]
    uploads = awkward_tables()["uploads"]
    for batch_id, last_upload in collect_sorted(job.read(), "batch_id", "last_upload"):
        assert last_upload == max(
            u["uploaded_at"] for u in uploads if u["batch_id"] == batch_id
        )
    assert job.area.table(POSTINGS).count() == len(awkward_tables()["postings"])
    assert job.area.quarantine().count() == 6


def test_order_receipts(spark, awkward, rough_run):
    job = rough_run(
        lambda output: OrderReceipts(spark, output),
        "po_lines",
        "postings",
        stop_at="batches",
    )
    assert_matches_sql(job.read(), awkward, "stream_order_receipts")


def test_running_job_picks_up_new_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = PostingStatus(spark, str(tmp_path / "output"))
    query = job.start(
        read_stream(spark, input_dir, "postings"), every="100 milliseconds"
    )
    try:
        for n, status in enumerate(["SIN FACTURA", "FACTURADO"], 1):
            day = f"2023-01-0{n}"
            posting = {
                "po_no": 1,
                "posting_date": day,
                "invoice_date": day if n > 1 else None,
            }
            write_table(
                tmp_path / f"{n}.parquet", "postings", [{"src_row": n, **posting}]
            )
            (input_dir / f"{n}.parquet").hardlink_to(tmp_path / f"{n}.parquet")
            query.processAllAvailable()
            assert collect_sorted(job.read(), "invoice_status", "n_postings") == [
                (status, n)
            ]
    finally:
        query.stop()


def test_backfill_runs_in_micro_batches_and_resumes_after_failure(
    spark, awkward, tmp_path
):
    with stopped_at("changes"):
        backfills.stream_latest_posting(spark, awkward, str(tmp_path))
    result = backfills.stream_latest_posting(spark, awkward, str(tmp_path))
    assert_matches_sql(result, awkward, "stream_latest_posting")
    assert len(list((tmp_path / "progress" / "commits").glob("[0-9]"))) == 3


def test_multi_file_table_is_streamed_without_staging(spark, awkward, tmp_path):
    postings = read_table(spark, awkward, "postings")
    postings.repartition(5).write.parquet(f"{tmp_path}/postings.parquet")
    result = backfills.stream_daily_postings(spark, str(tmp_path), f"{tmp_path}/output")
    assert_matches_sql(result, awkward, "stream_daily_postings")
    assert not (tmp_path / "output" / "staged").exists()


def test_backfill_rejects_overwritten_source_table(spark, tmp_path):
    write_table(tmp_path / "postings.parquet", "postings", [{"po_no": 1}])
    backfills.stream_latest_posting(spark, str(tmp_path), f"{tmp_path}/output")
    write_table(tmp_path / "postings.parquet", "postings", [{"po_no": 1}, {"po_no": 2}])
    with pytest.raises(InputError, match="changed after they were read"):
        backfills.stream_latest_posting(spark, str(tmp_path), f"{tmp_path}/output")


@pytest.mark.parametrize("kind", ["daily", "receipts", "report"])
def test_small_batch_with_late_data_reads_only_affected_partitions(
    spark, tmp_path, kind
):
    years = range(2010, 2022)
    orders = [{"po_no": year * 10**4, "po_date": f"{year}-06-01"} for year in years]
    tables = extracts(
        spark, requisitions=[{"req_no": y, "po_no": y * 10**4} for y in years]
    )
    output = tmp_path / "output"
    job = {
        "daily": DailyPostings(spark, str(output)),
        "receipts": OrderReceipts(spark, str(output)),
        "report": IncrementalReport(
            tables, make_requester_master(spark), ReportSettings(AS_OF), str(output)
        ),
    }[kind]

    def process_batch(day, batch_years):
        rows = [
            {
                "src_row": 100 * year + day,
                "po_no": year * 10**4,
                "work_order": f"{year}0000",
            }
            | dict.fromkeys(
                ["entered_at", "receipt_date", "posting_date"], f"{year}-06-{day}"
            )
            for year in batch_years
        ]
        write_table(tmp_path / "postings" / f"{day}.parquet", "postings", rows)
        names = ["po_lines", "postings"] if kind == "receipts" else ["postings"]
        job.start(
            *(read_stream(spark, tmp_path / name, name) for name in names)
        ).awaitTermination()

    write_table(tmp_path / "po_lines" / "all.parquet", "po_lines", orders)
    process_batch(10, years)
    # Corrupt the files for 2011-2020 so that reading them fails, then restore them afterwards.
    stored = {
        file: pq.read_table(file).to_pylist()
        for file in output.rglob("part=*/*.parquet")
    }
    unaffected_files = {
        file: file.read_bytes()
        for file, rows in stored.items()
        if not re.search(r"['(](2010|2021)", str(rows))
    }
    assert len(unaffected_files) >= 10
    for file in unaffected_files:
        file.write_bytes(b"not Parquet")
    process_batch(11, [2010, 2021])
    for file, content in unaffected_files.items():
        file.write_bytes(content)

    day_exprs = {
        "daily": "day(entry_date)",
        "receipts": "lead_days + 1",
        "report": "day(posting_date)",
    }
    assert job.read().filter(f"{day_exprs[kind]} = 11").count() == 2
    assert job.read().count() == len(years) + (0 if kind == "report" else 2)
