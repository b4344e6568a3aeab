"""Edge-case tests for the analyses, using small inputs and hand-computed expected results."""

from datetime import date

import pytest

from abasto.plans import (
    audit,
    closing,
    inventory,
    landing,
    requesters,
    spares,
    spend,
    stock,
    workflow,
)
from abasto.plans.report import ReportSettings
from tests.support import AS_OF, extracts, make_requester_master, collect_sorted, table
from tests.workbook import make_upload_row


@pytest.fixture
def tables(spark):
    """Return a factory that builds DataFrames by table name, for use as keyword arguments."""
    return lambda **data: {
        name: table(spark, name, *rows) for name, rows in data.items()
    }


def records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


def test_abc_thresholds_are_inclusive_at_80_and_95_percent(tables):
    orders = records(
        "po_no material net_price", *zip(range(4), "abcd", (50, 30, 15, 5))
    )
    inputs = tables(po_lines=orders, fx_rates=[], critical_parts=[{"material": "d"}])
    ranked_df = spend.classify_materials_abc(**inputs)
    classes = collect_sorted(ranked_df, "running_usd", "abc_class", "is_critical")
    assert classes == [
        (50, "A", False),
        (80, "A", False),
        (95, "B", False),
        (100, "C", True),
    ]


def test_spend_by_month_supplier_and_equipment(tables):
    orders = records(
        "po_no material supplier po_date net_price currency open_qty po_deletion_flag",
        (1, "a", "S", "2023-01-01", 40, "PEN", 0),
        (1, None, "S", "2023-01-01", 5, "USD", 1),
        (2, "a", "S", "2023-02-01", 8, "PEN", 0),
        (3, "a", "S", "2023-01-01", 99, "USD", 0, "L"),
    )
    postings = records(
        "po_no material receipt_date invoice_date work_order",
        (1, "a", "2023-01-09", None, "41"),
        (1, "a", "2023-01-04", None, "041"),
        (1, None, "2023-01-07", "2023-01-08", "41"),
    )
    rates = records("rate_year rate_month pen_per_usd", (2023, 1, 4))
    inputs = tables(po_lines=orders, postings=postings, fx_rates=rates)

    monthly_df = spend.aggregate_monthly_spend(
        inputs["po_lines"], inputs["fx_rates"]
    ).filter("depth IN (0, 2)")
    months = collect_sorted(
        monthly_df, "po_month", "n_orders", "n_unvalued", "spend_usd"
    )
    assert months == [(None, 2, 1, 15), (1, 1, 0, 15), (2, 1, 1, 0)]
    assert collect_sorted(spend.build_supplier_scorecard(**inputs)) == [
        ("S", 3, 2, 1, 15, 2, 4.5, 6)
    ]
    uninvoiced_df = spend.find_received_not_invoiced(**inputs, as_of=date(2023, 1, 14))
    assert collect_sorted(uninvoiced_df, "material", "spend_usd", "waiting_days") == [
        ("a", 10, 10)
    ]
    equipment_inputs = tables(work_orders=[{"work_order": "41", "equipment": "PUMP"}])
    costs_df = spend.aggregate_work_order_costs(**inputs, **equipment_inputs)
    assert collect_sorted(costs_df, "work_order", "goods_usd", "services_usd") == [
        ("41", 10, 5)
    ]
    assert collect_sorted(spend.rank_equipment_by_spend(costs_df)) == [
        (None, "PUMP", 1, 1, 15, 15)
    ]


def test_repeated_request_window_includes_day_7_and_excludes_day_8(tables):
    days = enumerate(["2023-01-01", "2023-01-08", "2023-01-16"], 1)
    requests = records(
        "req_no req_date material requester", *((*day, "7", "ann") for day in days)
    )
    inputs = tables(requisitions=requests, requester_master=[])
    repeats_df = workflow.find_repeated_requests(**inputs)
    assert collect_sorted(repeats_df, "req_no", "previous_req_no", "gap_days") == [
        (2, 1, 7)
    ]


def test_backlog_includes_request_date_and_excludes_order_date(tables):
    requests = records("req_no req_date po_no", (1, "2022-12-30", 1), (2, "2023-01-02"))
    inputs = tables(
        requisitions=requests, po_lines=[{"po_no": 1, "po_date": "2023-01-03"}]
    )
    backlog_df = workflow.compute_daily_request_backlog(
        *inputs.values(), date(2023, 1, 1), date(2023, 1, 3)
    )
    services = collect_sorted(backlog_df.filter("line_type = 'SERVICIO'"))
    assert [row[2:] for row in services] == [(1, 2), (2, 1.5), (1, 1)]


def test_sequence_exceptions_flag_only_strictly_earlier_steps(tables):
    posting = (1, "2023-01-15", "2023-01-12", "2023-01-11")
    inputs = tables(
        requisitions=[{"po_no": 1, "req_date": "2023-01-10"}],
        po_lines=[{"po_no": 1, "po_date": "2023-01-10"}],
        postings=records("po_no approval_date receipt_date invoice_date", posting),
    )
    actual = collect_sorted(
        workflow.find_sequence_exceptions(**inputs), "finding", "days_early"
    )
    assert actual == [("invoiced_before_receipt", 1), ("received_before_approval", 3)]


def test_stock_coverage_allows_partially_covered_lines(tables):
    rows = (1, "7", None, 1), (2, "7", "2023-01-02", 4), (3, "07", "2023-01-01", 3)
    requests = records("req_no material req_date requested_qty", *rows)
    inputs = tables(requisitions=requests, stock=[{"material": "7.0", "free_qty": 5}])
    coverage = collect_sorted(
        inventory.compute_stock_coverage(**inputs),
        "src_row",
        "covered_qty",
        "to_buy_qty",
    )
    assert coverage == [(1, 0, 1), (2, 2, 2), (3, 3, 0)]


def test_finds_single_source_and_out_of_stock_critical_spares(tables):
    orders = (
        (1, "a", "S", 2),
        (2, "a", "S", 0),
        (3, "b", "S"),
        (4, "b", "T"),
        (5, "c", "S"),
    )
    inputs = tables(
        critical_parts=records("material", *"abcd"),
        po_lines=records("po_no material supplier open_qty", *orders),
        stock=records("material free_qty", ("a", 0), ("d", 1)),
    )
    single_source_df = inventory.find_single_source_spares(
        **inputs, **tables(fx_rates=[])
    )
    assert collect_sorted(single_source_df, "material", "supplier", "n_orders") == [
        ("a", "S", 2)
    ]
    stockouts_df = inventory.find_critical_stockouts(
        **inputs, **tables(requisitions=[{"material": "b"}])
    )
    supply = collect_sorted(stockouts_df, "material", "supply")
    assert supply == [("a", "ordered"), ("b", "requested"), ("c", "none")]


def test_write_down_increases_with_stock_age(tables):
    idle_rows = records(
        "stock_value last_movement declared_type", (100, "2023-07-06", "NO CRITICO")
    )
    report_df = stock.build_idle_stock_report(
        **tables(idle_stock=idle_rows, critical_parts=[]), as_of=AS_OF
    )
    projection = collect_sorted(
        inventory.project_write_downs(report_df, AS_OF, 6), "as_of", "deduction"
    )
    assert [deduction for _, deduction in projection] == [0, 50, 50, 50, 50, 50, 60]


def test_duplicate_uploads_are_classified_by_content(spark):
    files = [(b"one", "a.xlsx"), (b"", "b.xlsx"), (b"two", "c.txt")] * 2
    uploads = [
        make_upload_row(n, "stock", payload, file_name=name)
        for n, (payload, name) in enumerate(files)
    ]
    duplicates_df = landing.find_duplicate_uploads(
        table(spark, "uploads", *uploads, make_upload_row(9, "postings", b"one"))
    )
    actual = collect_sorted(duplicates_df, "file_id", "first_file_id", "content")
    assert actual == [(3, 0, "workbook"), (4, 1, "empty"), (5, 2, "not_workbook")]


def test_requester_matching_two_master_ids_equally_is_ambiguous(spark):
    requisitions_df = table(
        spark, "requisitions", {"requester": "alopezx"}, {"requester": "jgarcix"}
    )
    master_df = make_requester_master(spark, "ALOPEZR", "ALOPEZS", "JGARCIA")
    (row,) = collect_sorted(
        requesters.find_ambiguous_corrections([requisitions_df], master_df)
    )
    assert row == (
        "ALOPEZX",
        "ALOPEZR",
        pytest.approx(600 / 7),
        "ALOPEZS",
        pytest.approx(600 / 7),
    )


def test_stage_row_counts_reveal_join_fan_out(spark, monkeypatch):
    original_facts = stock.material_facts

    def duplicated_facts(*args, **kwargs):
        return original_facts(*args, **kwargs).union(original_facts(*args, **kwargs))

    monkeypatch.setattr(stock, "material_facts", duplicated_facts)
    inputs = extracts(
        spark, requisitions=records("material", "a", "b"), stock=[{"material": "a"}]
    )
    counts_df = audit.count_rows_by_stage(
        inputs, make_requester_master(spark), ReportSettings(AS_OF)
    )
    assert [row.n_rows for row in counts_df.collect()] == [2, 2, 3, 3, 3]


def test_reconciliation_reports_all_discrepancies(tables):
    orders = (1, 5, 10, 1), (2, 5, 10, 0), (3, 5, 10, 1), (4, 5, 10, 1, "L")
    requests = (1, 1, 2), (2, 1, 3), (3, 2, 4), (4, 3, 9, "True")
    postings = (1, 10, "2023-01-01", "2023-01-01"), (2, -10), (4, None, "2023-01-01")
    inputs = tables(
        po_lines=records(
            "po_no ordered_qty net_price open_qty po_deletion_flag", *orders
        ),
        requisitions=records("req_no po_no requested_qty req_deletion_flag", *requests),
        postings=records("po_no req_net_value invoice_date receipt_date", *postings),
    )
    assert collect_sorted(closing.reconcile_orders(**inputs), "po_no", "findings") == [
        (1, []),
        (2, ["quantity_differs", "value_differs", "closed_not_received"]),
        (3, ["request_deleted"]),
        (4, ["invoiced_not_received", "deleted_but_invoiced"]),
    ]


def test_open_orders_are_rolled_forward_and_revalued(tables):
    orders = (1, "2022-12-31", 40, "PEN"), (2, "2023-02-01", 7, "PEN")
    inputs = tables(
        po_lines=records("po_no po_date net_price currency", *orders),
        postings=[{"po_no": 1, "receipt_date": "2023-03-31"}],
        fx_rates=records(
            "rate_year rate_month pen_per_usd", (2022, 12, 4), (2023, 1, 5)
        ),
    )
    rollforward_df = closing.build_open_order_rollforward(
        *inputs.values(), date(2023, 1, 1), date(2023, 3, 31)
    )
    assert [row[2:] for row in collect_sorted(rollforward_df)] == [
        (40, 0, 0, 40, 0, 10, -2),
        (40, 7, 0, 47, 1, 10, None),
        (47, 0, 40, 7, 1, 0, None),
    ]


def test_reorder_point_includes_zero_demand_days_and_uses_fallback_lead_time(tables):
    requests = (
        (1, "a", "2023-01-01", 6),
        (2, "b", "2023-01-02", 2),
        (3, "b", "2023-01-03", 99),
    )
    inputs = tables(
        requisitions=records("req_no material req_date requested_qty", *requests),
        po_lines=records("po_no material po_date open_qty", (1, "a", "2023-01-01", 5)),
        postings=records("po_no material receipt_date", (1, "a", "2023-01-05")),
        stock=records("material free_qty", ("a", -1), ("b", 50)),
        critical_parts=[{"material": "a"}],
    )
    plan_df = spares.build_replenishment_plan(
        *inputs.values(), date(2023, 1, 1), date(2023, 1, 2), 1, 2
    )
    assert collect_sorted(plan_df) == [
        ("a", 3, 3, 4, True, 24, 4, 20),
        ("b", 1, 1, 4, False, 6, 50, 0),
    ]


def test_lists_equipment_spares_and_flags_those_at_risk(tables):
    inputs = tables(
        postings=records(
            "work_order material receipt_date",
            ("41", "7", "2023-01-05"),
            ("041", "007", "2023-02-05"),
            ("42", "7.0", None),
            ("42", "8", None),
            ("42", None, "2023-03-01"),
            ("43", "7", "2023-01-01"),
            ("43", "9", None),
            ("44", "7", None),
            ("S/O", "8", None),
        ),
        work_orders=records(
            "work_order equipment",
            ("41.0", "pump"),
            ("42", "pump"),
            ("42", "a later row"),
            ("43", "mill"),
            ("44", None),
            ("S/O", "mill"),
        ),
        stock=records("material free_qty", ("7", 2), ("07", -2), ("8", 5)),
        idle_stock=records("material last_movement", ("9", "2020-01-01")),
        critical_parts=records("material", ("7",), ("0007",), ("8",)),
    )
    assert collect_sorted(spares.build_equipment_spares(**inputs, as_of=AS_OF)) == [
        ("mill", "7", 1, date(2023, 1, 1), 2, 0, None, "Critico", True, 1),
        ("mill", "9", 1, None, 1, None, "inmovilizado", "", False, 1),
        ("pump", "7", 2, date(2023, 2, 5), 2, 0, None, "Critico", True, 1),
        ("pump", "8", 1, None, 1, 5, None, "Critico", False, 1),
    ]
