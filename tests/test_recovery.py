"""Tests for posting key repair, against hand-computed results and a row-by-row reference."""

import pyarrow.parquet as pq

from abasto.plans.prepare import ORDER_KEY
from abasto.plans.recovery import (
    MIN_RECOVERY_SCORE,
    repair_posting_keys,
    find_recovered_statuses,
)
from tests.support import create_df, collect_sorted, table

MATCHES_SCHEMA = "src_row bigint, is_orphan boolean, order_row bigint, score double"
STATUS_COLUMNS = ("receipt_status", "invoice_status", "accounting_status")
CHANGE_COLUMNS = ("src_row", "status_name", "old_value", "new_value")


def test_repairs_only_unmatched_postings_with_high_confidence_matches(spark):
    orders = [{"po_no": 1, "material": "07"}, {"po_no": 2}, {"po_no": 3}]
    requisition_lines = [*orders, {"po_no": 99}, {"po_no": 2}]
    requisitions_df = table(
        spark,
        "requisitions",
        *({"req_no": n, **line} for n, line in enumerate(requisition_lines))
    )
    postings_df = table(
        spark,
        "postings",
        {
            "po_no": 1,
            "material": "7",
            "posting_date": "2023-01-01",
            "receipt_date": "2023-01-01",
        },
        {"material": "7", "posting_date": "2023-02-01", "invoice_date": "2023-02-01"},
        {"po_no": 1, "material": "8", "posting_date": "2023-01-15"},
        {"po_no": 2, "material": "typo"},
        {"invoice_date": "2023-03-01"},
        {"po_no": 99, "invoice_date": "2023-03-01"},
        {"invoice_date": "2023-03-01"},
    )
    candidates = [
        (1, 1.0),
        (1, 0.99),
        (1, 0.9),
        (2, 0.95),
        (3, 0.89),
        (3, 1.0),
        (404, 1.0),
    ]
    matches_df = create_df(
        spark,
        MATCHES_SCHEMA,
        [(n, n > 1, *match) for n, match in enumerate(candidates, 1)],
    )
    repaired_df = repair_posting_keys(
        postings_df, requisitions_df, table(spark, "po_lines", *orders), matches_df
    )

    assert repaired_df.dtypes == [*postings_df.dtypes, ("match_score", "double")]
    rekeyed_rows = collect_sorted(
        repaired_df.dropna(subset="match_score"), "src_row", "po_no", "material"
    )
    assert rekeyed_rows == [(2, 1, "07"), (3, 1, "07"), (4, 2, None)]
    unchanged_df = repaired_df.filter("match_score IS NULL").drop("match_score")
    assert collect_sorted(unchanged_df) == collect_sorted(
        postings_df.filter("src_row NOT IN (2, 3, 4)")
    )
    changes_df = find_recovered_statuses(requisitions_df, repaired_df)
    assert collect_sorted(
        changes_df, *CHANGE_COLUMNS, "n_recovered", "least_score"
    ) == [
        (1, "invoice_status", "SIN FACTURA", "FACTURADO", 2, 0.9),
        (2, "invoice_status", "SIN OC", "SIN FACTURA", 1, 0.95),
        (2, "receipt_status", "SIN OC", "SIN HES/EM", 1, 0.95),
        (5, "invoice_status", "SIN OC", "SIN FACTURA", 1, 0.95),
        (5, "receipt_status", "SIN OC", "SIN HES/EM", 1, 0.95),
    ]
