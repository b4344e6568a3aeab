"""Reassign orphan postings to their matched order lines and compute the effect on the report.

The matches come from :func:`abasto.plans.orphans.match_postings`, directly or after review.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from abasto.operators.lookups import lookup_join, with_membership_flag, union_all
from abasto.plans import lines, prepare
from abasto.plans.postings import document_state, documents
from abasto.session import materialize

MIN_RECOVERY_SCORE = 0.9

_STATUS_COLUMNS = ("receipt_status", "invoice_status", "accounting_status")
_STATUS_INPUT_COLUMNS = ("posting_date", "invoice_date")


def repair_posting_keys(
    postings: DataFrame,
    requisitions: DataFrame,
    po_lines: DataFrame,
    matches: DataFrame,
    min_score: float = MIN_RECOVERY_SCORE,
) -> DataFrame:
    """Return all postings, rekeying orphans whose order line match scores at least ``min_score``.

    Rekeyed postings have a ``match_score``; the rest are unchanged and have a null score. An orphan
    whose key matches a requisition line already reaches the report and is never rekeyed. No line
    therefore loses a posting, and the result can replace ``postings`` in any plan.
    """
    accepted_matches = matches.filter(col("is_orphan") & (col("score") >= min_score))
    orphans = (
        prepare.normalize_keys(postings)
        .select("src_row", "order_ref")
        .join(accepted_matches, "src_row")
    )
    req_lines = prepare.requisition_lines(requisitions)
    unreferenced_orphans = with_membership_flag(
        orphans, req_lines, "order_ref", "is_claimed"
    ).filter("NOT is_claimed")
    order_keys = po_lines.select("src_row", struct(*prepare.ORDER_KEY)).toDF(
        "order_row", "new_key"
    )
    repairs = (
        lookup_join(unreferenced_orphans, order_keys, "order_row")
        .filter("new_key IS NOT NULL")
        .selectExpr("src_row", "new_key", "score AS match_score")
    )
    key_updates = {
        c: expr(f"IF(new_key IS NULL, {c}, new_key.{c})") for c in prepare.ORDER_KEY
    }
    joined = postings.join(materialize(repairs, "repairs"), "src_row", "left")
    return joined.withColumns(key_updates).drop("new_key")


def find_recovered_statuses(
    requisitions: DataFrame, repaired_postings: DataFrame
) -> DataFrame:
    """Return old and new values of the line statuses changed by :func:`repair_posting_keys`.

    ``n_recovered`` counts the postings added to the order line, and ``least_score`` is their lowest
    match score. The latest posting determines the status, so a status can also regress. Only lines
    that gain postings are evaluated, by merging those postings into their previous state.
    """
    recovered = documents(
        repaired_postings.filter("match_score IS NOT NULL"),
        [*_STATUS_INPUT_COLUMNS, "match_score"],
    )
    recovered = materialize(recovered, "recovered-postings")
    recovery_stats = recovered.groupBy("order_ref").agg(
        expr("count(*) AS n_recovered"), expr("min(match_score) AS least_score")
    )
    old_state = document_state(
        documents(
            repaired_postings.filter("match_score IS NULL"), _STATUS_INPUT_COLUMNS
        )
    )
    old_state = materialize(
        old_state.join(recovery_stats, "order_ref", "left_semi"), "earlier-states"
    )
    new_state = document_state(union_all([old_state, recovered.drop("match_score")]))

    line_columns = ("src_row", "req_no", "req_item", "po_no")
    req_lines = prepare.requisition_lines(requisitions).select(
        *line_columns, "order_ref"
    )
    affected_lines = lookup_join(req_lines, recovery_stats, "order_ref").filter(
        "n_recovered > 0"
    )
    for version, state in (("old", old_state), ("new", new_state)):
        joined = lookup_join(
            affected_lines, lines.build_posting_lookup(state), "order_ref"
        )
        statuses = struct(*_STATUS_COLUMNS).alias(version)
        affected_lines = lines.with_document_status(joined).select(
            *affected_lines.columns, statuses
        )
    stack_args = ", ".join(
        f"'{status}', old.{status}, new.{status}" for status in _STATUS_COLUMNS
    )
    stack_expr = f"stack({len(_STATUS_COLUMNS)}, {stack_args}) AS (status_name, old_value, new_value)"
    comparison_df = affected_lines.selectExpr(
        *line_columns, stack_expr, "n_recovered", "least_score"
    )
    return comparison_df.filter("old_value <> new_value")
