"""Procurement workflow analysis: approval queues, funnel, backlog, commitments and exceptions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, desc_nulls_last, expr, isnull

from abasto.functions import rules
from abasto.functions.measures import days_since
from abasto.functions.sqltext import literal
from abasto.operators.lookups import union_all
from abasto.operators.ordering import scan_in_order
from abasto.plans import lines, prepare, pricing, requesters
from abasto.plans.postings import compute_milestones


def build_approval_queue(
    requisitions: DataFrame, po_lines: DataFrame, postings: DataFrame, as_of: date
) -> DataFrame:
    """Rank each approver's unapproved orders that block open requisitions, oldest first."""
    approvers = sorted(
        {name for chain in rules.APPROVAL_CHAINS.values() for name in chain}
    )
    pending_orders = (
        lines.build_commitment_lines(requisitions, po_lines, postings)
        .filter(rules.is_open() & isnull("approval_date"))
        .filter(col("pending_approver").isin(approvers))
        .groupBy("pending_approver", "po_no")
        .agg(expr("count(*) AS n_lines"), expr("min(po_date) AS po_date"))
        .withColumn("waiting_days", days_since("po_date", as_of))
        .drop("po_date")
    )
    oldest_first = [desc_nulls_last("waiting_days"), "po_no"]
    return scan_in_order(
        pending_orders, ["pending_approver"], oldest_first, position="queue_pos"
    )


def build_procurement_funnel(requisitions: DataFrame, postings: DataFrame) -> DataFrame:
    """Count ordered, approved, received, invoiced and posted lines by request month and line type."""
    stage_conditions = {
        "n_ordered": "po_no IS NOT NULL",
        "n_approved": "approval_date IS NOT NULL",
        "n_received": f"receipt_status = '{rules.RECEIVED}'",
        "n_invoiced": f"invoice_status = '{rules.INVOICED}'",
        "n_posted": f"accounting_status = '{rules.POSTED}'",
    }
    date_columns = ["posting_date", "approval_date", "invoice_date"]
    return (
        lines.build_document_status_lines(requisitions, postings, date_columns)
        .groupBy(expr("trunc(req_date, 'month') AS req_month"), "line_type")
        .agg(
            expr("count(*) AS n_lines"),
            expr("count_if(req_deleted <> '') AS n_deleted"),
            *(
                expr(f"count_if(req_deleted = '' AND {condition}) AS {stage}")
                for stage, condition in stage_conditions.items()
            ),
        )
    )


def compute_daily_request_backlog(
    requisitions: DataFrame, po_lines: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute the daily count and mean age of requisition lines awaiting an order.

    Each line emits a +1 event when requested and a -1 event when ordered. A running sum over the
    calendar gives the backlog without exploding each line into one row per day.
    """
    if first_day > last_day:
        raise ValueError("The backlog's first day lies after its last")
    start_sql = literal(first_day)
    end_sql = literal(last_day)
    deltas = (
        lines.build_ordered_lines(requisitions, po_lines)
        .filter(f"req_deleted = '' AND req_date <= {end_sql}")
        .filter("po_date IS NULL OR po_date > req_date")
        .selectExpr(
            "line_type",
            "req_date",
            "stack(2, req_date, 1L, po_date, -1L) AS (day, step)",
        )
        .filter(f"day <= {end_sql}")
        .selectExpr(
            f"greatest(day, {start_sql}) AS backlog_date",
            "line_type",
            "step",
            "step * unix_date(req_date) AS request_days",
        )
    )
    calendar = requisitions.sparkSession.sql(
        f"SELECT explode(sequence({start_sql}, {end_sql})) AS backlog_date, 0L AS step, 0L AS request_days"
    ).selectExpr(
        "*", f"explode({literal([rules.PURCHASE, rules.SERVICE])}) AS line_type"
    )
    running_window = Window.partitionBy("line_type").orderBy("backlog_date")
    return (
        union_all([deltas, calendar])
        .groupBy("backlog_date", "line_type")
        .agg(
            F.sum(F.sum("step")).over(running_window).alias("n_waiting"),
            F.sum(F.sum("request_days"))
            .over(running_window)
            .alias("summed_request_days"),
        )
        .selectExpr(
            "backlog_date",
            "line_type",
            "n_waiting",
            """try_divide(n_waiting * unix_date(backlog_date) - summed_request_days, n_waiting)
                AS mean_age_days""",
        )
    )


def aggregate_requester_commitments(
    requisitions: DataFrame,
    po_lines: DataFrame,
    postings: DataFrame,
    stock: DataFrame,
    fx_rates: DataFrame,
    requester_master: DataFrame,
    as_of: date,
) -> DataFrame:
    """Aggregate lines that are open or awaiting pickup, and their cost, per corrected requester."""
    matches = requesters.match_requesters([requisitions], requester_master)
    return (
        lines.build_commitment_lines(requisitions, po_lines, postings, stock)
        .filter("commitment <> ''")
        .transform(lines.with_delays, as_of)
        .transform(pricing.with_dollar_price, fx_rates)
        .transform(requesters.with_corrected_requester, matches)
        .groupBy("requester_corrected", "commitment")
        .agg(
            expr("count(*) AS n_lines"),
            expr("count(DISTINCT requester) AS n_spellings"),
            expr("count_if(price_usd IS NULL) AS n_unpriced"),
            expr("coalesce(sum(price_usd), 0) AS price_usd"),
            expr("min(req_date) AS oldest_req_date"),
            expr("avg(po_creation_days) AS mean_creation_days"),
        )
    )


def find_repeated_requests(
    requisitions: DataFrame, requester_master: DataFrame, within_days: int = 7
) -> DataFrame:
    """Find repeat requisitions for the same requester and material, at most ``within_days`` apart."""
    matches = requesters.match_requesters([requisitions], requester_master)
    partition_keys = ["requester_corrected", "material"]
    requests = (
        prepare.requisition_lines(requisitions)
        .filter("req_deleted = ''")
        .dropna(subset=["req_no", "req_date", "material", "requester"])
        .transform(requesters.with_corrected_requester, matches)
        .groupBy(*partition_keys, "req_no")
        .agg(expr("min(req_date) AS req_date"))
    )
    lag_columns = {"previous_req_no": "req_no", "previous_date": "req_date"}
    return (
        scan_in_order(
            requests, partition_keys, ["req_date", "req_no"], previous=lag_columns
        )
        .withColumn("gap_days", datediff("req_date", "previous_date"))
        .filter(f"gap_days <= {int(within_days)}")
        .drop("previous_date")
    )


def find_sequence_exceptions(
    requisitions: DataFrame, po_lines: DataFrame, postings: DataFrame
) -> DataFrame:
    """Find active order lines where a workflow step is dated before its prerequisite.

    Each finding indicates an incorrect date or a bypassed control, such as goods received before
    approval.
    """
    checks = {
        "ordered_before_request": ("po_date", "first_request"),
        "approved_before_order": ("first_approval", "po_date"),
        "received_before_order": ("first_receipt", "po_date"),
        "received_before_approval": ("first_receipt", "first_approval"),
        "invoiced_before_receipt": ("first_invoice", "first_receipt"),
    }
    stack_args = ", ".join(
        f"'{name}', datediff({prereq}, {step})"
        for name, (step, prereq) in checks.items()
    )
    requests_by_order = prepare.requisition_lines(requisitions).groupBy("order_ref")
    return (
        prepare.filter_active_order_lines(po_lines)
        .join(
            requests_by_order.agg(expr("min(req_date) AS first_request")),
            "order_ref",
            "left",
        )
        .join(compute_milestones(postings), "order_ref", "left")
        .selectExpr(
            *prepare.ORDER_KEY,
            "supplier",
            f"stack({len(checks)}, {stack_args}) AS (finding, days_early)",
        )
        .filter("days_early > 0")
    )
