"""Queries on spend, suppliers, the request workflow and order changes."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from abasto.plans import (
    closing,
    order_changes,
    pricing,
    sourcing,
    spend,
    waiting,
    workflow,
)
from abasto.plans.prepare import ORDER_KEY
from abasto.queries import DEFAULT_AS_OF, DEFAULT_FIRST_DAY, DEFAULT_LAST_DAY
from abasto.session import new_scratch_path
from abasto.sources.store import publish_dataset
from abasto.sources.tables import read_table, read_tables


def order_values_usd(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the USD value of each active order line, rounded to cents."""
    order_values = pricing.compute_order_values(
        **read_tables(spark, folder, "po_lines", "fx_rates")
    )
    return order_values.selectExpr(
        *ORDER_KEY, "supplier", "po_date", "currency", "spend_usd", "open_usd"
    )


def monthly_spend_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate USD spend by year, month and line type (goods or services), with subtotals."""
    return spend.aggregate_monthly_spend(
        **read_tables(spark, folder, "po_lines", "fx_rates")
    )


def supplier_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each supplier's spend, undelivered lines and time to first receipt."""
    tables = read_tables(spark, folder, "po_lines", "postings", "fx_rates")
    return spend.build_supplier_scorecard(**tables)


def approx_receipt_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median, 90th and upper-tail percentiles of days to receipt per supplier."""
    return spend.compute_receipt_percentiles(
        **read_tables(spark, folder, "postings", "po_lines")
    )


def received_not_invoiced(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Find order lines that were received but not invoiced, for period-end accruals."""
    tables = read_tables(spark, folder, "po_lines", "postings", "fx_rates")
    return spend.find_received_not_invoiced(**tables, as_of=as_of)


def order_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each order line with its requisitions and postings, and report mismatches."""
    tables = read_tables(spark, folder, "requisitions", "po_lines", "postings")
    return closing.reconcile_orders(**tables)


def open_order_rollforward(
    spark: SparkSession,
    folder: str,
    first_day: date = DEFAULT_FIRST_DAY,
    last_day: date = DEFAULT_LAST_DAY,
) -> DataFrame:
    """Build a monthly rollforward of unreceived order value per currency, with revaluation."""
    tables = read_tables(spark, folder, "po_lines", "postings", "fx_rates")
    return closing.build_open_order_rollforward(
        **tables, first_day=first_day, last_day=last_day
    )


def unit_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each order's USD unit price with its material's previous and median prices."""
    return spend.build_unit_price_history(
        **read_tables(spark, folder, "po_lines", "fx_rates")
    )


def material_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign ABC classes to materials by share of total spend, and include their criticality."""
    tables = read_tables(spark, folder, "po_lines", "fx_rates", "critical_parts")
    return spend.classify_materials_abc(**tables)


def work_order_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the purchases and services charged to each maintenance work order."""
    tables = read_tables(
        spark, folder, "po_lines", "postings", "work_orders", "fx_rates"
    )
    return spend.aggregate_work_order_costs(**tables)


def top_equipment_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten pieces of equipment by spend in each work center."""
    return spend.rank_equipment_by_spend(work_order_costs(spark, folder))


def requester_commitments(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Aggregate the items that are open or awaiting pickup, and their cost, per requester."""
    table_names = (
        "requisitions",
        "po_lines",
        "postings",
        "stock",
        "fx_rates",
        "requester_master",
    )
    return workflow.aggregate_requester_commitments(
        **read_tables(spark, folder, *table_names), as_of=as_of
    )


def approval_queue(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """List each approver's pending orders that block open requests, oldest first."""
    tables = read_tables(spark, folder, "requisitions", "po_lines", "postings")
    return workflow.build_approval_queue(**tables, as_of=as_of)


def procurement_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Track monthly request cohorts through ordering, approval, receipt, invoicing and posting."""
    return workflow.build_procurement_funnel(
        **read_tables(spark, folder, "requisitions", "postings")
    )


def daily_request_backlog(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count the items awaiting an order on each day of the three years up to ``as_of``."""
    last_day = as_of - timedelta(days=1)
    return workflow.compute_daily_request_backlog(
        **read_tables(spark, folder, "requisitions", "po_lines"),
        first_day=date(last_day.year - 2, 1, 1),
        last_day=last_day,
    )


def repeated_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Find materials requested again by the same requester within a week."""
    tables = read_tables(spark, folder, "requisitions", "requester_master")
    return workflow.find_repeated_requests(**tables)


def sequence_exceptions(spark: SparkSession, folder: str) -> DataFrame:
    """Find order lines whose request, order, approval, receipt and invoice are out of sequence."""
    tables = read_tables(spark, folder, "requisitions", "po_lines", "postings")
    return workflow.find_sequence_exceptions(**tables)


def order_lines_upsert(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the follow-up order sheets into the stored order lines."""
    order_book = order_changes.OrderBook(
        spark, output or new_scratch_path(spark, "order-book")
    )
    order_book.start(read_table(spark, folder, "po_lines"))
    order_book.merge(read_table(spark, folder, "sheet_rows"))
    return order_book.read()


def order_line_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write each order line's version history, tracking approval, delivery and price changes."""
    history = order_changes.build_order_line_history(
        **read_tables(spark, folder, "po_lines", "sheet_rows")
    )
    return publish_dataset(
        history, output or new_scratch_path(spark, "order-history"), "history"
    )


def report_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Find requested items whose status changes after applying the follow-up order sheets."""
    table_names = ("requisitions", "po_lines", "postings", "stock", "sheet_rows")
    return order_changes.find_status_changes(**read_tables(spark, folder, *table_names))


def waiting_time_curves(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate survival curves for time to order and approval, treating open waits as censored."""
    tables = read_tables(spark, folder, "requisitions", "po_lines", "postings")
    return waiting.estimate_survival_curves(
        waiting.compute_line_waits(**tables, as_of=as_of)
    ).drop("std_error")


def open_wait_outlook(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AS_OF,
    horizon_days: int = 30,
) -> DataFrame:
    """Predict each pending item's probability of order or approval within ``horizon_days``."""
    tables = read_tables(spark, folder, "requisitions", "po_lines", "postings")
    return waiting.predict_open_waits(
        waiting.compute_line_waits(**tables, as_of=as_of), horizon_days
    )


def backlog_forecast(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF, n_weeks: int = 13
) -> DataFrame:
    """Forecast how much of the current backlog is ordered and approved by each of ``n_weeks``."""
    tables = read_tables(spark, folder, "requisitions", "po_lines", "postings")
    return waiting.forecast_backlog(
        waiting.compute_line_waits(**tables, as_of=as_of), as_of, n_weeks
    )


def wait_outlook_backtest(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AS_OF,
    horizon_days: int = 30,
) -> DataFrame:
    """Backtest the wait predictions against actual outcomes at twelve earlier cutoff dates."""
    tables = read_tables(spark, folder, "requisitions", "po_lines", "postings")
    waits = waiting.compute_line_waits(**tables, as_of=as_of)
    return waiting.backtest_wait_predictions(waits, as_of, horizon_days)


def wait_factors(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate the effect of line type, approval chain, weekday and quarter on wait times."""
    tables = read_tables(spark, folder, "requisitions", "po_lines", "postings")
    return waiting.wait_factors(waiting.compute_line_waits(**tables, as_of=as_of))


def wait_bottlenecks(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Find materials with longer order waits, and suppliers with longer approvals, than peers."""
    tables = read_tables(spark, folder, "requisitions", "po_lines", "postings")
    return waiting.find_wait_bottlenecks(
        waiting.compute_line_waits(**tables, as_of=as_of)
    )


def price_level_shifts(
    spark: SparkSession,
    folder: str,
    cost_per_cut: float = sourcing.CHANGE_POINT_PENALTY,
    shortest_period: int = sourcing.MIN_SEGMENT_LENGTH,
) -> DataFrame:
    """Segment each material's prices at change points to separate level shifts from outliers."""
    tables = read_tables(spark, folder, "po_lines", "fx_rates").values()
    return sourcing.detect_price_level_shifts(*tables, cost_per_cut, shortest_period)


def sourcing_shortlist(spark: SparkSession, folder: str) -> DataFrame:
    """List the Pareto-optimal suppliers per material and suggest replacements for the rest."""
    tables = read_tables(spark, folder, "po_lines", "postings", "fx_rates")
    return sourcing.build_sourcing_shortlist(**tables)


def supply_risk(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Propagate late-delivery risk from suppliers through materials to equipment."""
    tables = read_tables(spark, folder, "po_lines", "postings", "work_orders")
    return sourcing.compute_supply_risk(**tables, as_of=as_of)
