"""Period-end close controls: document reconciliation and the open order roll-forward."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, zeroifnull

from abasto.functions import rules
from abasto.functions.measures import convert_to_usd, total
from abasto.functions.sqltext import literal
from abasto.operators.lookups import combine_lookups, lookup_join, union_all
from abasto.plans import prepare, pricing
from abasto.plans.postings import document_state, documents, compute_milestones
from abasto.session import materialize

_NOT_DELETED_FILTER = "po_deleted = ''"
_DISCREPANCY_CHECKS = {
    "quantity_differs": "requested_qty <> ordered_qty",
    "value_differs": "req_net_value <> net_price",
    "request_deleted": f"{_NOT_DELETED_FILTER} AND delivery_status = '{rules.PENDING}' AND all_deleted",
    "closed_not_received": f"{_NOT_DELETED_FILTER} AND delivery_status = '{rules.CONCLUDED}' AND NOT received",
    "invoiced_not_received": "invoiced AND NOT received",
    "deleted_but_invoiced": f"NOT {_NOT_DELETED_FILTER} AND invoiced",
}


def reconcile_orders(
    requisitions: DataFrame, po_lines: DataFrame, postings: DataFrame
) -> DataFrame:
    """Reconcile every order line, even if deleted, with its active requisitions and its postings.

    Amounts are compared as is, without unit or currency conversion.
    """
    active_quantity = "sum(requested_qty) FILTER (WHERE req_deleted = '')"
    requested = (
        prepare.requisition_lines(requisitions)
        .groupBy("order_ref")
        .agg(
            expr(f"CAST({active_quantity} AS decimal(38,3)) AS requested_qty"),
            expr("bool_and(req_deleted <> '') AS all_deleted"),
        )
    )
    posted = document_state(
        documents(postings, ["posting_date", "invoice_date", "req_net_value"]),
        expr("max(invoice_date) AS last_invoice"),
    ).select("order_ref", "req_net_value", "last_receipt", "last_invoice")
    order_lookup = combine_lookups("order_ref", requested, posted)
    findings = ", ".join(
        f"IF({condition}, '{name}', NULL)"
        for name, condition in _DISCREPANCY_CHECKS.items()
    )
    return lookup_join(
        prepare.order_lines(po_lines), order_lookup, "order_ref"
    ).selectExpr(
        *prepare.ORDER_KEY,
        "ordered_qty",
        "requested_qty",
        "net_price",
        "req_net_value",
        "last_receipt IS NOT NULL AS received",
        "last_invoice IS NOT NULL AS invoiced",
        f"array_compact(array({findings})) AS findings",
    )


def build_open_order_rollforward(
    po_lines: DataFrame,
    postings: DataFrame,
    fx_rates: DataFrame,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Compute the value of unreceived orders and its FX revaluation per currency and month.

    An order line is added on its order date and removed in full at its first receipt. Balances are
    running totals of these two movements, which avoids exploding a line into every open month.
    """
    if first_day > last_day:
        raise ValueError("The first day lies after the last")
    start, end = (literal(day.replace(day=1)) for day in (first_day, last_day))
    # Clamp dates outside the period to the month just before or just after it.
    month = f"least(greatest(trunc(day, 'month'), add_months({start}, -1)), add_months({end}, 1))"
    orders = pricing.compute_order_values(po_lines, fx_rates).dropna(
        subset=["po_date", "net_price"]
    )
    movement_expr = (
        "stack(2, po_date, 1, greatest(first_receipt, po_date), -1) AS (day, step)"
    )
    movements = (
        lookup_join(orders, compute_milestones(postings), "order_ref")
        .selectExpr("*", movement_expr)
        .filter("step = 1 OR first_receipt IS NOT NULL")
        .groupBy("currency", expr(f"{month} AS month_start"))
        .agg(
            total("IF(step = 1, net_price, NULL)").alias("ordered"),
            total("IF(step = -1, net_price, NULL)").alias("received"),
            expr("sum(IF(spend_usd IS NULL, step, 0)) AS unvalued"),
            total("IF(spend_usd IS NULL, NULL, step * net_price)").alias("valued"),
            total("IF(step = 1, spend_usd, -spend_usd)").alias("booked"),
            total("step * net_price").alias("change"),
        )
    )
    movements = materialize(movements, "order-movements")
    months = f"explode(sequence({start}, {end}, INTERVAL 1 MONTH)) AS month_start"
    calendar = movements.select("currency").distinct().selectExpr("currency", months)
    currency_window = Window.partitionBy("currency").orderBy("month_start")

    def running_total(column: str, end_offset: int = 0) -> Column:
        window = currency_window.rowsBetween(Window.unboundedPreceding, end_offset)
        return zeroifnull(F.sum(F.sum(column)).over(window))

    balances = (
        union_all([movements, calendar])
        .groupBy("currency", "month_start")
        .agg(
            running_total("change", end_offset=-1).alias("opening"),
            total("ordered").alias("ordered"),
            total("received").alias("received"),
            running_total("change").alias("closing"),
            running_total("unvalued").alias("n_unvalued"),
            running_total("booked").alias("booked_usd"),
            # Reduce the precision so that dividing by the rate keeps ten decimal places.
            running_total("valued").try_cast("decimal(24,2)").alias("net_price"),
        )
        .filter(f"month_start BETWEEN {start} AND {end}")
    )
    balances_as_orders = balances.withColumn("po_date", col("month_start"))
    revaluation = convert_to_usd("net_price") - col("booked_usd")
    return pricing.with_dollar_price(balances_as_orders, fx_rates).select(
        *balances.drop("net_price").columns, revaluation.alias("revaluation_usd")
    )
