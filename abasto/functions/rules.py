"""Purchasing business rules. Each reads columns by their standard names and returns a Column."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from abasto.functions.sqltext import literal

# Output labels that report users rely on and filter by.
SERVICE = "SERVICIO"
PURCHASE = "COMPRA"
REQUISITION_DELETED = "SOLPED BORRADA"
ORDER_DELETED = "OC.BORRADA"
PENDING = "PENDIENTE"
CONCLUDED = "CONCLUIDO"
NO_ORDER = "SIN OC"
INVOICED = "FACTURADO"
NOT_INVOICED = "SIN FACTURA"
RECEIVED = "ACEPTADO"
NOT_RECEIVED = "SIN HES/EM"
POSTED = "CONTABILIZADO"
NOT_POSTED = "CON OC NO CONTAB"
TO_FINISH = "SERV. POR FINALIZAR"
TO_ARRIVE = "COMPRA POR LLEGAR"
TO_PICK_UP = "COMPRA POR RETIRAR"
HEAD_OF_LOGISTICS = "JEFE LOGÍSTICA"

# Ordered approvers for each release strategy. Each approval appends an X to release_state.
APPROVAL_CHAINS = {
    0: ("COMPRADOR", HEAD_OF_LOGISTICS),
    1: ("COMPRADOR", "GERENTE ADM"),
    2: ("COMPRADOR", "GERENTE ADM", "GERENTE GENERAL"),
}

_IS_OPEN = f"commitment IN ('{TO_FINISH}', '{TO_ARRIVE}')"
_NOT_DELETED = "req_deleted = '' AND po_deleted = ''"


def line_type() -> Column:
    """Classify a line as a service if ``material`` is null, otherwise as a purchase."""
    return expr(f"IF(material IS NULL, '{SERVICE}', '{PURCHASE}')")


def req_deleted() -> Column:
    """Label deleted requisition lines. The deletion flag may be a string or a boolean."""
    return expr(
        f"IF(lower(string(req_deletion_flag)) = 'true', '{REQUISITION_DELETED}', '')"
    )


def po_deleted() -> Column:
    """Label deleted order lines."""
    return expr(f"IF(po_deletion_flag = 'L', '{ORDER_DELETED}', '')")


def delivery_status() -> Column:
    """Label a line as concluded if ``open_qty <= 0``, or pending if it is positive or null."""
    return expr(f"IF(open_qty <= 0, '{CONCLUDED}', '{PENDING}')")


def invoice_status() -> Column:
    """Label a posting as invoiced if it has an invoice date."""
    return expr(f"IF(invoice_date IS NULL, '{NOT_INVOICED}', '{INVOICED}')")


def receipt_status(receipt_date: str = "receipt_date") -> Column:
    """Label goods or services as received if they have a receipt date."""
    return expr(f"IF({receipt_date} IS NULL, '{NOT_RECEIVED}', '{RECEIVED}')")


def accounting_status() -> Column:
    """Classify a requisition line as not ordered, ordered but not posted, or posted."""
    return expr(f"""CASE
        WHEN po_no IS NULL THEN '{NO_ORDER}'
        WHEN posting_date IS NULL THEN '{NOT_POSTED}'
        ELSE '{POSTED}'
    END""")


def pending_approver(chains: Mapping[int, Sequence[str]] = APPROVAL_CHAINS) -> Column:
    """Return the next approver, or null if the chain is complete or the release state is invalid.

    Undelivered lines that match no approval chain are labelled ``NO_ORDER``.
    """
    branches = []
    for strategy, approvers in chains.items():
        state_branches = " ".join(
            f"WHEN '{'X' * n_approvals}' THEN {literal(approver)}"
            for n_approvals, approver in enumerate(approvers)
        )
        next_approver = f"CASE coalesce(release_state, '') {state_branches} END"
        branches.append(
            f"WHEN release_strategy = {literal(strategy)} THEN {next_approver}"
        )
    return expr(f"""CASE {" ".join(branches)}
        WHEN delivery_status = '{CONCLUDED}' THEN ''
        ELSE '{NO_ORDER}'
    END""")


def service_to_finish() -> Column:
    """Return whether the line is a pending service, with or without an order."""
    return expr(
        f"{_NOT_DELETED} AND line_type = '{SERVICE}' AND delivery_status = '{PENDING}'"
    )


def purchase_to_arrive() -> Column:
    """Return whether the line is a purchase with an open quantity and a matching posting."""
    return expr(
        f"{_NOT_DELETED} AND line_type = '{PURCHASE}' AND open_qty > 0 AND has_posting"
    )


def purchase_to_pick_up() -> Column:
    """Return whether the line is a fully delivered purchase whose material has free stock."""
    return expr(
        f"{_NOT_DELETED} AND line_type = '{PURCHASE}' AND open_qty = 0 AND free_qty > 0"
    )


def commitment() -> Column:
    """Return the line's outstanding commitment label, or an empty string if there is none."""
    return (
        when(service_to_finish(), TO_FINISH)
        .when(purchase_to_arrive(), TO_ARRIVE)
        .when(purchase_to_pick_up(), TO_PICK_UP)
        .otherwise("")
    )


def is_open() -> Column:
    """Return whether the line's commitment is still awaiting supplier fulfilment."""
    return expr(_IS_OPEN)


def po_creation_days(as_of: date) -> Column:
    """Return days from requisition to order for open lines, using ``as_of`` if not yet ordered."""
    return expr(
        f"IF({_IS_OPEN}, datediff(coalesce(po_date, {literal(as_of)}), req_date), NULL)"
    )


def approval_days(as_of: date) -> Column:
    """Return days from order to approval for open lines pending logistics or with no chain."""
    return expr(f"""CASE
        WHEN NOT {_IS_OPEN} THEN NULL
        WHEN pending_approver = '{HEAD_OF_LOGISTICS}' THEN datediff(approval_date, po_date)
        WHEN pending_approver = '{NO_ORDER}'
            THEN datediff(coalesce(approval_date, {literal(as_of)}), po_date)
    END""")


def pickup_cost() -> Column:
    """Value the material's total free stock at the latest unit price, for lines awaiting pickup."""
    return when(purchase_to_pick_up(), expr("unit_price_usd * double(free_qty)"))
