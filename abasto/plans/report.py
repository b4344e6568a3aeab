"""The procurement report: one row per requested item, from request to ledger."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from abasto.extracts import EXTRACTS, REQUISITIONS
from abasto.functions import rules
from abasto.functions.write_down import STANDARD_POLICY, WriteDownPolicy
from abasto.operators import checks
from abasto.operators.fuzzy import DEFAULT_THRESHOLD
from abasto.operators.lookups import lookup_join
from abasto.plans import lines, postings, prepare, pricing, requesters, stock
from abasto.session import materialize, run_concurrently
from abasto.sources.tables import UNORDERED_EXTRACTS

# The report's columns in order, with the Spanish headers that spreadsheet users know.
REPORT_HEADERS = {
    "po_key": "COMODIN OC",
    "req_key": "COMODIN SOLPED",
    "line_type": "TIPO",
    "requester": "Solicitante",
    "requester_corrected": "Solicitante Corregido",
    "work_center": "Pto.tbjo.responsable",
    "receipt_status": "Estado HES/HEM",
    "invoice_date": "Fecha de reg. Factura",
    "invoice_status": "Estado factura",
    "posting_date": "Fecha contable",
    "accounting_status": "Estado contable",
    "receipt_date": "Fecha de HES/EM",
    "material": "Material",
    "asset_no": "Numero de activo",
    "requested_qty": "Cantidad solicitada",
    "unit": "Unidad de medida",
    "req_no": "Solicitud de pedido",
    "req_item": "Pos.solicitud pedido",
    "ordered_qty": "Cantidad de pedido",
    "open_qty": "Por entregar (cantidad)",
    "po_no": "Pedido",
    "po_item": "Posición",
    "req_release_indicator": "Indicador liberación",
    "work_order": "Orden",
    "payment_terms": "Condición de pago del pedido",
    "req_net_value": "Valor net. Solped",
    "location_name": "Denominación de la ubicación técnica",
    "object_name": "Denominación de objeto técnico",
    "equipment": "Equipo",
    "delivery_status": "Por entregar (STATUS)",
    "open_value": "Por entregar (valor)",
    "net_price": "Precio neto",
    "description": "Descripcion Material",
    "currency": "Moneda",
    "free_qty": "Libre utilización",
    "req_deleted": "Indicador de borrado SOLPED",
    "po_year": "Año OC",
    "po_month": "Mes OC",
    "po_deleted": "Indicador de borrado Orden de Compra",
    "req_date": "Fecha de SOLPED",
    "po_date": "Fecha de OC",
    "pending_approver": "PENDIENTE DE LIBERACIÓN DE OC",
    "approval_date": "Fecha de aprobación de la orden de compr",
    "po_creation_days": "DEMORA EN GENERAR OC (DIAS)",
    "approval_days": "DEMORA EN LIBERACIONES DE OC",
    "supplier": "Proveedor/Centro suministrador",
    "release_state": "Estado liberación",
    "release_strategy": "Estrategia liberac.",
    "fx_rate": "Tipo de Cambio",
    "price_usd": "Precio Convertido Dolares",
    "commitment": "TIPO COMPROMETIDO SUGERENCIA",
    "last_movement": " Últ.mov.",
    "last_consumption": "Últ.cons.",
    "last_issue": "Últ.salida",
    "pickup_cost": "Costo compras por retirar",
    "idle_days": "Dias Inmovilizados",
    "idle_status": "Estado Inmovilizado",
    "stock_value": "Valor stock",
    "stock_qty": "Stock",
    "critical_flag": "Material Critico?",
}

# The stages before any lookup, and after all of them.
FIRST_STAGE = "before_unit_prices"
JOINED_STAGE = "before_rules"

_JOIN_KEYS = {*prepare.ORDER_KEY, *prepare.CODE_COLUMNS, "req_po_item"}
_LINE_COLUMNS = ("src_row", *REQUISITIONS.columns)

Extracts = Mapping[str, DataFrame]
StageHook = Callable[[DataFrame, str], DataFrame]


@dataclass(frozen=True)
class ReportSettings:
    """The day that ages and delays are counted to, and the rules that a site may tune."""

    as_of: date
    match_threshold: float = DEFAULT_THRESHOLD
    policy: WriteDownPolicy = STANDARD_POLICY


class ReducedExtracts(NamedTuple):
    """The three large extracts, boiled down to one row per key."""

    requisition_lines: DataFrame
    order_lines: DataFrame
    document_state: DataFrame
    latest_charges: DataFrame


class ReportParts(NamedTuple):
    """The bare requisition lines, and the lookups by requester, material, order line and month."""

    requested: DataFrame
    matches: DataFrame
    materials: DataFrame
    orders: DataFrame
    fx_rates: DataFrame


def _noop_hook(rows: DataFrame, stage: str) -> DataFrame:
    return rows


def validate_inputs(extracts: Extracts, requester_master: DataFrame) -> None:
    """Stop on an absent extract, a missing column or a key of the wrong type. Starts no job."""
    if absent := [extract.name for extract in EXTRACTS if extract.name not in extracts]:
        raise checks.InputError(f"no table given for {', '.join(absent)}")
    checks.require_columns(
        requester_master, ["user_id", "list_pos"], "requester_master"
    )
    for extract in EXTRACTS:
        table = extracts[extract.name]
        order = [] if extract in UNORDERED_EXTRACTS else ["src_row"]
        checks.require_columns(table, [*order, *extract.columns], extract.name)
        keys = {
            c: t
            for c, t in extract.types.items()
            if c in _JOIN_KEYS or c in extract.key
        }
        checks.require_key_types(table, keys, extract.name)


def build_procurement_report(
    extracts: Extracts, requester_master: DataFrame, settings: ReportSettings
) -> DataFrame:
    """The 60-column report over the nine extracts, given by name.

    Its parts are stored at once; joining them is left to whoever reads the result. Where a lookup
    repeats a key its first row counts, so no lookup adds or drops a line.
    """
    validate_inputs(extracts, requester_master)
    parts = build_parts_from_extracts(extracts, requester_master, settings)
    return select_report_columns(build_enriched_lines(parts, settings))


def build_parts_from_extracts(
    extracts: Extracts,
    requester_master: DataFrame,
    settings: ReportSettings,
    observe: StageHook = _noop_hook,
    store: StageHook = materialize,
) -> ReportParts:
    """Reduce the extracts and store the report's parts. Each extract is deduplicated once."""
    reduced = ReducedExtracts(
        prepare.requisition_lines(extracts["requisitions"], _LINE_COLUMNS),
        prepare.order_lines(extracts["po_lines"], lines.ORDER_COLUMNS),
        postings.document_state(postings.documents(extracts["postings"])),
        postings.get_latest_charges(
            postings.get_charges(extracts["postings"]), "work_order"
        ),
    )

    def matches() -> DataFrame:
        named_in = [extracts["requisitions"]]
        return requesters.match_requesters(
            named_in, requester_master, settings.match_threshold
        )

    return materialize_parts(reduced, matches, extracts, settings, observe, store)


def materialize_parts(
    reduced: ReducedExtracts,
    matches: Callable[[], DataFrame],
    extracts: Extracts,
    settings: ReportSettings,
    observe: StageHook = _noop_hook,
    store: StageHook = materialize,
) -> ReportParts:
    """Work out and store the parts side by side.

    Lines and orders are needed twice. The other lookups are stored so that their true size is known
    when the joins are planned, and no line is shuffled to meet a lookup that turns out small.
    """

    def requested() -> DataFrame:
        return observe(reduced.requisition_lines.select(*_LINE_COLUMNS), FIRST_STAGE)

    def orders() -> DataFrame:
        links = postings.build_work_order_links(
            reduced.latest_charges, extracts["work_orders"]
        )
        posted = lines.build_posting_lookup(reduced.document_state, links)
        return lines.build_order_lookup(reduced.order_lines, posted)

    def materials() -> DataFrame:
        lists = extracts["idle_stock"], extracts["critical_parts"]
        others = stock.build_free_stock_lookup(
            extracts["stock"]
        ), stock.build_last_movement_lookup(extracts["movements"])
        return stock.material_facts(
            *lists, settings.as_of, *others, policy=settings.policy
        )

    def stored(part: Callable[[], DataFrame]) -> DataFrame:
        return store(part(), "report-part")

    fx_rates = extracts["fx_rates"]
    steps = (partial(stored, part) for part in (requested, matches, materials, orders))
    return ReportParts(*run_concurrently(fx_rates.sparkSession, *steps), fx_rates)


def build_enriched_lines(
    parts: ReportParts, settings: ReportSettings, observe: StageHook = _noop_hook
) -> DataFrame:
    """Requisition lines with all facts and rules, before the report picks its columns.

    Every lookup that is too large to broadcast shuffles the lines. So they stay narrow for as long
    as they can: labels, orders and postings come last. ``observe`` sees the lines at named stages.
    """

    def with_orders(rows: DataFrame) -> DataFrame:
        return lookup_join(prepare.with_line_labels(rows), parts.orders, "order_ref")

    unit_prices = pricing.get_latest_unit_prices(
        with_orders(parts.requested), parts.fx_rates
    )
    return (
        parts.requested.transform(requesters.with_corrected_requester, parts.matches)
        .transform(lines.with_unit_price, unit_prices)
        .transform(observe, "after_unit_prices")
        .transform(lines.with_material_facts, parts.materials)
        .transform(with_orders)
        .transform(observe, "before_rates")
        .transform(pricing.with_dollar_price, parts.fx_rates)
        .transform(observe, "after_rates")
        .transform(prepare.with_order_labels)
        .transform(observe, JOINED_STAGE)
        .transform(with_statuses, settings.as_of)
        .withColumn("pickup_cost", rules.pickup_cost())
        .transform(prepare.with_published_keys)
    )


def with_statuses(joined: DataFrame, as_of: date) -> DataFrame:
    """Apply every rule whose outcome a posting can change."""
    return lines.with_delays(
        lines.with_commitment(lines.with_document_status(joined)), as_of
    )


def select_report_columns(enriched: DataFrame) -> DataFrame:
    """The report's columns, in order."""
    return enriched.selectExpr(*REPORT_HEADERS)
