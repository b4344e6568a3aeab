"""The nine ERP extracts: their columns, sheet headers, sheet layouts and business keys."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

MONEY = "decimal(18,2)"
QUANTITY = "decimal(18,3)"
RATE = "decimal(18,6)"

# Other spellings under which the ERP exports some headers.
HEADER_ALIASES = {
    "SOLICITANTE": "Solicitante",
    "Indicador de Liberación": "Indicador liberación",
    "ESTRATÉGIA DE LIBERACIÓN": "Estrategia liberac.",
    "Numero de orden": "Orden de mantenimiento",
}


class Field(NamedTuple):
    """A column of an extract and the exact header that it has in sheets."""

    name: str
    type: str
    header: str


@dataclass(frozen=True)
class SheetLayout:
    """Where a sheet keeps its table. Rows count from 1; ignored columns start at column A."""

    header_row: int = 1
    first_data_row: int = 2
    ignored_columns: int = 0


@dataclass(frozen=True)
class ExtractSpec:
    """One kind of extract.

    ``key`` should identify a row. A row has no key if a key column is null, except for those in
    ``optional_key_parts``, where null is a value like any other: a service has no material.
    """

    name: str
    fields: tuple[Field, ...]
    layout: SheetLayout = SheetLayout()
    key: tuple[str, ...] = ()
    optional_key_parts: tuple[str, ...] = ()
    uses_aliases: bool = True

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def headers(self) -> list[str]:
        return [field.header for field in self.fields]

    @property
    def types(self) -> dict[str, str]:
        return {field.name: field.type for field in self.fields}

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


REQUISITIONS = ExtractSpec(
    "requisitions",
    (
        Field("req_no", "bigint", "Solicitud de pedido"),
        Field("req_item", "int", "Pos.solicitud pedido"),
        Field("material", "string", "Material"),
        Field("po_no", "bigint", "Pedido"),
        Field("req_po_item", "int", "Posición de pedido"),
        Field("requester", "string", "Solicitante"),
        Field("req_deletion_flag", "string", "Indicador de borrado"),
        Field("req_release_indicator", "string", "Indicador liberación"),
        Field("req_date", "date", "Fecha de solicitud"),
        Field("unit", "string", "Unidad de medida"),
        Field("requested_qty", QUANTITY, "Cantidad solicitada"),
        Field("description", "string", "Texto breve"),
    ),
    key=("req_no", "material", "req_item"),
    optional_key_parts=("req_no", "material", "req_item"),
)

POSTINGS = ExtractSpec(
    "postings",
    (
        Field("po_no", "bigint", "Nro Pedido"),
        Field("material", "string", "Material"),
        Field("po_item", "int", "Pos. Pedido"),
        Field("work_order", "string", "Orden de mantenimiento"),
        Field("requester", "string", "Solicitante de la solicitud pedido"),
        Field("entered_at", "timestamp_ntz", "Fecha de registro"),
        Field("posting_date", "date", "Fecha contable"),
        Field("receipt_date", "date", "Fecha de registro.1"),
        Field("invoice_date", "date", "Fecha Doc. Fact."),
        Field("approval_date", "date", "Fecha de aprobación de la orden de compr"),
        Field("payment_terms", "string", "Condición de pago del pedido"),
        Field("req_net_value", MONEY, "Valor net. Solped"),
        Field("asset_no", "string", "Numero de activo"),
    ),
)

PO_LINES = ExtractSpec(
    "po_lines",
    (
        Field("po_no", "bigint", "Documento compras"),
        Field("material", "string", "Material"),
        Field("po_item", "int", "Posición"),
        Field("requester", "string", "Solicitante"),
        Field("supplier", "string", "Proveedor/Centro suministrador"),
        Field("release_strategy", "int", "Estrategia liberac."),
        Field("release_state", "string", "Estado liberación"),
        Field("po_release_indicator", "string", "Ind.liberación"),
        Field("po_deletion_flag", "string", "Indicador de borrado"),
        Field("po_date", "date", "Fecha documento"),
        Field("ordered_qty", QUANTITY, "Cantidad de pedido"),
        Field("open_qty", QUANTITY, "Por entregar (cantidad)"),
        Field("open_value", MONEY, "Por entregar (valor)"),
        Field("net_price", MONEY, "Precio neto"),
        Field("currency", "string", "Moneda"),
    ),
    key=("po_no", "material", "po_item"),
    optional_key_parts=("material", "po_item"),
)

WORK_ORDERS = ExtractSpec(
    "work_orders",
    (
        Field("work_order", "string", "Orden"),
        Field("work_center", "string", "Pto.tbjo.responsable"),
        Field("location_name", "string", "Denominación de la ubicación técnica"),
        Field("object_name", "string", "Denominación de objeto técnico"),
        Field("equipment", "string", "Equipo"),
    ),
    key=("work_order",),
)

STOCK = ExtractSpec(
    "stock",
    (
        Field("material", "string", "Material"),
        Field("free_qty", QUANTITY, "Libre utilización"),
        Field("free_value", MONEY, "Valor libre util."),
    ),
)

MOVEMENTS = ExtractSpec(
    "movements",
    (
        Field("material", "string", "Material"),
        Field("last_issue", "date", "Últ.salida"),
        Field("last_consumption", "date", "Últ.cons."),
        Field("last_movement", "date", " Últ.mov."),
    ),
    layout=SheetLayout(header_row=3, first_data_row=6, ignored_columns=1),
    key=("material",),
)

CRITICAL_PARTS = ExtractSpec(
    "critical_parts",
    (Field("material", "string", "Código SAP."),),
    uses_aliases=False,
)

IDLE_STOCK = ExtractSpec(
    "idle_stock",
    (
        Field("material", "string", "Material"),
        Field("description", "string", "Descripcion"),
        Field("stock_value", MONEY, "Valor stock"),
        Field("currency", "string", "Moneda"),
        Field("stock_qty", QUANTITY, "Stock"),
        Field("area", "string", "AREA"),
        Field("ordered_by", "string", "PEDIDO POR"),
        Field("responsible", "string", "RESPONSABLE"),
        Field("notes", "string", "OBSERVACIONES"),
        Field("unit", "string", "Und"),
        Field("last_receipt", "date", "Últ.entr."),
        Field("last_movement", "date", " Últ.mov."),
        Field("declared_type", "string", "Tipo de Repuesto"),
    ),
    layout=SheetLayout(header_row=3, first_data_row=4),
    key=("material",),
    uses_aliases=False,
)

FX_RATES = ExtractSpec(
    "fx_rates",
    (
        Field("rate_year", "int", "Año"),
        Field("rate_month", "int", "Mes"),
        Field("pen_per_usd", RATE, "Tipo_Cambio_PEN"),
        Field("eur_per_usd", RATE, "Tipo_Cambio_EUR"),
    ),
    key=("rate_year", "rate_month"),
    uses_aliases=False,
)

EXTRACTS = (
    REQUISITIONS,
    POSTINGS,
    PO_LINES,
    WORK_ORDERS,
    STOCK,
    MOVEMENTS,
    CRITICAL_PARTS,
    IDLE_STOCK,
    FX_RATES,
)
EXTRACT_NAMES = tuple(extract.name for extract in EXTRACTS)
KEYED_EXTRACTS = tuple(extract for extract in EXTRACTS if extract.key)
