"""Build the eleven side tables published with the report as Parquet and CSV."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr, lit, upper, when

from abasto import extracts as erp
from abasto.functions import codes
from abasto.functions.sqltext import literal
from abasto.operators.lookups import union_all
from abasto.plans import postings, prepare, requesters, stock
from abasto.plans.report import (
    REPORT_HEADERS,
    Extracts,
    ReducedExtracts,
    ReportSettings,
)
from abasto.session import run_concurrently
from abasto.sources import csv_files
from abasto.sources.store import VersionedFolder

IDLE_REPORT_NAME = "inmovilizados"
EXTRACTS_WITH_REQUESTER = ("requisitions", "po_lines", "postings")


def _headers(
    extract: erp.ExtractSpec, *report_columns: str, **extra_headers: str
) -> dict[str, str]:
    headers = dict(zip(extract.columns, extract.headers))
    if extract.name in EXTRACTS_WITH_REQUESTER:
        headers["po_key"] = REPORT_HEADERS["po_key"]
        headers["requester_corrected"] = f"{headers['requester']} Corregido"
    return (
        headers
        | extra_headers
        | {column: REPORT_HEADERS[column] for column in report_columns}
    )


# Published table names, mapped to the Spanish header of each exported column.
SIDE_TABLE_HEADERS = {
    "ME5A": _headers(erp.REQUISITIONS, "req_key"),
    "ZMM621_fechaAprobacion": _headers(erp.POSTINGS),
    "IW38": _headers(erp.WORK_ORDERS),
    "ME2N_OC": _headers(erp.PO_LINES),
    "ZMB52": _headers(erp.STOCK),
    "MCBE": _headers(erp.MOVEMENTS),
    IDLE_REPORT_NAME: _headers(
        erp.IDLE_STOCK,
        "idle_status",
        computed_type="Tipo de repuesto",
        idle_days="Dias Inmovilizados",
        deduction="Deducción",
        balance="SALDO",
    ),
    "criticos": _headers(erp.CRITICAL_PARTS),
    "ZMM621_OCompras": _headers(erp.POSTINGS, "invoice_status"),
    "ZMM621_OMant": _headers(erp.POSTINGS, "work_order"),
    "ZMM621_HES_HEM": _headers(erp.POSTINGS, "receipt_status"),
}


def build_side_tables(
    extracts: Extracts, matches: DataFrame, settings: ReportSettings
) -> dict[str, DataFrame]:
    """Return the side tables by name. ``matches`` must cover all ``EXTRACTS_WITH_REQUESTER``."""

    def with_requester_and_keys(df: DataFrame) -> DataFrame:
        packed_df = df.drop("order_ref").selectExpr(
            "struct(*) AS row", "upper(requester) AS requester"
        )
        corrected_df = requesters.with_corrected_requester(packed_df, matches)
        return prepare.with_published_keys(
            corrected_df.select("row.*", "requester_corrected")
        )

    requisitions = extracts["requisitions"]
    po_lines = extracts["po_lines"]
    return {
        "ME5A": with_requester_and_keys(
            prepare.requisition_lines(requisitions, requisitions.columns)
        ),
        "ZMM621_fechaAprobacion": with_requester_and_keys(
            prepare.normalize_codes(extracts["postings"])
        ),
        "IW38": prepare.normalize_codes(extracts["work_orders"]),
        "ME2N_OC": with_requester_and_keys(
            prepare.order_lines(po_lines, po_lines.columns)
        ),
        "ZMB52": stock.stock_by_material(extracts["stock"]),
        "MCBE": prepare.normalize_codes(extracts["movements"]),
        IDLE_REPORT_NAME: stock.build_idle_stock_report(
            extracts["idle_stock"],
            extracts["critical_parts"],
            settings.as_of,
            settings.policy,
        ),
        "criticos": prepare.normalize_codes(extracts["critical_parts"]),
        "ZMM621_OCompras": with_requester_and_keys(
            postings.get_latest_postings(extracts["postings"])
        ),
        "ZMM621_OMant": with_requester_and_keys(
            postings.get_latest_per_work_order(extracts["postings"])
        ),
        "ZMM621_HES_HEM": with_requester_and_keys(
            postings.get_latest_receipts(extracts["postings"])
        ),
    }


def derive_reduced_extracts(side_tables: Mapping[str, DataFrame]) -> ReducedExtracts:
    """Derive the reduced extracts from the written side tables to avoid rescanning the sources."""
    derived_columns = ("requester_corrected", "req_key", "po_key")
    latest_postings = postings.documents(side_tables["ZMM621_OCompras"]).drop(
        "last_receipt"
    )
    receipts = postings.documents(side_tables["ZMM621_HES_HEM"]).select(
        "order_ref", "last_receipt"
    )
    return ReducedExtracts(
        prepare.normalize_keys(side_tables["ME5A"].drop(*derived_columns)),
        prepare.normalize_keys(side_tables["ME2N_OC"]),
        latest_postings.join(receipts, "order_ref", "left"),
        postings.get_charges(side_tables["ZMM621_OMant"]),
    )


def export_side_tables_csv(
    tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write a folder of CSV files with Spanish headers per side table, and read each back."""
    spark = tables[IDLE_REPORT_NAME].sparkSession

    def export_table(name: str, folder: str) -> DataFrame:
        df = tables[name].select(*SIDE_TABLE_HEADERS[name])
        if "requester" in df.columns:
            df = df.withColumn("requester", upper("requester"))
        csv_files.write_csv(df, f"{folder}/{name}", SIDE_TABLE_HEADERS[name])
        return csv_files.read_csv(spark, f"{folder}/{name}", df.schema)

    with VersionedFolder(spark, output_dir).new_version() as path:
        tasks = (partial(export_table, name, path) for name in SIDE_TABLE_HEADERS)
        return dict(zip(SIDE_TABLE_HEADERS, run_concurrently(spark, *tasks)))


def compute_control_totals(exported_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, non-null and distinct counts per table and header, and sum decimal columns.

    To keep the shuffle small, each distinct value carries only its column index and count. Names
    are resolved and amounts are cast afterwards.
    """
    fields = [
        (name, *field) for name, df in exported_tables.items() for field in df.dtypes
    ]

    def unpivot_table(name: str, df: DataFrame) -> DataFrame:
        stack_args = [
            f"{i}, string({field[1]})"
            for i, field in enumerate(fields)
            if field[0] == name
        ]
        counted_df = df.withColumns({**_compact_key_columns(df), "n": lit(1)})
        placeholder_row = df.sparkSession.sql("SELECT 0 AS n")
        return union_all([counted_df, placeholder_row]).selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (field, value)", "n"
        )

    datasets = literal([name for name, _, _ in fields])
    headers = literal([SIDE_TABLE_HEADERS[name][column] for name, column, _ in fields])
    is_amount = literal([dtype.startswith("decimal") for _, _, dtype in fields])
    return (
        union_all(unpivot_table(name, df) for name, df in exported_tables.items())
        .groupBy("field", "value")
        .agg(expr("sum(n) AS n"))
        .groupBy("field")
        .agg(
            expr("sum(n) AS n_rows"),
            expr("sum(IF(value IS NULL, 0, n)) AS n_filled"),
            expr("count(value) AS n_distinct"),
            expr(
                f"sum(n * CAST(IF({is_amount}[field], value, NULL) AS decimal(38,3))) AS total"
            ),
        )
        .selectExpr(f"{datasets}[field] AS dataset", f"{headers}[field] AS header", "*")
        .drop("field")
    )


def _compact_key_columns(df: DataFrame) -> dict[str, Column]:
    """Return short substitutes for the hashed keys that are equal exactly when the keys are.

    A key that matches the hash of its source columns is replaced by their serialized values. Any
    other key is kept and prefixed with ``#``.
    """
    item_column = "req_po_item" if "req_po_item" in df.columns else "po_item"
    source_columns = {
        "req_key": ("req_no", "material", "req_item"),
        "po_key": ("po_no", "material", item_column),
    }
    return {
        key: when(
            col(key) == codes.hash_key(*columns), codes.serialize_key(*columns)
        ).otherwise(concat(lit("#"), key))
        for key, columns in source_columns.items()
        if {key, *columns} <= set(df.columns)
    }
