"""Clean extracts: normalize codes, deduplicate lines and add the order line join key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, upper

from abasto.extracts import REQUISITIONS
from abasto.functions import codes, rules
from abasto.operators.dedupe import first_per_key

CODE_COLUMNS = ("material", "work_order")
ORDER_KEY = ("po_no", "material", "po_item")


def normalize_codes(df: DataFrame) -> DataFrame:
    """Convert material and work-order codes to their canonical form."""
    code_columns = [column for column in CODE_COLUMNS if column in df.columns]
    return df.withColumns(
        {column: codes.normalize_code(column) for column in code_columns}
    )


def normalize_keys(df: DataFrame) -> DataFrame:
    """Normalize codes, upper-case the requester and add the ``order_ref`` join key.

    Accepts requisitions, orders or postings.
    """
    columns = {"requester": upper("requester")} if "requester" in df.columns else {}
    columns["order_ref"] = codes.order_ref(_order_item_column(df))
    return normalize_codes(df).withColumns(columns)


def with_published_keys(rows: DataFrame) -> DataFrame:
    """Add the hashed ``po_key`` to normalized rows, and ``req_key`` if they are requisitions."""
    keys = {"req_key": codes.req_key()} if "req_no" in rows.columns else {}
    return rows.withColumns({**keys, "po_key": codes.po_key(_order_item_column(rows))})


def requisition_lines(
    requisitions: DataFrame, required_columns: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate requisitions to the first row per item, adding labels and the ``n_rows`` count.

    This is the grain of the report. Deleted lines are kept. Passing the columns that are certain to
    be used as ``required_columns`` reduces the shuffle size without changing the result.
    """
    n_rows = expr("count(*) AS n_rows")
    lines = first_per_key(
        normalize_codes(requisitions),
        REQUISITIONS.key,
        n_rows,
        together=required_columns,
    )
    return with_line_labels(lines.withColumn("requester", upper("requester")))


def with_line_labels(lines: DataFrame) -> DataFrame:
    """Add ``line_type``, ``req_deleted`` and ``order_ref`` to normalized requisition rows."""
    return lines.withColumns(
        {
            "line_type": rules.line_type(),
            "req_deleted": rules.req_deleted(),
            "order_ref": codes.order_ref("req_po_item"),
        }
    )


def order_lines(po_lines: DataFrame, required_columns: Sequence[str] = ()) -> DataFrame:
    """Deduplicate to the first row per order line and add status labels.

    Rows without an order number are dropped. See :func:`requisition_lines` for ``required_columns``.
    """
    normalized_df = normalize_keys(po_lines.filter("po_no IS NOT NULL"))
    return with_order_labels(
        first_per_key(normalized_df, ["order_ref"], together=required_columns)
    )


def filter_active_order_lines(po_lines: DataFrame) -> DataFrame:
    """Return the deduplicated order lines that are not deleted."""
    return order_lines(po_lines).filter("po_deleted = ''")


def with_order_labels(rows: DataFrame) -> DataFrame:
    """Add ``po_deleted`` and ``delivery_status``. Rows without order data are marked pending."""
    return rows.withColumns(
        {"po_deleted": rules.po_deleted(), "delivery_status": rules.delivery_status()}
    )


def deduplicate_by_code(df: DataFrame, code_column: str) -> DataFrame:
    """Return the first row per normalized, non-null ``code_column``, for use as a lookup."""
    return first_per_key(normalize_codes(df), [code_column]).filter(
        f"{code_column} IS NOT NULL"
    )


def _order_item_column(rows: DataFrame) -> str:
    return "req_po_item" if "req_po_item" in rows.columns else "po_item"
