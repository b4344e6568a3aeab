"""Upsert follow-up order sheets into the stored order lines and track the resulting changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct

from abasto.extracts import PO_LINES
from abasto.operators.dedupe import last_per_key
from abasto.operators.lookups import lookup_join, union_all
from abasto.operators.ordering import scan_in_order
from abasto.plans import lines, prepare
from abasto.plans.postings import documents
from abasto.plans.stock import build_free_stock_lookup
from abasto.sources import sheets
from abasto.sources.keyed_table import KeyedTable
from abasto.sources.store import VersionedFolder, write_datasets

_ARRIVAL_ORDER = ("file_id", "sheet_row")
_STATUS_COLUMNS = ("po_deleted", "delivery_status", "pending_approver", "commitment")
_STATUS_INPUT_COLUMNS = (
    "release_strategy",
    "release_state",
    "po_deletion_flag",
    "open_qty",
)


class OrderBook:
    """A persisted table of order lines, updated by upserts from follow-up sheets.

    Each row stores its source ``file_id`` and ``sheet_row`` and is only overwritten by a later one,
    so merges are idempotent and can run in any order. Lines are never deleted.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._quarantine = VersionedFolder(spark, f"{root}/quarantine")
        self._table = KeyedTable(spark, f"{root}/order_lines", "order_ref")

    def start(self, po_lines: DataFrame) -> None:
        """Write the initial snapshot, unless an earlier run has already done so."""
        initial_df = prepare.order_lines(po_lines).selectExpr(
            "order_ref",
            *PO_LINES.columns,
            *(f"bigint(NULL) AS {column}" for column in _ARRIVAL_ORDER),
            "'kept' AS outcome",
        )
        self._table.upsert(initial_df, version=0)

    def merge(self, sheet_rows: DataFrame) -> None:
        """Upsert whole order lines, and quarantine invalid sheets and rows."""
        parsed_df = sheets.parse_typed_rows(sheet_rows, PO_LINES)
        rejected = {
            "rejected_sheets": sheets.rejected_sheets(sheet_rows, [PO_LINES]),
            "rejected_rows": parsed_df.filter("po_no IS NULL"),
        }
        with self._quarantine.new_version() as path:
            write_datasets(self.spark, rejected, path)

        existing_df = self._table.read().selectExpr(
            "order_ref",
            "struct(file_id, sheet_row) AS stored_from",
            "outcome AS stored_outcome",
        )
        outcome_expr = "IF(stored_outcome IN ('kept', 'replaced'), 'replaced', 'inserted') AS outcome"
        self._table.upsert(
            last_per_key(_changes(parsed_df), ["order_ref"], _ARRIVAL_ORDER)
            .join(existing_df, "order_ref", "left")
            .filter(
                "stored_from.file_id IS NULL OR struct(file_id, sheet_row) > stored_from"
            )
            .selectExpr("order_ref", *PO_LINES.columns, *_ARRIVAL_ORDER, outcome_expr)
        )

    def read(self) -> DataFrame:
        """Return the order lines with the ``file_id`` of their last update and their ``outcome``."""
        return self._table.read().drop("order_ref", "sheet_row")

    def rejected_sheets(self) -> DataFrame:
        """Return the sheets rejected by any merge, with the headers they were missing."""
        schema = "file_id bigint, missing array<string>, n_rows bigint"
        return self._quarantine.read_all("rejected_sheets", schema).distinct()

    def rejected_rows(self) -> DataFrame:
        """Return the rows rejected by any merge for having no order number."""
        schema = f"file_id bigint, sheet_row bigint, {PO_LINES.schema}"
        return self._quarantine.read_all("rejected_rows", schema).distinct()


def build_order_line_history(po_lines: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Build the version history (SCD type 2) of each order line.

    A new version starts whenever the release state, deletion flag, open quantity or price changes.
    """
    changes = _changes(sheets.parse_typed_rows(sheet_rows, PO_LINES))
    state_expr = """struct(
        nullif(release_state, '') AS release_state,
        nullif(po_deletion_flag, '') AS po_deletion_flag,
        open_qty,
        net_price
    ) AS state"""
    key = prepare.ORDER_KEY
    initial_df = prepare.order_lines(po_lines).selectExpr(*key, state_expr)
    updates_df = last_per_key(
        changes.selectExpr(*key, *_ARRIVAL_ORDER, state_expr),
        [*key, "file_id"],
        _ARRIVAL_ORDER,
    )
    states = union_all([initial_df, updates_df.drop("sheet_row")])

    lagged_df = scan_in_order(states, key, ["file_id"], previous={"before": "state"})
    versions = scan_in_order(
        lagged_df.filter("state IS DISTINCT FROM before").drop("before"),
        key,
        ["file_id"],
        position="version_no",
        following={"to_file_id": "file_id"},
    )
    return versions.selectExpr(
        *key,
        "int(version_no) AS version_no",
        "state.*",
        "file_id AS from_file_id",
        "to_file_id",
    )


def find_status_changes(
    requisitions: DataFrame,
    po_lines: DataFrame,
    postings: DataFrame,
    stock: DataFrame,
    sheet_rows: DataFrame,
) -> DataFrame:
    """Return the old and new value of each requisition line status changed by follow-up sheets.

    Only lines whose order line has an update are evaluated. The old and new statuses are computed
    in the same row.
    """
    inputs_expr = f"struct({', '.join(_STATUS_INPUT_COLUMNS)})"
    changes = _changes(sheets.parse_typed_rows(sheet_rows, PO_LINES))
    new_df = changes.selectExpr("order_ref", *_ARRIVAL_ORDER, f"{inputs_expr} AS new")
    old_df = prepare.order_lines(po_lines).selectExpr(
        "order_ref", f"{inputs_expr} AS old"
    )
    posting_lookup = (
        documents(postings).groupBy("order_ref").agg(expr("true AS has_posting"))
    )
    changed_orders = (
        last_per_key(new_df, ["order_ref"], _ARRIVAL_ORDER)
        .join(old_df, "order_ref", "left")
        .join(posting_lookup, "order_ref", "left")
    )
    df = lookup_join(
        prepare.requisition_lines(requisitions), changed_orders, "order_ref"
    )
    df = lookup_join(
        df.filter("new IS NOT NULL"), build_free_stock_lookup(stock), "material"
    )
    for side in ("old", "new"):
        labelled_df = prepare.with_order_labels(df.selectExpr("*", f"{side}.*"))
        df = lines.with_commitment(labelled_df).withColumn(
            side, struct(*_STATUS_COLUMNS)
        )
        df = df.drop(*_STATUS_INPUT_COLUMNS)
    stack_args = ", ".join(
        f"'{status}', old.{status}, new.{status}" for status in _STATUS_COLUMNS
    )
    return df.selectExpr(
        "src_row",
        f"stack({len(_STATUS_COLUMNS)}, {stack_args}) AS (status_name, old_value, new_value)",
    ).filter("old_value IS DISTINCT FROM new_value")


def _changes(parsed_df: DataFrame) -> DataFrame:
    return prepare.normalize_keys(parsed_df.filter("po_no IS NOT NULL"))
