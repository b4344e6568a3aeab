"""Streaming alerts for incoming requisitions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from abasto.extracts import QUANTITY
from abasto.functions import rules
from abasto.functions.write_down import IDLE
from abasto.operators.lookups import lookup_join
from abasto.plans import prepare
from abasto.plans.stock import build_free_stock_lookup, material_facts
from abasto.session import materialize
from abasto.streaming import runner

_SCHEMA = (
    f"src_row bigint, req_no bigint, material string, requested_qty {QUANTITY}, "
    "free_qty decimal(38,3), alert string"
)


class RequisitionAlerts:
    """Flags requisitions for materials that are critical and out of stock, idle, or in stock.

    The stock lookup is materialized once per start. The job is stateless, and the commit log of
    Spark's file sink guarantees exactly-once output.
    """

    def __init__(
        self,
        stock: DataFrame,
        idle_stock: DataFrame,
        critical_parts: DataFrame,
        as_of: date,
        output: str,
    ) -> None:
        self.output = output
        self._facts = material_facts(
            idle_stock, critical_parts, as_of, build_free_stock_lookup(stock)
        ).select("material", "free_qty", "is_critical", "idle_status")

    def start(
        self, requisitions: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of requisitions, ignoring deleted ones."""
        active_requisitions = prepare.normalize_codes(
            requisitions.filter(rules.req_deleted() == "")
        )
        stock_lookup = materialize(self._facts, "stock-facts")
        alerts = lookup_join(active_requisitions, stock_lookup, "material").selectExpr(
            "src_row",
            "req_no",
            "material",
            "requested_qty",
            "coalesce(free_qty, 0) AS free_qty",
            f"""CASE
                WHEN is_critical AND coalesce(free_qty, 0) <= 0 THEN 'critical_stockout'
                WHEN idle_status = '{IDLE}' THEN 'idle'
                WHEN requested_qty > 0 AND requested_qty <= free_qty THEN 'in_stock'
            END AS alert""",
        )
        writer = alerts.filter("alert IS NOT NULL").writeStream.format("parquet")
        return runner.start(
            writer.option("path", f"{self.output}/alerts"), self.output, every
        )

    def read(self) -> DataFrame:
        """Return all alerts written so far."""
        return self._facts.sparkSession.read.schema(_SCHEMA).parquet(
            f"{self.output}/alerts"
        )
