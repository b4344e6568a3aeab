"""Confirm deliveries by joining a stream of orders with a stream of postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from abasto.operators.lookups import union_all
from abasto.operators.tiles import tiled_join
from abasto.plans import prepare
from abasto.session import materialize
from abasto.sources.store import VersionedFolder, parts_of, write_partitioned
from abasto.streaming import runner

_SCHEMA = (
    "order_row bigint, posting_row bigint, po_no bigint, supplier string, lead_days int"
)


class OrderReceipts:
    """Joins each order row to the receipts for its line dated up to ``max_days`` after the order.

    Either side can arrive first and arbitrarily late, so state can never be evicted. Both sides
    are therefore stored in a table instead of stream-stream join state, where a blanket order's
    postings would skew a single partition. The table is partitioned into periods sized by
    ``max_days``, and each micro-batch reads only its own and adjacent periods. A tiled join
    spreads lines with many matches across tasks.
    """

    def __init__(self, spark: SparkSession, output: str, max_days: int = 60) -> None:
        self.output = output
        self.max_days = int(max_days)
        self._batches = VersionedFolder(spark, f"{output}/batches")

    def start(
        self, po_lines: DataFrame, postings: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of order rows and a stream of postings."""
        orders = prepare.normalize_keys(
            po_lines.dropna(subset=["po_no", "po_date"])
        ).selectExpr(
            "order_ref",
            "unix_date(po_date) AS day",
            "src_row AS order_row",
            "po_no",
            "supplier",
        )
        receipts = prepare.normalize_keys(
            postings.dropna(subset=["po_no", "receipt_date"])
        ).selectExpr(
            "order_ref", "unix_date(receipt_date) AS day", "src_row AS posting_row"
        )
        events = union_all([orders, receipts])
        return runner.start(
            runner.for_each_batch(events, self._apply), self.output, every
        )

    def read(self) -> DataFrame:
        """Return all order-receipt matches found so far."""
        return self._batches.read_all("matches", _SCHEMA)

    def _apply(self, events: DataFrame, batch_no: int) -> None:
        if batch_no in self._batches.versions():
            return
        with self._batches.new_version(batch_no) as path:
            new_events = materialize(events, "events")
            period_col = expr(self._period("day"))
            write_partitioned(new_events, f"{path}/events", period_col)
            periods = {
                period + offset
                for period in parts_of(new_events, period_col)
                for offset in (-1, 0, 1)
            }
            history = self._batches.read_parts("events", new_events.schema, periods)
            existing_events = history.join(
                new_events.select("order_ref").distinct(), "order_ref", "left_semi"
            )
            self._matches(new_events, existing_events).write.parquet(f"{path}/matches")

    def _matches(self, new_events: DataFrame, existing_events: DataFrame) -> DataFrame:
        """Match new orders to all receipts, and existing orders to new receipts, in one join.

        The join key includes the period so that an existing order is not compared with every
        receipt for its line.
        """
        events = new_events.withColumn("is_new", lit(True)).unionByName(
            existing_events.withColumn("is_new", lit(False))
        )
        periods_sql = (
            f"sequence({self._period('day')}, {self._period(f'day + {self.max_days}')})"
        )
        join_key_sql = "concat_ws('/', order_is_new, period, order_ref) AS meeting"
        orders = (
            events.filter("order_row IS NOT NULL")
            .selectExpr(
                "*", f"explode({periods_sql}) AS period", "is_new AS order_is_new"
            )
            .selectExpr(join_key_sql, "order_row", "po_no", "supplier", "day")
        )
        order_is_new_sql = (
            "explode(IF(is_new, array(true, false), array(true))) AS order_is_new"
        )
        receipts = (
            events.filter("posting_row IS NOT NULL")
            .selectExpr("*", f"{self._period('day')} AS period", order_is_new_sql)
            .selectExpr(join_key_sql, "posting_row", "day AS receipt_day")
        )
        return (
            tiled_join(orders, receipts, "meeting")
            .selectExpr(
                "order_row",
                "posting_row",
                "po_no",
                "supplier",
                "receipt_day - day AS lead_days",
            )
            .filter(f"lead_days BETWEEN 0 AND {self.max_days}")
        )

    def _period(self, day_sql: str) -> str:
        return f"floor(({day_sql}) / {self.max_days + 1})"
