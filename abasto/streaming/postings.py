"""Order line statuses and daily counts computed from a stream of postings.

Postings can arrive months late and must still be counted, so these jobs use no watermarks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, unhex
from pyspark.sql.streaming import StreamingQuery

from abasto.extracts import POSTINGS
from abasto.functions import codes, rules
from abasto.operators.dedupe import latest_per_key
from abasto.plans import prepare
from abasto.session import materialize, run_concurrently
from abasto.sources.keyed_table import KeyedTable
from abasto.sources.store import VersionedFolder, parts_of, write_partitioned
from abasto.sources.tables import SCHEMAS
from abasto.streaming import runner

# Maps each daily count to the date column that must be non-null for a posting to be counted.
_DAILY_COUNTS = {
    "n_postings": "entered_at",
    "n_receipts": "receipt_date",
    "n_invoices": "invoice_date",
    "n_posted": "posting_date",
}
_ENTRY_MONTH = "100 * year(entry_date) + month(entry_date)"


class PostingStatus:
    """Maintains the invoice and receipt status of each order line.

    Runs the batch aggregation as a stateful streaming query. Spark keeps one small state row per
    order line, and each micro-batch upserts only the lines it updates.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.output = output
        self._table = KeyedTable(spark, f"{output}/status", "order_ref")

    def start(self, postings: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query on a stream of postings, ignoring those without an order number."""
        columns = (
            "order_ref",
            *prepare.ORDER_KEY,
            "src_row",
            "posting_date",
            "invoice_date",
        )
        keyed_postings = prepare.normalize_keys(
            postings.filter("po_no IS NOT NULL")
        ).selectExpr(*columns, "receipt_date")
        aggregates = expr("max(receipt_date) AS last_receipt"), expr(
            "count(*) AS n_postings"
        )
        status = latest_per_key(
            keyed_postings, ["order_ref"], "posting_date", *aggregates
        ).select(
            *columns,
            rules.invoice_status().alias("invoice_status"),
            "last_receipt",
            rules.receipt_status("last_receipt").alias("receipt_status"),
            "n_postings",
        )
        return runner.start(
            runner.for_each_batch(status, self._apply), self.output, every
        )

    def read(self) -> DataFrame:
        """Return the current status of each order line."""
        return self._table.read().drop("order_ref")

    def _apply(self, updates: DataFrame, batch_no: int) -> None:
        if batch_no > self._table.version():
            self._table.upsert(updates, batch_no)
        else:
            # Spark only commits the state of a replayed batch once all its rows are consumed.
            updates.write.format("noop").mode("append").save()


class DailyPostings:
    """Counts distinct postings, receipts, invoices and ledger entries per entry date.

    Duplicates can arrive at any time, so fingerprints are retained indefinitely. They are stored
    in a table instead of Spark's deduplication state, which would grow unbounded and shuffle all
    duplicates of a posting to one task. The table is partitioned by month, and each micro-batch
    reads only the months it contains. New fingerprints and updated counts are committed atomically.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.output = output
        self._batches = VersionedFolder(spark, f"{output}/batches")

    def start(self, postings: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query on a stream of postings."""
        return runner.start(
            runner.for_each_batch(postings, self._apply), self.output, every
        )

    def read(self) -> DataFrame:
        """Return the current counts, one row per entry date."""
        schema = ", ".join(
            ["entry_date date", *(f"{name} bigint" for name in _DAILY_COUNTS)]
        )
        return self.spark.read.schema(schema).parquet(
            f"{self._batches.current()}/counts"
        )

    def quarantine(self) -> DataFrame:
        """Return the postings quarantined for having no entry timestamp."""
        return self._batches.read_all("quarantine", SCHEMAS["postings"])

    def _apply(self, postings: DataFrame, batch_no: int) -> None:
        if batch_no in self._batches.versions():
            return
        with self._batches.new_version(batch_no) as path:
            run_concurrently(
                self.spark,
                lambda: postings.filter("entered_at IS NULL").write.parquet(
                    f"{path}/quarantine"
                ),
                lambda: self._count(
                    postings.filter("entered_at IS NOT NULL"), path, batch_no == 0
                ),
            )

    def _count(self, postings: DataFrame, path: str, is_first_batch: bool) -> None:
        entries = postings.select(
            expr("date(entered_at) AS entry_date"),
            unhex(codes.hash_key(*POSTINGS.columns)).alias("fingerprint"),
            *(
                expr(f"bigint({date_col} IS NOT NULL) AS {name}")
                for name, date_col in _DAILY_COUNTS.items()
            ),
        )
        new_entries = materialize(entries.distinct(), "fingerprints")
        if not is_first_batch:
            new_entries = materialize(self._unseen(new_entries), "fingerprints")
        write_partitioned(new_entries, f"{path}/seen", expr(_ENTRY_MONTH))
        counts = new_entries.drop("fingerprint")
        if not is_first_batch:
            counts = counts.unionByName(self.read())
        sums = (expr(f"sum({name}) AS {name}") for name in _DAILY_COUNTS)
        counts.groupBy("entry_date").agg(*sums).write.parquet(f"{path}/counts")

    def _unseen(self, entries: DataFrame) -> DataFrame:
        months = parts_of(entries, expr(_ENTRY_MONTH))
        history = self._batches.read_parts("seen", entries.schema, months)
        # Semi-join first so a small batch can be broadcast and the history is not shuffled.
        duplicates = history.join(entries, "fingerprint", "left_semi")
        return entries.join(duplicates, "fingerprint", "left_anti")
