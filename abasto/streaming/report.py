"""Incrementally update the procurement report from a stream of postings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit, monotonically_increasing_id
from pyspark.sql.streaming import StreamingQuery

from abasto.extracts import WORK_ORDERS
from abasto.operators.dedupe import latest_per_key
from abasto.operators.lookups import lookup_join, union_all
from abasto.plans import lines, postings, prepare, report
from abasto.plans.report import Extracts, ReportSettings
from abasto.session import materialize, run_concurrently
from abasto.sources.keyed_table import KeyedTable, compute_range_bucket
from abasto.sources.store import VersionedFolder, publish_dataset, read_published
from abasto.sources.tables import SCHEMAS
from abasto.streaming import runner

# For batches with up to this many rows, the keys are broadcast to filter the stored tables.
MAX_BROADCAST_ROWS = 100_000

# Columns a posting can change: those it supplies, and those derived by business rules.
_POSTING_COLUMNS = (*postings.DOCUMENT_FACTS, *WORK_ORDERS.columns)
_STATUS_COLUMNS = (
    *("invoice_status", "receipt_status", "accounting_status"),
    *("commitment", "po_creation_days", "approval_days"),
)
# Columns that identify a line, and the inputs those rules require.
_LINE_COLUMNS = ("line_no", "req_no", "order_ref")
_RULE_INPUT_COLUMNS = (
    *("line_type", "req_deleted", "po_deleted", "delivery_status", "release_strategy"),
    *("release_state", "open_qty", "free_qty", "po_no", "req_date", "po_date"),
)


class IncrementalReport:
    """Builds a baseline report without postings, then updates only the lines each batch affects.

    The baseline is written once. For each changed line, only the posting-dependent columns are
    upserted, and they are merged with the baseline on read.

    Earlier postings are never reprocessed. The required state is kept in tables: the latest
    documents for each changed line, the latest charge per work order, and the same charges by
    order line. These tables are range-partitioned by order or work order number. A micro-batch
    mostly contains recent numbers and reads only the affected partitions.

    ``extracts`` holds the other eight extracts. They and the settings are assumed to be static;
    if they change, restart with a new ``output``.
    """

    def __init__(
        self,
        extracts: Extracts,
        requester_master: DataFrame,
        settings: ReportSettings,
        output: str,
    ) -> None:
        self.spark = spark = requester_master.sparkSession
        # The filter lets the optimizer detect the empty relation and prune it from the plan.
        empty_postings = spark.createDataFrame([], SCHEMAS["postings"]).filter("false")
        self.extracts = {**extracts, "postings": empty_postings}
        self.requester_master = requester_master
        self.settings = settings
        self.output = output
        order_bucket = compute_range_bucket("substring_index(order_ref, '/', 1)")
        work_order_bucket = compute_range_bucket("work_order")
        self._starting = VersionedFolder(spark, f"{output}/starting")
        self._rule_inputs = KeyedTable(
            spark, f"{output}/rule-inputs", "line_no", part=order_bucket
        )
        self._report = KeyedTable(
            spark, f"{output}/report", "line_no", part=order_bucket
        )
        self._links = KeyedTable(spark, f"{output}/links", "link", part=order_bucket)
        self._charges = KeyedTable(
            spark, f"{output}/charges", "work_order", part=work_order_bucket
        )
        self._equipment = KeyedTable(
            spark, f"{output}/equipment", "work_order", part=work_order_bucket
        )

    def start(
        self, posting_stream: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Write the baseline report if it is missing, then start the query on a stream of postings."""
        report.validate_inputs(
            {**self.extracts, "postings": posting_stream}, self.requester_master
        )
        if self._report.version() < 0:
            work_orders = prepare.deduplicate_by_code(
                self.extracts["work_orders"], "work_order"
            )
            run_concurrently(
                self.spark,
                self._store_starting_report,
                lambda: self._equipment.upsert(
                    work_orders.select(*WORK_ORDERS.columns), 0
                ),
            )
        return runner.start(
            runner.for_each_batch(posting_stream, self._apply), self.output, every
        )

    def read(self) -> DataFrame:
        """Return the report with all postings processed so far applied."""
        baseline = read_published(self.spark, self._starting.root, "lines").drop(
            *_POSTING_COLUMNS
        )
        status_aliases = (f"{status} AS new_{status}" for status in _STATUS_COLUMNS)
        changes = self._report.read().selectExpr(
            "line_no", *_POSTING_COLUMNS, *status_aliases, "true AS changed"
        )
        joined = lookup_join(baseline, changes, "line_no", null_safe=True)
        merged = joined.withColumns(
            {c: expr(f"IF(changed, new_{c}, {c})") for c in _STATUS_COLUMNS}
        )
        return report.select_report_columns(prepare.with_published_keys(merged))

    def _store_starting_report(self) -> None:
        # Generated line numbers are non-deterministic, so a resumed job reuses the existing ones.
        if not self._starting.versions():
            report_parts = report.build_parts_from_extracts(
                self.extracts, self.requester_master, self.settings
            )
            enriched_lines = report.build_enriched_lines(
                report_parts, self.settings
            ).drop("req_key", "po_key")
            numbered_lines = enriched_lines.withColumn(
                "line_no", monotonically_increasing_id()
            )
            publish_dataset(numbered_lines, self._starting.root, "lines")
        baseline = read_published(self.spark, self._starting.root, "lines")
        order_lines = baseline.filter("order_ref IS NOT NULL")
        self._rule_inputs.upsert(
            order_lines.select(*_RULE_INPUT_COLUMNS, *_LINE_COLUMNS), 0
        )
        self._store(
            baseline.selectExpr("*", "bigint(NULL) AS posting_row").filter("false"), 0
        )

    def _apply(self, batch: DataFrame, batch_no: int) -> None:
        affected_order_refs = (
            self._update_charges(batch, batch_no).select("order_ref").dropna()
        )
        self._refresh(
            union_all([postings.documents(batch), affected_order_refs]),
            version=batch_no + 1,
        )

    def _update_charges(self, batch: DataFrame, batch_no: int) -> DataFrame:
        """Upsert charges and links, and return the affected (work order, order line) charges.

        The result includes order lines whose work order was just reassigned.
        """
        candidates = _union_with_existing_rows(
            postings.get_charges(batch), self._charges, batch_no
        )
        line_charges = latest_per_key(
            candidates, ["work_order", "order_ref"], "posting_date"
        )
        line_charges = materialize(line_charges, "charges")
        latest_charges = postings.get_latest_charges(line_charges, "work_order")
        latest_order_refs = latest_charges.selectExpr(
            "work_order", "order_ref AS winner"
        )
        equipment = self._equipment.read(parts=self._equipment.parts_of(line_charges))
        links = (
            lookup_join(
                lookup_join(line_charges, latest_order_refs, "work_order"),
                equipment,
                "work_order",
            )
            .withColumn("link", expr("concat(work_order, '/', order_ref)"))
            .filter("link IS NOT NULL")
        )
        run_concurrently(
            self.spark,
            lambda: self._charges.upsert(latest_charges, batch_no),
            lambda: self._links.upsert(links, batch_no),
        )
        return line_charges

    def _refresh(self, updates: DataFrame, version: int) -> None:
        """Upsert report rows for the order lines in ``updates``, which holds their new documents."""
        partitions = self._report.parts_of(updates)
        state_dfs = (
            self._rule_inputs.snapshot(partitions),
            # Superseded documents are dropped again below, so there is no need to deduplicate first.
            self._report.unmerged(partitions).withColumnRenamed(
                "posting_row", "src_row"
            ),
            self._links.read(parts=partitions).filter("order_ref = winner"),
        )
        if updates.count() <= MAX_BROADCAST_ROWS:
            order_refs = broadcast(updates.select("order_ref"))
            state_dfs = (
                df.join(order_refs, "order_ref", "left_semi") for df in state_dfs
            )
        rule_inputs, existing_documents, charges = state_dfs

        candidates = [
            existing_documents.select(*updates.columns),
            updates.withColumn("is_new", lit(True)),
        ]
        state = postings.document_state(
            union_all(candidates), expr("bool_or(is_new) AS is_affected")
        )
        affected = state.filter("is_affected").withColumnRenamed(
            "src_row", "posting_row"
        )
        links = postings.get_latest_charges(charges, "order_ref")
        posting_lookup = lines.build_posting_lookup(
            affected, links.select("order_ref", *WORK_ORDERS.columns)
        )
        joined = lookup_join(rule_inputs, posting_lookup, "order_ref").filter(
            "has_posting"
        )
        self._store(report.with_statuses(joined, self.settings.as_of), version)

    def _store(self, df: DataFrame, version: int) -> None:
        updates = df.select(
            *_STATUS_COLUMNS,
            *_POSTING_COLUMNS,
            "last_receipt",
            "posting_row",
            *_LINE_COLUMNS,
        )
        self._report.upsert(updates, version)


def _union_with_existing_rows(
    df: DataFrame, table: KeyedTable, batch_no: int
) -> DataFrame:
    """Union ``df`` with the table's rows for the same keys, as of the previous batch."""
    if batch_no == 0:
        return df
    existing_rows = table.read(before=batch_no, parts=table.parts_of(df))
    return existing_rows.join(
        df.select(table.key).distinct(), table.key, "left_semi"
    ).unionByName(df)
