"""Streaming alerts for orders with overdue approvals.

A missing approval produces no event, so the job also reads a calendar stream that emits a row
whenever the date advances. If an order's status is due to change on a future day, a timer is
registered for that day, and the micro-batch that reaches it re-evaluates the order.

Spark's built-in event-time timers require a watermark, which would drop late rows. Timers are
instead stored in a table partitioned by week, so late data is never dropped and advancing the date
reads only the timers that are due.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from abasto.functions import rules
from abasto.operators.checks import InputError
from abasto.operators.dedupe import first_per_key
from abasto.operators.lookups import union_all
from abasto.plans import prepare
from abasto.session import resolve_hadoop_path, materialize, run_concurrently
from abasto.sources.keyed_table import KeyedTable, compute_range_bucket
from abasto.sources.store import VersionedFolder, write_partitioned
from abasto.streaming import runner

APPROVAL_SLA_DAYS = 14
WAITING = "waiting"
APPROVED_LATE = "approved_late"
WITHDRAWN = "withdrawn"

_EPOCH = date(1970, 1, 1)
_TODAY_KEY = "today"
_CALENDAR_SCHEMA = "day int"
_TIMER_SCHEMA = "po_no bigint, day int"
_ALERT_COLUMNS = ("n_lines", "po_date", "due_date", "approval_date", "status")


class OverdueApprovals:
    """Maintains an alert for each order not approved within ``days_allowed`` of its order date.

    Each order line is deduplicated to its first row, which counts only if it is not deleted, has
    an order date and has a release strategy from 0 to 2. An alert starts as ``waiting`` and becomes
    ``approved_late`` once an approval arrives. It is ``withdrawn`` if late data invalidates it,
    such as an on-time approval or an earlier, deleted version of the line. Rows may arrive out of
    order.

    The calendar starts at ``as_of``. Advance it with :meth:`advance_to`, or by restarting with a
    later date. Changing ``days_allowed`` requires a new ``output``.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        as_of: date,
        days_allowed: int = APPROVAL_SLA_DAYS,
    ) -> None:
        if days_allowed < 0:
            raise ValueError("days_allowed must not be negative")
        self.spark = spark
        self.output = output
        self.as_of = as_of
        self.days_allowed = int(days_allowed)
        order_bucket = compute_range_bucket("string(po_no)")
        self._facts = KeyedTable(spark, f"{output}/facts", "subject", part=order_bucket)
        self._alerts = KeyedTable(spark, f"{output}/alerts", "po_no", part=order_bucket)
        self._timers = VersionedFolder(spark, f"{output}/timers")
        self._calendar = f"{output}/calendar"

    def start(
        self, po_lines: DataFrame, postings: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of order rows and a stream of postings.

        Events are keyed by ``subject``, which identifies an order line, an order's approval or the
        current date. Across all batches, the event with the lowest ``rank`` per key is kept.
        """
        self.advance_to(self.as_of)
        needs_approval = (rules.po_deleted() == "") & col("release_strategy").between(
            0, 2
        )
        order_lines = prepare.normalize_keys(po_lines.dropna(subset=["po_no"])).select(
            col("order_ref").alias("subject"),
            col("src_row").alias("rank"),
            "po_no",
            when(needs_approval, col("po_date")).alias("po_date"),
        )
        approvals = postings.dropna(subset=["po_no", "approval_date"]).selectExpr(
            "string(po_no) AS subject",
            "unix_date(approval_date) AS rank",
            "po_no",
            "approval_date",
        )
        calendar = self.spark.readStream.schema(_CALENDAR_SCHEMA).parquet(
            self._calendar
        )
        events = union_all(
            [
                order_lines,
                approvals,
                calendar.selectExpr(f"'{_TODAY_KEY}' subject", "-day rank"),
            ]
        )
        return runner.start(
            runner.for_each_batch(events, self._apply), self.output, every
        )

    def advance_to(self, day: date) -> None:
        """Advance the calendar. A running job applies it in its next batch, even with no new data."""
        file_system, calendar_path = resolve_hadoop_path(self.spark, self._calendar)
        file_system.mkdirs(calendar_path)
        calendar = self.spark.read.schema(_CALENDAR_SCHEMA).parquet(self._calendar)
        latest_day = calendar.agg(F.max("day")).first()[0]
        target_day = (day - _EPOCH).days
        if latest_day is not None and target_day < latest_day:
            raise InputError(f"the job under {self.output} is already past {day}")
        if target_day != latest_day:
            self.spark.sql(f"SELECT {target_day} AS day").write.mode("append").parquet(
                self._calendar
            )
        self.as_of = day

    def alerts(self) -> DataFrame:
        """Return every order that has ever had an alert, with its current status."""
        return self._alerts.read()

    def read(self) -> DataFrame:
        """Return non-withdrawn alerts, with ``days_overdue`` as of approval, or today if pending."""
        today_sql = f"date_from_unix_date({self._today(self._facts.version() + 1)})"
        days_overdue = expr(f"datediff(coalesce(approval_date, {today_sql}), due_date)")
        return (
            self.alerts()
            .filter(col("status") != WITHDRAWN)
            .withColumn("days_overdue", days_overdue)
        )

    def _apply(self, events: DataFrame, batch_no: int) -> None:
        """Process a micro-batch, reading tables as of the previous one so retries are idempotent."""
        new_events, previous_day = run_concurrently(
            self.spark,
            lambda: materialize(
                first_per_key(events, ["subject"], order="rank"), "events"
            ),
            lambda: self._today(batch_no),
        )
        current_day = max(
            day
            for day in (previous_day, _get_current_day(new_events))
            if day is not None
        )
        affected_orders = new_events.select("po_no")
        if batch_no and current_day > previous_day:
            affected_orders = affected_orders.union(
                self._falling_due(previous_day, current_day)
            )
        partitions = self._facts.parts_of(affected_orders) if batch_no else []

        facts = new_events.withColumn("is_new", lit(True))
        if batch_no:
            existing_facts = self._facts.read(before=batch_no, parts=partitions)
            affected_keys = affected_orders.toDF("touched").distinct()
            existing_facts = existing_facts.join(
                affected_keys, expr("po_no <=> touched"), "left_semi"
            )
            facts = first_per_key(
                union_all([facts, existing_facts]), ["subject"], order="rank"
            )
            facts = materialize(facts, "order-facts")
        states = self._states(facts, current_day)
        run_concurrently(
            self.spark,
            lambda: self._alerts.upsert(
                self._changed_alerts(states, batch_no, partitions), batch_no
            ),
            lambda: self._set_timers(states, current_day, batch_no),
            lambda: self._facts.upsert(facts.filter("is_new").drop("is_new"), batch_no),
        )

    def _today(self, batch_no: int) -> int | None:
        """Return the epoch day reached before ``batch_no``, or None for the first batch."""
        return (
            _get_current_day(self._facts.read(before=batch_no, parts=[-1]))
            if batch_no
            else None
        )

    def _states(self, facts: DataFrame, current_day: int) -> DataFrame:
        """Compute each order's state as of ``current_day``. Status is null unless it is overdue."""
        is_overdue = f"unix_date(due_date) < {current_day} AND NOT is_in_time"
        status_sql = f"IF(approval_date IS NULL, '{WAITING}', '{APPROVED_LATE}')"
        return (
            facts.filter("po_no IS NOT NULL")
            .groupBy("po_no")
            .agg(
                expr("count(po_date) AS n_lines"),
                expr("min(po_date) AS po_date"),
                expr("min(approval_date) AS first_approval"),
            )
            .selectExpr(
                "*",
                f"date_add(po_date, {self.days_allowed}) AS due_date",
                f"IF(unix_date(first_approval) <= {current_day}, first_approval, NULL) AS approval_date",
                "coalesce(first_approval <= due_date, false) AS is_in_time",
                f"IF({is_overdue}, {status_sql}, NULL) AS status",
            )
        )

    def _changed_alerts(
        self, states: DataFrame, batch_no: int, partitions: list[int]
    ) -> DataFrame:
        if not batch_no:
            return states.filter("status IS NOT NULL").select("po_no", *_ALERT_COLUMNS)
        existing_alerts = self._alerts.read(before=batch_no, parts=partitions)
        return (
            states.join(
                existing_alerts.select("po_no", struct(*_ALERT_COLUMNS).alias("was")),
                "po_no",
                "left",
            )
            .filter("status IS NOT NULL OR was IS NOT NULL")
            .fillna({"status": WITHDRAWN})
            .filter(~struct(*_ALERT_COLUMNS).eqNullSafe(col("was")))
            .select("po_no", *_ALERT_COLUMNS)
        )

    def _set_timers(self, states: DataFrame, current_day: int, batch_no: int) -> None:
        """Register timers for the days on which an order's status can change without new input.

        These are the day after its due date and the date of a future-dated approval.
        """
        if batch_no in self._timers.versions():
            return
        timer_days_sql = (
            "explode(array(unix_date(due_date) + 1, unix_date(first_approval))) AS day"
        )
        timers = states.filter("n_lines > 0 AND NOT is_in_time").selectExpr(
            "po_no", timer_days_sql
        )
        with self._timers.new_version(batch_no) as path:
            write_partitioned(
                timers.filter(f"day > {current_day}"),
                f"{path}/weeks",
                expr("floor(day / 7)"),
            )

    def _falling_due(self, previous_day: int, current_day: int) -> DataFrame:
        weeks = range(previous_day // 7, current_day // 7 + 1)
        timers = self._timers.read_parts(
            "weeks", StructType.fromDDL(_TIMER_SCHEMA), weeks
        )
        return timers.filter(f"day > {previous_day} AND day <= {current_day}").select(
            "po_no"
        )


def _get_current_day(facts: DataFrame) -> int | None:
    """Return the calendar's epoch day in ``facts``, if any. Expects one row per subject."""
    calendar_rows = facts.filter(col("subject") == _TODAY_KEY).select("rank").collect()
    return -calendar_rows[0].rank if calendar_rows else None
