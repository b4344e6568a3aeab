"""Streaming ingestion of uploaded workbooks into the landing area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from abasto.operators.lookups import with_membership_flag
from abasto.plans.landing import LandingArea, summarize_batches
from abasto.sources.keyed_table import KeyedTable
from abasto.streaming import runner


class WorkbookIngestion:
    """Ingests each upload into ``area`` once and maintains a summary per upload batch."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.output = output
        self.area = LandingArea(spark, f"{output}/landed")
        self._accounts = KeyedTable(spark, f"{output}/accounts", "batch_id")

    def start(self, uploads: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query on a stream of uploads."""
        return runner.start(
            runner.for_each_batch(uploads, self._apply), self.output, every
        )

    def read(self) -> DataFrame:
        """Return one summary row per upload batch ingested so far."""
        return self._accounts.read()

    def _apply(self, uploads: DataFrame, batch_no: int) -> None:
        self.area.land(uploads)
        manifest = with_membership_flag(
            self.area.manifest(), uploads, "batch_id", "has_news"
        )
        self._accounts.upsert(summarize_batches(manifest.filter("has_news")), batch_no)
