"""Audit metrics for a report run: input key checks and row counts per stage."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr, lit

from abasto.operators.lookups import union_all
from abasto.plans import quality, report
from abasto.plans.report import JOINED_STAGE, Extracts, ReportSettings
from abasto.session import materialize

log = logging.getLogger(__name__)

# Maps each lookup join key to the column that is checked for nulls.
_JOIN_KEYS = {
    "po_key": "po_no",
    "material": "material",
    "work_order": "work_order",
    "po_month": "po_date",
    "description": "description",
}
_KEY_COLUMNS = {
    "src_row",
    "order_ref",
    "req_po_item",
    "requester",
    *_JOIN_KEYS.values(),
}


class ReportAudit:
    """Collects the audit findings of one run.

    Row counts and null keys are observed while the report is written, so they need no extra pass.
    They are recorded but not enforced, because a stage that Spark retries is counted again.
    """

    def __init__(self) -> None:
        self._guards: dict[str, dict] = {}
        self._stages: dict[str, Observation] = {}

    def check_keys(self, extracts: Extracts, strict: bool) -> None:
        """Log a warning for duplicate keys in the extracts, or raise if ``strict`` is set."""
        key_checks = [row.asDict() for row in quality.lookup_guards(extracts).collect()]
        self._guards = {check.pop("table_name"): check for check in key_checks}
        if strict:
            quality.require_key_checks_passed(self._guards)
        for failure in quality.format_key_check_failures(self._guards):
            log.warning("%s; the first row of each counts", failure)

    def observe(self, lines: DataFrame, stage: str) -> DataFrame:
        """Observe the row count at ``stage``, plus null join key counts after the final join."""
        metrics = ["count(*) AS n_rows"]
        if stage == JOINED_STAGE:
            metrics += [
                f"count_if({column} IS NULL) AS {key}"
                for key, column in _JOIN_KEYS.items()
            ]
        self._stages[stage] = Observation()
        return lines.observe(self._stages[stage], *map(expr, metrics))

    def findings(self) -> dict:
        """Return all findings. Call this after checking the keys and writing the report."""
        # Spark prunes the stages of an empty plan, along with their observations.
        has_lines = self._guards["requisitions"]["n_rows"] > 0
        zero_counts = dict.fromkeys(["n_rows", *_JOIN_KEYS], 0)
        observed = {
            stage: o.get if has_lines else zero_counts
            for stage, o in self._stages.items()
        }
        null_keys = {key: observed[JOINED_STAGE][key] for key in _JOIN_KEYS}
        if any(null_keys.values()):
            log.warning("Lines without a join key: %s", null_keys)
        return {
            "keys": self._guards,
            "null_join_keys": null_keys,
            "stage_rows": {
                stage: metrics["n_rows"] for stage, metrics in observed.items()
            },
        }


def count_rows_by_stage(
    extracts: Extracts, requester_master: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Count the rows at each stage of the report; an increase indicates join fan-out.

    Unlike the metrics observed during a run, these counts stay exact when Spark retries a stage.
    The report parts are materialized once, with only their join keys, and counted from there.
    """
    counts = []

    def record_count(lines: DataFrame, stage: str) -> DataFrame:
        counts.append(lines.selectExpr(f"'{stage}' AS stage", "count(*) AS n_rows"))
        return lines

    def materialize_keys(df: DataFrame, label: str) -> DataFrame:
        null_columns = {
            field.name: lit(None).cast(field.dataType)
            for field in df.schema
            if field.name not in _KEY_COLUMNS
        }
        return materialize(df.drop(*null_columns), label).withColumns(null_columns)

    report.validate_inputs(extracts, requester_master)
    parts = report.build_parts_from_extracts(
        extracts, requester_master, settings, record_count, materialize_keys
    )
    report.build_enriched_lines(parts, settings, record_count)
    return union_all(counts)
