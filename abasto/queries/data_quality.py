"""Data quality checks on the extracts, and duplicate detection in the master data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from abasto.extracts import KEYED_EXTRACTS
from abasto.plans import (
    master_data,
    orphans,
    postings,
    profiling,
    quality,
    recovery,
    sketches,
)
from abasto.session import materialize_with_cleanup, new_scratch_path
from abasto.sources.tables import read_table, read_tables

_KEYED_EXTRACT_NAMES = tuple(extract.name for extract in KEYED_EXTRACTS)


def lookup_guards(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Check key uniqueness in each keyed extract and count the duplicate rows."""
    return quality.lookup_guards(
        read_tables(spark, folder, *_KEYED_EXTRACT_NAMES), strict
    )


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """List the duplicate keys in each extract and flag those with conflicting rows."""
    return quality.report_duplicate_keys(
        read_tables(spark, folder, *_KEYED_EXTRACT_NAMES)
    )


def guarded_join(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Enrich postings with equipment and last movement, skipping lookups that would fan out."""
    tables = read_tables(spark, folder, "postings", "work_orders", "movements")
    return postings.with_maintenance_facts(**tables, strict=strict)


def lookup_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the lines with a missing join key, no match or multiple matches, per lookup."""
    table_names = (
        "postings",
        "po_lines",
        "stock",
        "movements",
        "idle_stock",
        "critical_parts",
    )
    requisitions = read_table(spark, folder, "requisitions")
    return quality.compute_lookup_coverage(
        requisitions, read_tables(spark, folder, *table_names)
    )


def orphan_order_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find order lines that are missing from one of the three purchasing extracts."""
    tables = read_tables(spark, folder, "requisitions", "po_lines", "postings")
    return quality.find_orphan_order_keys(**tables)


def missing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Find months whose orders lack an exchange rate, along with the last valid rate."""
    return quality.find_missing_rates(
        **read_tables(spark, folder, "po_lines", "fx_rates")
    )


def stock_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find materials whose quantity differs between the idle-stock and stock extracts."""
    return quality.reconcile_stock(**read_tables(spark, folder, "idle_stock", "stock"))


def posting_entry_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize how many days late or early postings were entered, by accounting month."""
    return postings.summarize_entry_lag(read_table(spark, folder, "postings"))


def approx_active_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct orders, materials and work orders per month, per year and overall."""
    return sketches.estimate_distinct_keys(read_table(spark, folder, "postings"))


def dominant_posting_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find the heavy-hitter keys in the postings: blanket orders, materials and work orders."""
    return sketches.find_heavy_hitter_keys(read_table(spark, folder, "postings"))


def material_families(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster material codes linked by shared descriptions to find likely duplicates."""
    return master_data.cluster_material_families(
        read_table(spark, folder, "requisitions")
    )


def similar_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of descriptions with at least 80% word overlap."""
    return master_data.find_similar_descriptions(
        read_table(spark, folder, "requisitions")
    )


def unknown_requester_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster unmatched requester spellings into candidate entries for the requester master."""
    tables = read_tables(spark, folder, "requisitions", "requester_master")
    return master_data.cluster_unknown_requesters(**tables)


def orphan_posting_matches(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Match each posting to its most likely order line and write out the orphans for review."""
    tables = read_tables(spark, folder, "postings", "po_lines")
    output = output or new_scratch_path(spark, "posting-matches")
    return orphans.match_postings(**tables, output=output).matches


def recovered_statuses(
    spark: SparkSession, folder: str, min_score: float = recovery.MIN_RECOVERY_SCORE
) -> DataFrame:
    """Find report statuses that change once orphan postings are linked to their order lines."""
    tables = read_tables(spark, folder, "postings", "requisitions", "po_lines")

    def build_status_changes() -> DataFrame:
        matches = orphan_posting_matches(spark, folder)
        repaired = recovery.repair_posting_keys(
            **tables, matches=matches, min_score=min_score
        )
        return recovery.find_recovered_statuses(tables["requisitions"], repaired)

    return materialize_with_cleanup(spark, "recovered-statuses", build_status_changes)


def near_dependencies(
    spark: SparkSession, folder: str, max_share: float = profiling.MAX_VIOLATION_RATE
) -> DataFrame:
    """Find keys and functional dependencies that hold for nearly all rows of an extract."""
    tables = read_tables(spark, folder, *profiling.PROFILED_COLUMNS)
    return profiling.profile_dependencies(tables, max_share)


def dependency_exceptions(
    spark: SparkSession, folder: str, max_share: float = profiling.MAX_VIOLATION_RATE
) -> DataFrame:
    """Find rows that violate an approximate functional dependency, with the expected value."""
    tables = read_tables(spark, folder, *profiling.PROFILED_COLUMNS)
    return profiling.find_dependency_violations(tables, max_share)
