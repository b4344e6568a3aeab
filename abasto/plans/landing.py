"""Ingest each uploaded file once into typed tables and record its outcome in a manifest."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from abasto.extracts import EXTRACT_NAMES, EXTRACTS, ExtractSpec
from abasto.functions.sqltext import literal
from abasto.operators.lookups import lookup_join, union_all
from abasto.session import is_small_scan, materialize, run_concurrently
from abasto.sources import sheets, workbooks
from abasto.sources.files import read_uploads
from abasto.sources.store import VersionedFolder, write_dataset

_IS_KNOWN_KIND = f"array_contains({literal(EXTRACT_NAMES)}, kind)"
_MANIFEST_SCHEMA = (
    "file_id bigint, batch_id bigint, kind string, file_name string, uploaded_at timestamp_ntz, "
    "n_bytes bigint, status string, reason string, n_rows bigint"
)

# This many file ids take about 30 MB as a broadcast hash table.
MAX_BROADCAST_FILES = 1_000_000


class LandingArea:
    """Nine typed tables, a manifest of all processed files, and a quarantine of failed files.

    Each load appends one version covering all eleven datasets, so rows and their manifest entries
    are committed atomically and an interrupted load can safely be retried.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._loads = VersionedFolder(spark, root)

    def land(self, uploads: DataFrame) -> None:
        """Ingest the uploads whose ``file_id`` is not yet in the manifest."""
        if self._loads.versions():
            uploads = uploads.join(self.manifest(), "file_id", "left_anti")
            if uploads.isEmpty():
                return
        with self._loads.new_version() as path:
            _write_load(uploads, path)

    def land_folders(self, paths: Mapping[str, str]) -> None:
        """Ingest new and modified files from each extract's path.

        A file is identified by its path, size and modification time. A replaced file is ingested
        as a new file, and its rows are appended after those of the previous version.
        """
        self.land(read_uploads(self.spark, paths, earlier=self.manifest()))

    def manifest(self) -> DataFrame:
        """Return one row per file with its status, failure reason if any, and data row count."""
        return self._loads.read_all("manifest", _MANIFEST_SCHEMA)

    def quarantine(self) -> DataFrame:
        """Return the manifest entries and payloads of the files that failed to load."""
        return self._loads.read_all("quarantine", f"{_MANIFEST_SCHEMA}, payload binary")

    def table(self, extract: ExtractSpec) -> DataFrame:
        """Return the ingested rows of one extract, with their source file and sheet row."""
        schema = f"file_id bigint, sheet_row bigint, {extract.schema}"
        return self._loads.read_all(extract.name, schema)

    def extracts(self) -> dict[str, DataFrame]:
        """Return the nine tables as report inputs, ordered by file and sheet row."""
        return {
            extract.name: sheets.with_src_row(self.table(extract))
            for extract in EXTRACTS
        }

    def landed_kinds(self) -> set[str]:
        """Return the names of the extracts with at least one ingested workbook."""
        kinds = self.manifest().filter("status = 'landed'").select("kind").distinct()
        return {row.kind for row in kinds.collect()}


def find_duplicate_uploads(uploads: DataFrame) -> DataFrame:
    """Return files with the same kind and payload as an earlier file.

    ``content`` is ``workbook`` for duplicates that can be ingested again, double-counting their
    stock. The others, ``empty`` and ``not_workbook``, are never ingested.
    """
    content_expr = f"""CASE
        WHEN length(payload) = 0 THEN 'empty'
        WHEN {workbooks.IS_WORKBOOK} THEN 'workbook'
        ELSE 'not_workbook'
    END AS content"""
    hashed = uploads.selectExpr(
        "file_id",
        "batch_id",
        "kind",
        "file_name",
        content_expr,
        "sha2(payload, 256) AS digest",
    )
    files = materialize(hashed, "upload-digests")
    originals = files.groupBy("kind", "digest").agg(
        expr("min(file_id) AS first_file_id")
    )
    with_first_id = lookup_join(files, originals, "kind", "digest")
    return with_first_id.filter("file_id > first_file_id").drop("digest")


def check_upload_completeness(uploads: DataFrame) -> DataFrame:
    """Return each batch's missing workbooks and completion time, without opening any file."""
    is_eligible = f"{workbooks.IS_WORKBOOK} AND {_IS_KNOWN_KIND}"
    per_kind = uploads.groupBy("batch_id", "kind").agg(
        expr("count(*) AS n_files"),
        expr(f"min(uploaded_at) FILTER (WHERE {is_eligible}) AS at"),
    )
    present_kinds = "collect_set(kind) FILTER (WHERE at IS NOT NULL)"
    return per_kind.groupBy("batch_id").agg(
        expr("sum(n_files) AS n_files"),
        expr(
            f"array_except({literal(sorted(EXTRACT_NAMES))}, {present_kinds}) AS missing_kinds"
        ),
        expr(f"IF(count(at) = {len(EXTRACT_NAMES)}, max(at), NULL) AS ready_at"),
    )


def summarize_batches(manifest: DataFrame) -> DataFrame:
    """Return file and row counts per batch, and whether all nine extracts were ingested."""
    landed_filter = "FILTER (WHERE status = 'landed')"
    return manifest.groupBy("batch_id").agg(
        expr("count(*) AS n_files"),
        expr(f"count(*) {landed_filter} AS n_landed"),
        expr("sum(n_rows) AS n_rows"),
        expr(f"size(collect_set(kind) {landed_filter}) AS n_kinds"),
        expr(
            f"size(collect_set(kind) {landed_filter}) = {len(EXTRACT_NAMES)} AS ready"
        ),
        expr("max(uploaded_at) AS last_upload"),
    )


def get_failed_uploads(uploads: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the stored manifest's entries for failed files, joined with their payloads.

    By default Spark would shuffle every payload even though few are needed. A broadcast semi join
    filters them during the scan instead, unless there are too many failures to broadcast.
    """
    failed = manifest.filter("status <> 'landed'")
    payloads = uploads.select("file_id", "payload")
    if failed.count() <= MAX_BROADCAST_FILES:
        payloads = payloads.join(
            broadcast(failed.select("file_id")), "file_id", "left_semi"
        )
    return failed.join(payloads, "file_id")


def _write_load(uploads: DataFrame, path: str) -> None:
    """Decode each workbook once, partitioned by extract so each table reads only its own rows."""
    decoded = workbooks.decode_workbooks(uploads)
    decoded = decoded.selectExpr("*", f"IF({_IS_KNOWN_KIND}, kind, 'other') AS extract")
    if is_small_scan(uploads):
        # Rebalance to avoid writing one small file per core and extract.
        decoded = decoded.hint("rebalance", "extract")
    decoded = materialize(decoded, "sheet-rows", "extract")

    def write_manifest_and_quarantine() -> None:
        manifest = write_dataset(_build_manifest(uploads, decoded), f"{path}/manifest")
        write_dataset(get_failed_uploads(uploads, manifest), f"{path}/quarantine")

    def write_table(extract: ExtractSpec) -> None:
        extract_rows = decoded.filter(f"extract = '{extract.name}'")
        write_dataset(
            sheets.parse_typed_rows(extract_rows, extract), f"{path}/{extract.name}"
        )

    table_writers = (partial(write_table, extract) for extract in EXTRACTS)
    run_concurrently(
        uploads.sparkSession, write_manifest_and_quarantine, *table_writers
    )


def _build_manifest(uploads: DataFrame, decoded: DataFrame) -> DataFrame:
    validated = sheets.validate_sheets(workbooks.get_readable_rows(decoded)).drop(
        "kind"
    )
    outcomes = union_all([validated, workbooks.get_unreadable_files(decoded)])
    return lookup_join(uploads, outcomes, "file_id").selectExpr(
        "file_id",
        "batch_id",
        "kind",
        "file_name",
        "uploaded_at",
        "n_bytes" if "n_bytes" in uploads.columns else "bigint(NULL) AS n_bytes",
        f"""CASE
            WHEN NOT {workbooks.IS_WORKBOOK} THEN 'not_workbook'
            WHEN error IS NOT NULL THEN 'unreadable'
            WHEN accepted THEN 'landed'
            ELSE 'bad_header'
        END AS status""",
        f"""CASE
            WHEN NOT {workbooks.IS_WORKBOOK} THEN 'the name does not end in .xlsx'
            WHEN error IS NOT NULL THEN error
            WHEN NOT {_IS_KNOWN_KIND} THEN 'the kind names no extract'
            WHEN accepted IS NULL THEN 'the first tab is empty'
            WHEN NOT accepted THEN concat('missing headers: ', to_json(missing))
        END AS reason""",
        "IF(accepted, n_rows, 0) AS n_rows",
    )
