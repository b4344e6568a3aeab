"""Load files from folders in the uploads table's format, so both share one ingestion path."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from abasto.extracts import EXTRACT_NAMES
from abasto.operators.lookups import union_all
from abasto.operators.ordering import number_rows
from abasto.session import materialize

_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"


def read_uploads(
    spark: SparkSession, paths: Mapping[str, str], earlier: DataFrame | None = None
) -> DataFrame:
    """Read the files at each extract's path, folder or glob as a single upload batch.

    ``file_id`` is ordered by modification time, then path, and ``file_name`` is the full path.
    ``uploaded_at`` is the modification time in UTC. Files already in the ``earlier`` manifest with
    the same path, size and time are skipped, and IDs continue from the manifest's highest.
    """
    if not paths or not set(paths) <= set(EXTRACT_NAMES):
        raise ValueError(
            f"Expected paths for some of {EXTRACT_NAMES}, got {tuple(paths)}"
        )
    files = union_all(
        spark.read.load(str(path), "binaryFile").selectExpr(
            f"'{kind}' AS kind",
            "path AS file_name",
            f"timestampadd(MILLISECOND, unix_millis(modificationTime), {_EPOCH}) AS uploaded_at",
            "length AS n_bytes",
            "content AS payload",
        )
        for kind, path in paths.items()
    )
    join_keys = ["kind", "file_name", "uploaded_at", "n_bytes"]
    listing = files.drop("payload")
    max_file_id = max_batch_id = None
    if earlier is not None:
        listing = listing.join(earlier, join_keys, "left_anti")
        max_file_id, max_batch_id = earlier.agg(
            F.max("file_id"), F.max("batch_id")
        ).first()
    # Materializing gives the listing a known size, so the join usually avoids shuffling payloads.
    numbered_df = number_rows(listing, ["uploaded_at", "file_name", "kind"], "file_no")
    joined_df = files.join(materialize(numbered_df, "file-listing"), join_keys)
    return joined_df.selectExpr(
        f"file_no + {max_file_id or 0} AS file_id",
        f"bigint({(max_batch_id or 0) + 1}) AS batch_id",
        "kind",
        "file_name",
        "uploaded_at",
        "n_bytes",
        "payload",
    )
