"""Upserts on plain Parquet."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from abasto.functions.sqltext import quoted
from abasto.operators.lookups import union_all
from abasto.sources import store
from abasto.sources.store import PARTITION_COLUMN, VersionedFolder

# Numbers that differ only in this many trailing digits share a bucket.
_BUCKET_DIGITS = 4
_MAX_PARTITIONS = 1024

_PARTITION_MANIFEST = "_parts.json"


def compute_range_bucket(number_expr: str) -> Column:
    """Map a numeric string to a partition that co-locates nearby values. Nulls map to -1."""
    prefix_expr = f"left({number_expr}, length({number_expr}) - {_BUCKET_DIGITS})"
    return expr(
        f"IF({number_expr} IS NULL, -1, pmod(hash({prefix_expr}), {_MAX_PARTITIONS}))"
    )


class KeyedTable:
    """A merge-on-read table with one row per ``key``, stored as a snapshot plus deltas.

    Each upsert writes only its own rows as a delta. After ``max_changes`` deltas, the next upsert
    compacts them into a new snapshot, which keeps the read cost bounded.

    ``part`` is an integer partition expression that must be stable for each key. Readers can then
    prune partitions with ``parts``, and compaction rewrites only the partitions that have changed.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: str,
        max_changes: int = 16,
        part: Column | None = None,
    ) -> None:
        self.spark = spark
        self.root = root
        self.key = key
        self.max_changes = max_changes
        self.part = part
        self._snapshots = VersionedFolder(spark, f"{root}/snapshots")
        self._changes = VersionedFolder(spark, f"{root}/changes")
        self._schema: StructType | None = None

    def version(self) -> int:
        """Return the version of the latest upsert, or -1 if there is none."""
        return max([-1, *self._snapshots.versions(), *self._changes.versions()])

    def parts_of(self, df: DataFrame) -> list[int]:
        """Return the partitions that the rows of ``df`` belong to."""
        return store.parts_of(df, self.part)

    def read(
        self, before: float = math.inf, parts: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the current rows, or the table as it was just before version ``before``."""
        return self._merged(*self._layers(before, parts))

    def unmerged(self, parts: Sequence[int] | None = None) -> DataFrame:
        """Read the snapshot and deltas without a shuffle. May include superseded rows."""
        return union_all(self._layers(math.inf, parts))

    def snapshot(self, parts: Sequence[int] | None = None) -> DataFrame:
        """Read only the latest snapshot, which is cheaper and correct for immutable columns."""
        return self._load_snapshot(self._snapshots.current(), parts)

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Insert or replace the rows of ``df``, which must be unique by key.

        A ``version`` at or below the table's has already been applied and is ignored, which makes
        micro-batch retries idempotent.
        """
        paths = self._paths()
        latest_version = max(paths, default=-1)
        version = latest_version + 1 if version is None else version
        if version <= latest_version:
            return
        folder = (
            self._changes if 0 < len(paths) <= self.max_changes else self._snapshots
        )
        paths_to_compact = list(paths.values()) if folder is self._snapshots else []
        if paths_to_compact:
            df = self._merged(
                self.read(parts=self._changed_parts(paths_to_compact[1:], df)), df
            )
        with folder.new_version(version) as path:
            if self.part is None:
                df.write.parquet(path)
            else:
                if not paths:
                    # An empty partitioned write leaves no file to infer the schema from.
                    store.publish_dataset(
                        df.filter("false"), f"{self.root}/layout", "columns"
                    )
                store.write_partitioned(df, path, self.part)
                if paths_to_compact:
                    manifest = self._part_holders(
                        paths_to_compact[0]
                    ) | self._part_holders(path)
                    store.write_json(
                        self.spark, f"{path}/{_PARTITION_MANIFEST}", manifest
                    )
        self._schema = df.schema

    def _layers(self, before: float, parts: Sequence[int] | None) -> list[DataFrame]:
        paths = self._paths(before)
        if not paths:
            raise FileNotFoundError(f"Nothing has been written to {self.root}")
        snapshot_path, *delta_paths = paths.values()
        return [
            self._load_snapshot(snapshot_path, parts),
            *(self._load(path, parts) for path in delta_paths),
        ]

    def _changed_parts(
        self, delta_paths: Sequence[str], df: DataFrame
    ) -> list[int] | None:
        if self.part is None:
            return None
        delta_parts = (
            part
            for path in delta_paths
            for part in store.list_partitions(self.spark, path)
        )
        return sorted({*delta_parts, *self.parts_of(df)})

    def _part_holders(self, snapshot_path: str) -> dict[int, str]:
        """Map each partition of a snapshot to the name of the snapshot that last wrote it."""
        manifest = store.read_json(self.spark, f"{snapshot_path}/{_PARTITION_MANIFEST}")
        if manifest is None:
            written_parts = store.list_partitions(self.spark, snapshot_path)
            return dict.fromkeys(written_parts, snapshot_path.rpartition("/")[2])
        return {int(part): name for part, name in manifest.items()}

    def _load_snapshot(self, path: str, parts: Sequence[int] | None) -> DataFrame:
        if self.part is None:
            return self._load(path)
        manifest = self._part_holders(path)
        selected_parts = manifest if parts is None else manifest.keys() & parts
        folders = [
            f"{self._snapshots.root}/{manifest[part]}/{PARTITION_COLUMN}={part}"
            for part in selected_parts
        ]
        return self.spark.read.schema(self._columns()).parquet(*folders)

    def _columns(self) -> StructType:
        if self._schema is None:
            self._schema = store.read_published(
                self.spark, f"{self.root}/layout", "columns"
            ).schema
        return self._schema

    def _paths(self, before: float = math.inf) -> dict[int, str]:
        """Return the paths of the latest snapshot and its subsequent deltas, keyed by version."""
        snapshots = {
            n: path for n, path in self._snapshots.versions().items() if n < before
        }
        if not snapshots:
            return {}
        base_version = max(snapshots)
        deltas = {
            n: path
            for n, path in self._changes.versions().items()
            if base_version < n < before
        }
        return {base_version: snapshots[base_version], **deltas}

    def _load(self, path: str, parts: Sequence[int] | None = None) -> DataFrame:
        if self.part is None:
            df = self.spark.read.load(path, "parquet", self._schema)
            self._schema = df.schema
            return df
        schema = StructType([*self._columns()]).add(PARTITION_COLUMN, "long")
        df = self.spark.read.load(path, "parquet", schema)
        return (
            df if parts is None else df.filter(col(PARTITION_COLUMN).isin(parts))
        ).drop(PARTITION_COLUMN)

    def _merged(self, *layers: DataFrame) -> DataFrame:
        """Merge layers, keeping the latest row per key. Only the delta keys are aggregated."""
        if len(layers) == 1:
            return layers[0]
        indexed_layers = [
            df.withColumn("_turn", lit(index)) for index, df in enumerate(layers)
        ]
        latest_layer_by_key = (
            union_all(indexed_layers[1:])
            .groupBy(expr(f"{quoted(self.key)} AS _changed_key"))
            .agg(expr("max(_turn) AS _last_turn"))
        )
        is_superseded = expr(
            f"{quoted(self.key)} <=> _changed_key AND _turn < _last_turn"
        )
        return (
            union_all(indexed_layers)
            .join(latest_layer_by_key, is_superseded, "left_anti")
            .drop("_turn")
        )
