"""Atomic, versioned output on any file system that Spark can write to.

Each write goes to a new version folder and becomes visible only once its commit marker exists. An
interrupted job leaves the previous output readable, and nothing is ever overwritten or deleted.
Each root supports a single writer at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from abasto.session import resolve_hadoop_path, run_concurrently

PARTITION_COLUMN = "part"

_COMMIT_MARKER = "_COMPLETE"
_CODEC_KEY = "spark.sql.parquet.compression.codec"


class VersionedFolder:
    """Write-once folders ``<root>/v<number>-<token>``; a higher number is newer."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")

    def versions(self) -> dict[int, str]:
        """Return the path of each committed version, oldest first."""
        names = (marker.split("/")[-2] for marker in self._glob(_COMMIT_MARKER))
        return {
            int(name[1:].partition("-")[0]): f"{self.root}/{name}" for name in names
        }

    def current(self) -> str:
        """Return the path of the latest committed version."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"Nothing has been published under {self.root}")
        return versions[max(versions)]

    def read_all(self, dataset: str, schema: StructType | str) -> DataFrame:
        """Read an append-only dataset across all committed versions."""
        paths = [f"{path}/{dataset}" for path in self.versions().values()]
        return self.spark.read.schema(schema).parquet(*paths)

    def read_parts(
        self, dataset: str, schema: StructType, parts: Iterable[int]
    ) -> DataFrame:
        """Like :meth:`read_all`, for selected partitions of :func:`write_partitioned` output."""
        partition_glob = f"{PARTITION_COLUMN}={{{','.join(map(str, parts))}}}"
        matched_paths = self._glob(f"{dataset}/{partition_glob}")
        committed_paths = set(self.versions().values())
        paths = [
            path for path in matched_paths if path.rsplit("/", 2)[0] in committed_paths
        ]
        return self.spark.read.schema(schema).parquet(*paths)

    def _glob(self, relative_pattern: str) -> list[str]:
        escaped_root = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.root)
        file_system, pattern = resolve_hadoop_path(
            self.spark, f"{escaped_root}/v[0-9]*-*/{relative_pattern}"
        )
        depth = relative_pattern.count("/") + 2
        matched_paths = (
            status.getPath().toString()
            for status in file_system.globStatus(pattern) or []
        )
        return sorted(
            "/".join([self.root, *path.split("/")[-depth:]]) for path in matched_paths
        )

    @contextmanager
    def new_version(self, version: int | None = None) -> Iterator[str]:
        """Yield the path of a new version, and commit it if the block exits without an error."""
        if version is None:
            version = max(self.versions(), default=-1) + 1
        path = f"{self.root}/v{version:010d}-{uuid.uuid4().hex[:8]}"
        yield path
        write_json(self.spark, f"{path}/{_COMMIT_MARKER}", {"version": version})


def read_published(spark: SparkSession, output: str, dataset: str) -> DataFrame:
    """Read a dataset from the latest committed version under ``output``."""
    return spark.read.parquet(f"{VersionedFolder(spark, output).current()}/{dataset}")


def publish_dataset(rows: DataFrame, output: str, dataset: str) -> DataFrame:
    """Commit ``rows`` as a new version under ``output`` and read them back."""
    with VersionedFolder(rows.sparkSession, output).new_version() as path:
        return write_dataset(rows, f"{path}/{dataset}")


def write_dataset(rows: DataFrame, path: str) -> DataFrame:
    """Write Parquet to a path that does not exist yet, and read it back."""
    _create_writer(rows).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_partitioned(rows: DataFrame, path: str, part: Column) -> None:
    """Write Parquet partitioned by a low-cardinality integer; large partitions get many files."""
    _create_writer(
        rows.withColumn(PARTITION_COLUMN, part).hint("rebalance", PARTITION_COLUMN)
    ).partitionBy(PARTITION_COLUMN).parquet(path)


def parts_of(rows: DataFrame, part: Column) -> list[int]:
    """Return the partitions that :func:`write_partitioned` would write the rows to."""
    return [partition for (partition,) in rows.select(part).distinct().collect()]


def list_partitions(spark: SparkSession, path: str) -> list[int]:
    """List the partitions that :func:`write_partitioned` has written to ``path``."""
    file_system, folder = resolve_hadoop_path(spark, path)
    names = (status.getPath().getName() for status in file_system.listStatus(folder))
    return [
        int(name.partition("=")[2])
        for name in names
        if name.startswith(f"{PARTITION_COLUMN}=")
    ]


def write_datasets(
    spark: SparkSession, datasets: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write the datasets concurrently, each to ``<folder>/<name>``, and read them back."""
    write_tasks = (
        partial(write_dataset, df, f"{folder}/{name}") for name, df in datasets.items()
    )
    return dict(zip(datasets, run_concurrently(spark, *write_tasks)))


def write_json(spark: SparkSession, path: str, content: Mapping[str, Any]) -> None:
    """Write a small JSON document to a file that does not exist yet."""
    file_system, target = resolve_hadoop_path(spark, path)
    stream = file_system.create(target, False)
    try:
        stream.write(json.dumps(content, indent=2, ensure_ascii=False).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read a document written by :func:`write_json`, or return None if the file is missing."""
    file_system, source = resolve_hadoop_path(spark, path)
    if not file_system.exists(source):
        return None
    stream = file_system.open(source)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def _create_writer(rows: DataFrame) -> DataFrameWriter:
    """Create a writer with the session's codec, or zstd: Snappy does not compress hashed keys."""
    return rows.write.option(
        "compression", rows.sparkSession.conf.get(_CODEC_KEY, None) or "zstd"
    )
