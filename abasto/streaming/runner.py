"""Shared helpers for reading stream sources and starting streaming jobs."""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from abasto.operators.checks import InputError
from abasto.session import resolve_hadoop_path
from abasto.sources.store import VersionedFolder
from abasto.sources.tables import SCHEMAS, read_table, get_table_path


class StreamingJob(Protocol):
    """A job that consumes one or more streams and writes its result under ``output``."""

    output: str
    start: Callable[..., StreamingQuery]
    read: Callable[[], DataFrame]


def read_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``folder`` using the schema of ``table_name``."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(folder))


def start(writer: DataStreamWriter, output: str, every: str | None) -> StreamingQuery:
    """Start a query that checkpoints under ``output``, so it can resume after a restart.

    ``every`` is the trigger interval, such as ``'1 minute'``. Without it, the query processes all
    available data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{output}/progress")
        .trigger(**trigger)
        .start()
    )


def for_each_batch(
    stream: DataFrame, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Pass each micro-batch and its number to ``handler``, which must be idempotent."""
    return stream.writeStream.outputMode("update").foreachBatch(handler)


def backfill(
    spark: SparkSession,
    job: StreamingJob,
    folder: str,
    *table_names: str,
    batches: int = 3,
) -> DataFrame:
    """Replay stored tables through ``job`` in about ``batches`` batches each and return its result.

    Rerunning with the same output resumes from the checkpoint and picks up newly added files. As
    with any file stream, a file must not change once it has been read.
    """
    streams = (
        _replay_as_stream(spark, folder, name, job.output, batches)
        for name in table_names
    )
    job.start(*streams).awaitTermination()
    return job.read()


def _replay_as_stream(
    spark: SparkSession, folder: str, table_name: str, output: str, batches: int
) -> DataFrame:
    """Read a table as a stream, using the same sources on every run with the same ``output``.

    Micro-batches consist of whole files, so if a new job starts with too few, they are split into
    staged files that are read instead. The table directory is still monitored for all other files.
    """
    table = read_table(spark, folder, table_name)
    path = get_table_path(folder, table_name)
    n_files = len(table.inputFiles())
    is_directory = _is_directory(spark, path)
    staging = VersionedFolder(spark, f"{output}/staged/{table_name}")
    is_new_job = not staging.versions() and not _is_directory(
        spark, f"{output}/progress"
    )
    if is_new_job and (n_files < batches or not is_directory):
        writer = table.write.option(
            "maxRecordsPerFile", math.ceil(table.count() / batches)
        )
        with staging.new_version() as staging_path:
            writer.parquet(f"{staging_path}/pieces")
            _list_source_files(table).write.parquet(f"{staging_path}/files")
    if not staging.versions():
        return read_stream(spark, path, table_name, math.ceil(n_files / batches))

    original_files = spark.read.parquet(f"{staging.current()}/files").collect()
    is_staged = col("_metadata.file_path").isin(
        [file.file_path for file in original_files]
    )
    if not is_new_job and set(
        _list_source_files(table.filter(is_staged)).collect()
    ) != set(original_files):
        raise InputError(
            f"files of {table_name} changed after they were read; start a new output"
        )
    splits_path = f"{staging.current()}/pieces"
    n_splits = len(spark.read.schema(table.schema).parquet(splits_path).inputFiles())
    stream = read_stream(spark, splits_path, table_name, math.ceil(n_splits / batches))
    if not is_directory:
        return stream
    return stream.union(read_stream(spark, path, table_name).filter(~is_staged))


def _list_source_files(table: DataFrame) -> DataFrame:
    return table.select("_metadata.file_path", "_metadata.file_size").distinct()


def _is_directory(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.isDirectory(hadoop_path)
