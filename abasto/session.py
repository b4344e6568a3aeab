"""Spark session setup and helpers for storing intermediate results that survive executor loss."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

# Static settings that Spark only accepts at session startup.
STARTUP_SETTINGS = {
    # Above 2000 partitions, Spark otherwise reports average block sizes, which hides skew.
    "spark.shuffle.accurateBlockSkewedFactor": "2",
    # Recording a Python call site per column expression dominates planning time for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The report alone generates more classes than the default of 100, thrashing the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Delete checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}

TUNING_SETTINGS = {
    # Lookup joins rely on AQE for runtime size statistics and for splitting skewed partitions.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    # Use a shuffled hash join when lookup partitions are this small to avoid sorting the wide side.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
    # Python workers receive long strings and whole files, so 10,000-row batches would be too large.
    "spark.sql.execution.arrow.maxBytesPerBatch": "15MB",
    # Streaming state holds one row per order line, which is too much for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 << 20
_TARGET_TASK_BYTES = 32 << 20

_intermediate_dir: ContextVar[str | None] = ContextVar("steps_folder", default=None)


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a tuned session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("abasto")
    if master:
        builder = builder.master(master)
    return tune_session(
        builder.config(map={**STARTUP_SETTINGS, **(conf or {})}).getOrCreate()
    )


def tune_session(spark: SparkSession) -> SparkSession:
    """Apply ``TUNING_SETTINGS`` to a running session without overriding explicitly set values."""
    for key, value in TUNING_SETTINGS.items():
        # An unset adaptive setting falls back to its non-adaptive counterpart, so check both.
        if all(
            spark.conf.get(name, None) is None
            for name in {key, key.replace("adaptive.", "")}
        ):
            spark.conf.set(key, value)
    for flag in ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled"):
        if spark.conf.get(flag).lower() != "true":
            log.warning("%s is off, so a hot join key will be left to one task", flag)
    return spark


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if not checkpoint_dir:
        if not _is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="abasto-")
    if not current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared checkpoint directory."""
    return f"{_intermediate_dir.get() or get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, preserving partitioning and order."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, label: str, *partition_by: str) -> DataFrame:
    """Materialize ``rows`` as Parquet so downstream plans get pruning and accurate size stats."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_cleanup(
    spark: SparkSession, label: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build``, then delete the intermediate results it wrote.

    Each call uses its own intermediate directory. Shuffle files are deleted after each step.
    """
    intermediate_dir = new_scratch_path(spark, f"{label}-steps")
    context = copy_context()
    context.run(_intermediate_dir.set, intermediate_dir)
    try:
        with _enable_shuffle_cleanup(spark):
            return materialize(context.run(build), label)
    finally:
        file_system, path = resolve_hadoop_path(spark, intermediate_dir)
        file_system.delete(path, True)


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to use all cores."""
    n_tasks = spark.sparkContext.defaultParallelism
    if not _is_local_mode(spark):
        # A cluster may still be scaling up, and shorter tasks lose less work on failure.
        n_tasks = max(n_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return n_tasks


def repartition_across_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small but compute-intensive DataFrame across all cores."""
    return rows.repartition(get_parallelism(rows.sparkSession), *keys)


def is_small_scan(scan: DataFrame) -> bool:
    """Return whether the input files of ``scan`` are too small to yield one split per core."""
    n_cores = scan.sparkSession.sparkContext.defaultParallelism
    return _estimate_size_bytes(scan) < n_cores * _MIN_SPLIT_BYTES


def coalesce_by_size(scan: DataFrame) -> DataFrame:
    """Coalesce ``scan`` so its task count depends on data size, not the number of small files."""
    n_cores = scan.sparkSession.sparkContext.defaultParallelism
    return scan.coalesce(max(n_cores, _estimate_size_bytes(scan) // _TARGET_TASK_BYTES))


def repartition_if_small(scan: DataFrame, *keys: str) -> DataFrame:
    """Apply :func:`repartition_across_cores` to a small scan. Large scans are not shuffled."""
    return repartition_across_cores(scan, *keys) if is_small_scan(scan) else scan


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently so that small jobs do not leave cores idle."""
    with ThreadPoolExecutor(max_workers=max(1, len(actions))) as pool:
        wrapped_actions = map(inheritable_thread_target(spark), actions)
        futures = [
            pool.submit(copy_context().run, action) for action in wrapped_actions
        ]
        return [future.result() for future in futures]


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    if spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_KEY)


def _estimate_size_bytes(scan: DataFrame) -> int:
    return scan._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
