"""Spark session setup and job utilities: shared scratch space, lineage truncation and concurrent actions."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from fleetcarbon.sources.files import FileSystem

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
MAX_PARALLEL_ACTIONS = 8

# At this many open writers, a task falls back to sorting its remaining rows. Twelve monthly partitions stay below it.
MAX_OPEN_FILES = 13

# Records the partition count last set by `widen_shuffles`, to distinguish it from a user override.
WIDENED_PARTITIONS = "spark.fleetcarbon.widenedPartitions"

# Trip rows are about eight times larger in memory than in Parquet, so this yields tasks of about 256 MB.
PARQUET_BYTES_PER_PARTITION = 32 * 1024**2

# Beyond this, tracking shuffle blocks costs more than letting larger tasks spill.
MAX_PARTITIONS = 200_000

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Monthly merges, micro-batches and graph iterations repeat their plans, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Spread a small fleet's few small files across all cores.
    "spark.sql.files.openCostInBytes": "1m",
    # Ten years is 120 monthly partitions, which are faster to list on the driver than with a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Recording Python call sites costs several JVM calls for each column operation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SETTINGS_LOCK = threading.RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. The tuning does not affect results."""
    builder = SparkSession.builder.appName("fleetcarbon").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def partitions_for(spark: SparkSession, parquet_bytes: int) -> int:
    """Estimate the shuffle partition count for full trip rows from their size in Parquet."""
    return max(
        spark.sparkContext.defaultParallelism,
        min(parquet_bytes // PARQUET_BYTES_PER_PARTITION, MAX_PARTITIONS),
    )


def widen_shuffles(spark: SparkSession, paths: Iterable[str]) -> None:
    """Increase the session's shuffle partition count to fit the tables at `paths`, unless the user has set it.

    The setting is never restored or lowered, because DataFrames are evaluated lazily. AQE coalesces small partitions.
    """
    if spark.conf.get(SHUFFLE_PARTITIONS, None) not in (
        None,
        spark.conf.get(WIDENED_PARTITIONS, None),
    ):
        return
    num_partitions = partitions_for(
        spark, sum(FileSystem(spark, path).size_of(path) for path in paths)
    )
    if num_partitions > int(spark.conf.get(SHUFFLE_PARTITIONS)):
        spark.conf.set(WIDENED_PARTITIONS, num_partitions)
        spark.conf.set(SHUFFLE_PARTITIONS, num_partitions)


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override SQL settings within a block, holding a lock, and restore the previous values on exit."""
    with _SETTINGS_LOCK:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


@contextmanager
def bounded_writes(spark: SparkSession) -> Iterator[None]:
    """Limit task memory use within a block that writes full trip rows partitioned by month.

    By default, Spark sorts a task's entire input split before writing. Concurrent output writers avoid that sort,
    and splits are kept small in case a task reaches the writer limit and falls back to sorting.
    """
    split_bytes = min(
        spark._jconf.filesMaxPartitionBytes(), PARQUET_BYTES_PER_PARTITION
    )
    settings = {
        SPLIT_BYTES: str(split_bytes),
        OPEN_FILES: spark.conf.get(OPEN_FILES, str(MAX_OPEN_FILES)),
    }
    with temporary_settings(spark, settings):
        yield


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by `spark.checkpoint.dir`.

    It may be left unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="fleetcarbon-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/fleetcarbon-{spark.sparkContext.applicationId}/{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint an aggregated DataFrame to the shared directory, so it survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a Parquet table in the shared directory and read it back.

    Unlike a checkpoint, the table is compressed, supports column pruning and has accurate size statistics,
    which Spark uses to decide on broadcast joins.
    """
    spark = rows.sparkSession
    path = scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run an independent Spark action per item in a thread pool, so small jobs use cores that large ones leave idle."""
    with ThreadPoolExecutor(MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def side_by_side(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently and return their results in order."""
    return concurrently(spark, lambda action: action(), actions)
