"""Intermediate tables in the cluster's shared folder, which truncate lineage and survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from fleetcarbon.session import (
    SHUFFLE_PARTITIONS,
    scratch_path,
    shared_folder,
    temporary_settings,
)
from fleetcarbon.sources.files import FileSystem

Store = Callable[[DataFrame], DataFrame]

# Upstream shuffle files are no longer needed once a table is written.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 16 * 2**20,
}
NARROW_PARTITIONS_PER_TASK = 16


def keep(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to a scratch table that is retained so lazy results can read it later."""
    return _materialize(rows, scratch_path(rows.sparkSession))


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that materializes DataFrames to temporary tables, which are deleted on exit."""
    parent = shared_folder(spark)
    table_ids = count()
    with FileSystem(spark, parent).temporary_folder(parent) as folder:
        yield lambda rows: _materialize(rows, f"{folder}/{next(table_ids)}")


def for_narrow_rows(store: Store) -> Store:
    """Wrap `store` to coalesce partitions before writing rows that have only a few numeric columns.

    Shuffle partitions are sized for text. One file per partition would be so small that opening it dominates read time.
    """

    def coalesce_and_store(rows: DataFrame) -> DataFrame:
        spark = rows.sparkSession
        n_tasks = int(spark.conf.get(SHUFFLE_PARTITIONS)) // NARROW_PARTITIONS_PER_TASK
        return store(rows.coalesce(max(n_tasks, spark.sparkContext.defaultParallelism)))

    return coalesce_and_store


def _materialize(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    with temporary_settings(spark, SHUFFLE_CLEANUP_CONF):
        rows.write.options(**PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
