"""High-cardinality aggregation with a bounded number of groups per task."""

from collections.abc import Callable, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcarbon.operators.frames import stack
from fleetcarbon.session import MAX_PARTITIONS, PARQUET_BYTES_PER_PARTITION
from fleetcarbon.sources.files import FileSystem

# This many full trip rows produce a hash table of about 100 MB.
ROWS_PER_PORTION = 500_000
SAMPLES_PER_PORTION = 200

# Above this many files, looking up their sizes takes longer than sampling a small table.
MAX_SIZED_FILES = 64


class Census(NamedTuple):
    """Input statistics for an aggregation: the total row count and the size of the largest group."""

    rows: int
    largest_group: int


def in_portions(
    df: DataFrame,
    by: Sequence[str],
    agg_fn: Callable[[DataFrame], DataFrame],
    try_first: Sequence[str] = (),
    census: Census | None = None,
) -> DataFrame:
    """Apply `agg_fn` to `df` with bounded memory per task. It must only combine rows with equal `by` keys.

    Spark's map-side partial aggregation holds a whole file split in memory when keys rarely repeat. Large tables
    are therefore repartitioned first, regardless of the session's shuffle partition count. Only hot keys that
    would skew a partition are aggregated map-side.

    The input is sampled eagerly to find hot keys and choose the partition count; this never affects the result.
    A `census` from an earlier pass avoids that scan if it shows there are no hot keys.

    `try_first` may name a subset of `by` that is cheaper to sample. It is used as the partition key unless it has
    a hot key: rows sharing that key may all differ in other columns, so partial aggregation would not reduce them.
    """
    if df.isStreaming or not _reads_much(df):
        return agg_fn(df)
    if census and 2 * census.largest_group <= ROWS_PER_PORTION:
        n_tasks = max(
            census.rows // ROWS_PER_PORTION + 1,
            df.sparkSession.sparkContext.defaultParallelism,
        )
        return agg_fn(
            df.repartition(min(n_tasks, MAX_PARTITIONS), *[f"`{name}`" for name in by])
        )
    key_cols = [f"`{name}`" for name in try_first or by]
    key_hash = F.xxhash64(*key_cols)
    n = F.col("count")
    sampled = df.select(*key_cols).sample(
        min(SAMPLES_PER_PORTION / ROWS_PER_PORTION, 1.0), seed=0
    )
    counts = sampled.groupBy(key_hash.alias("key")).count()
    n_sampled, hot_keys = counts.agg(
        F.sum(n), F.collect_list(F.when(2 * n > SAMPLES_PER_PORTION, counts.key))
    ).first()
    n_partitions = min((n_sampled or 0) // SAMPLES_PER_PORTION + 1, MAX_PARTITIONS)
    if n_partitions == 1:
        return agg_fn(df)
    n_tasks = max(n_partitions, df.sparkSession.sparkContext.defaultParallelism)
    if not hot_keys:
        return agg_fn(df.repartition(n_tasks, *key_cols))
    if try_first:
        return in_portions(df, by, agg_fn)
    is_hot_key = key_hash.isin(hot_keys)
    return stack(
        map(
            agg_fn,
            [
                df.filter(~is_hot_key).repartition(n_tasks, *key_cols),
                df.filter(is_hot_key),
            ],
        )
    )


def _reads_much(df: DataFrame) -> bool:
    """Return whether the DataFrame's input files may be too large for a single task."""
    paths = [unquote(uri) for uri in df.inputFiles()]
    if len(paths) > MAX_SIZED_FILES:
        return True
    return (
        sum(FileSystem(df.sparkSession, path).size_of(path) for path in paths)
        > PARQUET_BYTES_PER_PARTITION
    )
