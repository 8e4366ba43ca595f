"""Skew-tolerant top-N rows, running totals and exact percentiles per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcarbon.operators.frames import join_nulls_equal
from fleetcarbon.session import SHUFFLE_PARTITIONS, checkpoint, materialize

MAX_WINDOW_ROWS = 200_000
SIZING_BUCKETS = 16_384
HOT_BUCKET_RATIO = 8


def top_rows(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top `limit` rows of each group, with a 1-based row number in `place`.

    For limits up to 1,000, Spark applies the limit within each task before the shuffle, so a huge
    group costs no more than a small one.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    top_n = df.withColumn("place", row_number).filter(F.col("place") <= limit)
    return top_n.withColumn("place", F.col("place").cast("bigint"))


def with_fleet_total(summary: DataFrame, measure: str, output_col: str) -> DataFrame:
    """Append each fleet's total of `measure` by broadcast join; a window would move all its rows into one task."""
    summary = checkpoint(summary)
    fleet_totals = summary.groupBy("vehicle_type").agg(F.sum(measure).alias(output_col))
    return summary.join(F.broadcast(fleet_totals), "vehicle_type")


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Column,
    measures: Sequence[str],
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """For each measure M, append its inclusive cumulative sum `M_through` and its group total `M_total`.

    `df` must have one row per group and `order_by` value. Regular groups use a plain window. Groups too large
    for one task are range-partitioned, summed per partition and offset by the totals of preceding partitions.
    """
    df = materialize(df)
    is_hot_key = _hot_group_test(df, by, max_window_rows)
    if is_hot_key is None:
        return _window_totals(df, by, order_by, measures)
    regular_totals = _window_totals(df.filter(~is_hot_key), by, order_by, measures)
    return regular_totals.unionByName(
        _sliced_totals(df.filter(is_hot_key), by, order_by, measures)
    )


def _hot_group_test(df: DataFrame, by: Sequence[str], max_rows: int) -> Column | None:
    """Return a predicate that covers all oversized groups, or None if there are none.

    Rows are counted per hash bucket, which bounds the counts collected regardless of the number of groups.
    """
    bucket = F.pmod(F.xxhash64(*by), F.lit(SIZING_BUCKETS))
    sizes = df.groupBy(bucket.alias("bucket")).count().toArrow().to_pydict()
    threshold = max(max_rows, HOT_BUCKET_RATIO * sum(sizes["count"]) / SIZING_BUCKETS)
    hot_buckets = [
        bucket_id
        for bucket_id, size in zip(sizes["bucket"], sizes["count"])
        if size > threshold
    ]
    return bucket.isin(hot_buckets) if hot_buckets else None


def _window_totals(
    df: DataFrame, by: Sequence[str], order_by: Column, measures: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*by).orderBy(order_by)
    frames = {
        "through": window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return df.withColumns(
        {
            f"{name}_{suffix}": F.sum(name).over(frame)
            for name in measures
            for suffix, frame in frames.items()
        }
    )


def _sliced_totals(
    df: DataFrame, by: Sequence[str], order_by: Column, measures: Sequence[str]
) -> DataFrame:
    # Range boundaries are sampled, so materialize the partition IDs before anything depends on them.
    sliced = materialize(
        df.repartitionByRange(*by, order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    slice_keys = [*by, "_slice"]
    slice_window = Window.partitionBy(*by).orderBy("_slice")
    preceding_frame = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Only a partition's first and last groups can span partitions: at most two offset rows per shuffle partition.
    offsets = (
        sliced.groupBy(*slice_keys)
        .agg(*[F.sum(name).alias(name) for name in measures])
        .select(
            *slice_keys,
            F.count("*").over(full_frame).alias("_slices"),
            *[
                F.sum(name).over(preceding_frame).alias(f"_{name}_before")
                for name in measures
            ],
            *[
                F.sum(name).over(full_frame).alias(f"_{name}_overall")
                for name in measures
            ],
        )
        .filter(F.col("_slices") > 1)
    )
    n_partitions = int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    partial_totals = _window_totals(
        sliced.repartitionById(n_partitions, "_slice"), slice_keys, order_by, measures
    )
    adjusted_cols = {}
    for name in measures:
        adjusted_cols[f"{name}_through"] = F.col(f"{name}_through") + F.coalesce(
            f"_{name}_before", F.lit(0)
        )
        adjusted_cols[f"{name}_total"] = F.coalesce(f"_{name}_overall", f"{name}_total")
    joined = join_nulls_equal(partial_totals, F.broadcast(offsets), slice_keys, "left")
    return joined.withColumns(adjusted_cols).select(
        *partial_totals.drop("_slice").columns
    )


def value_at(value_col: str, position: Column) -> Column:
    """Build an aggregate over running totals of `n` that returns the value at a zero-based position."""
    return F.min(F.when(F.col("n_through") > position, F.col(value_col)))


def interpolated_percentile(value_col: str, quantile: float) -> Column:
    """Build an aggregate over running totals of `n` that returns the exact, linearly interpolated percentile."""
    position = quantile * (F.col("n_total") - 1)
    lower = value_at(value_col, F.floor(position))
    upper = value_at(value_col, F.ceil(position))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def lower_medians(counts: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's size `n` and exact `median`, using the lower middle value for even-sized groups.

    `counts` must have one row per group and value, with the number of occurrences in `n`.
    """
    median_rank = F.expr("(n_total + 1) div 2")
    cumulative = running_totals(counts, by, F.col(value_col), ["n"])
    is_median = (F.col("n_through") >= median_rank) & (
        F.col("n_through") - F.col("n") < median_rank
    )
    return cumulative.filter(is_median).select(
        *by, F.col("n_total").alias("n"), F.col(value_col).alias("median")
    )
