"""Audit the raw source files before cleaning: completeness, changes between versions and column profiles."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegralType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from fleetcarbon.catalog import query
from fleetcarbon.dataset import TripData
from fleetcarbon.fleets import YELLOW, get_stage_table_names
from fleetcarbon.functions.aggregates import sum_if
from fleetcarbon.operators.columns import identity_columns
from fleetcarbon.operators.frames import fleet_frame, local_frame, stack
from fleetcarbon.session import materialize
from fleetcarbon.sources.warehouse import Warehouse


def file_coverage(raw_df: DataFrame, years: range) -> DataFrame:
    """Flag missing files and count pickups in, before and after the file month, per fleet and month of `years`."""
    all_months = F.expr(
        f"explode(sequence(DATE '{years[0]}-01-01', DATE '{years[-1]}-12-01', INTERVAL 1 MONTH))"
    )
    expected_df = fleet_frame(raw_df.sparkSession).withColumn("file_month", all_months)
    actual_df = raw_df.filter(F.year("file_month").between(years[0], years[-1])).select(
        "vehicle_type",
        "file_month",
        F.trunc("pickup", "month").alias("pickup_month"),
        F.lit(True).alias("is_row"),
    )
    pickup_month = F.col("pickup_month")
    file_month = F.col("file_month")
    return (
        stack([actual_df, expected_df])
        .groupBy("vehicle_type", "file_month")
        .agg(
            (F.count("is_row") == 0).alias("missing"),
            F.count("is_row").alias("row_count"),
            F.count_if(pickup_month == file_month).alias("in_month"),
            F.count_if(pickup_month < file_month).alias("before_month"),
            F.count_if(pickup_month > file_month).alias("after_month"),
            F.count_if(F.col("is_row") & pickup_month.isNull()).alias("no_pickup"),
        )
    )


def compare_issues(originals_df: DataFrame, reissues_df: DataFrame) -> DataFrame:
    """Count unchanged, removed and added rows, including duplicates, between consecutive versions of each file.

    Each row is emitted for its own version and the next, so a single aggregation can match identical rows.
    The version list is materialized first so that Spark knows its size and can join it without shuffling the
    trip rows. Files that were never reissued are pruned at the scan.
    """
    version_keys = ["file_month", "issued_at"]
    window = Window.partitionBy("file_month").orderBy("issued_at")
    versions_df = materialize(
        reissues_df.select(*version_keys)
        .distinct()
        .withColumns(
            {
                "successor": F.lead("issued_at").over(window),
                "number": F.row_number().over(window),
            }
        )
    )
    earliest_df = versions_df.filter(F.col("number") == 1).select(*version_keys)
    superseded_df = reissues_df.join(
        versions_df.filter(F.col("successor").isNotNull()), version_keys
    )
    previous_df = stack(
        [
            originals_df.join(earliest_df, "file_month"),
            superseded_df.withColumn("issued_at", F.col("successor")),
        ]
    ).drop("successor", "number")
    union_df = stack(
        [
            previous_df.withColumn("is_new", F.lit(False)),
            reissues_df.withColumn("is_new", F.lit(True)),
        ]
    )
    counts_df = union_df.groupBy(*union_df.drop("is_new").columns).agg(
        F.count_if(~F.col("is_new")).alias("before"),
        F.count_if("is_new").alias("after"),
    )
    rows_before = F.sum("before")
    rows_after = F.sum("after")
    unchanged = F.sum(F.least("before", "after"))
    return counts_df.groupBy(*version_keys).agg(
        rows_before.alias("rows_before"),
        rows_after.alias("rows_after"),
        unchanged.alias("unchanged"),
        (rows_before - unchanged).alias("removed"),
        (rows_after - unchanged).alias("added"),
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the row count, null count, exact distinct count and range of each trip column, reading it once.

    Grouping by value distributes even very high-cardinality columns, such as timestamps, across all tasks.
    Columns are keyed by an integer until the final join, as it is much cheaper to hash than table and column names.
    """
    spark = next(iter(tables.values())).sparkSession
    columns, unpivoted_by_type = [], defaultdict(list)
    for table_name, df in tables.items():
        exprs_by_type = defaultdict(list)
        for col_name in identity_columns(df):
            dtype = _profiled_as(df.schema[col_name].dataType)
            exprs_by_type[dtype].append(
                f"{len(columns)}, CAST(`{col_name}` AS {dtype})"
            )
            columns.append((len(columns), table_name, col_name))
        for dtype, exprs in exprs_by_type.items():
            unpivoted_by_type[dtype].append(
                df.selectExpr(
                    f"stack({len(exprs)}, {', '.join(exprs)}) AS (column_no, value)"
                )
            )

    profiles_df = stack(
        _profile_cells(stack(dfs), dtype) for dtype, dfs in unpivoted_by_type.items()
    )
    names_df = local_frame(
        spark,
        columns,
        {"column_no": "int", "table_name": "string", "column_name": "string"},
    )
    joined_df = names_df.join(F.broadcast(profiles_df), "column_no", "left").drop(
        "column_no"
    )
    return joined_df.fillna(0, ["row_count", "null_count", "distinct_count"])


def _profiled_as(dtype: DataType) -> str:
    """Return the widest type in the same type family, so that casting preserves distinct values."""
    if isinstance(dtype, NumericType):
        return "bigint" if isinstance(dtype, IntegralType) else "double"
    return (
        "timestamp_ntz"
        if isinstance(dtype, (TimestampNTZType, TimestampType))
        else "string"
    )


def _profile_cells(unpivoted_df: DataFrame, dtype: str) -> DataFrame:
    """Aggregate unpivoted values into one profile row per source column."""
    value, null_value = F.col("value"), F.lit(None)
    numeric_value = (value if dtype in ("bigint", "double") else null_value).cast(
        "double"
    )
    timestamp_value = (value if dtype == "timestamp_ntz" else null_value).cast(
        "timestamp_ntz"
    )
    return (
        unpivoted_df.groupBy("column_no", value)
        .count()
        .groupBy("column_no")
        .agg(
            F.sum("count").alias("row_count"),
            sum_if(value.isNull(), "count").alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.min(numeric_value).alias("min_number"),
            F.max(numeric_value).alias("max_number"),
            F.min(timestamp_value).alias("min_time"),
            F.max(timestamp_value).alias("max_time"),
        )
    )


@query
def monthly_file_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check ten years of source data for missing monthly files and rows dated outside their file's month."""
    data = TripData.decade(spark, data_dir)
    return file_coverage(data.raw(), data.rules.years)


@query
def reissue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unchanged, removed and added rows in each reissued monthly file relative to its previous version."""
    warehouse = Warehouse(spark, data_dir)
    return compare_issues(
        warehouse.read(YELLOW.table("trips")), warehouse.read(YELLOW.table("reissues"))
    )


@query
def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw trip column to help decide which columns to load and which cleaning rules are needed."""
    warehouse = Warehouse(spark, data_dir)
    return profile_columns(
        {
            name: warehouse.read(name)
            for name in get_stage_table_names("trips")
            + get_stage_table_names("archive")
        }
    )
