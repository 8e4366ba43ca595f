"""The clean stage: write each fleet's valid, deduplicated trips and reconcile the rejected rows."""

import logging
from collections.abc import Mapping
from dataclasses import astuple

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from fleetcarbon.catalog import query
from fleetcarbon.dataset import TripData, read_stage
from fleetcarbon.fleets import FLEETS, Fleet
from fleetcarbon.operators.cleaning import CleaningRules, clean, plausible
from fleetcarbon.operators.columns import (
    DELIVERY_COLUMNS,
    ROUTE,
    TripColumns,
    as_wall_clock,
    identity_columns,
    unify,
)
from fleetcarbon.operators.frames import (
    fleet_frame,
    fresh_name,
    local_frame,
    repeat_rows,
    stack,
)
from fleetcarbon.operators.key_filter import KeyFilter
from fleetcarbon.quality.checks import DataTestError, cleaning_checks
from fleetcarbon.session import concurrently, materialize, side_by_side
from fleetcarbon.sources.trip_tables import TripTable, by_pickup_month, pickup_month_of
from fleetcarbon.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

HOLDS_FILE = "holds_"
QUARANTINE = "rejected_trips"
MAIN_COLUMNS = [
    "vehicle_type",
    "pickup",
    "dropoff",
    "passenger_count",
    "trip_distance",
    *ROUTE,
    "total_amount",
]

# About 700 KB of Parquet. Below this threshold, trips are repartitioned to avoid writing small files.
MIN_ROWS_PER_FILE = 32_768


def cleaning_summary(
    raw_df: DataFrame, clean_df: DataFrame, rules: CleaningRules
) -> DataFrame:
    """Return per-fleet row counts before and after cleaning, and the remaining violations of each rule."""
    before_df = raw_df.select("vehicle_type", F.lit(False).alias("is_clean"))
    return (
        stack(
            [
                before_df,
                clean_df.withColumn("is_clean", F.lit(True)),
                fleet_frame(raw_df.sparkSession),
            ]
        )
        .groupBy("vehicle_type")
        .agg(
            F.count_if(~F.col("is_clean")).alias("rows_before"),
            F.count_if("is_clean").alias("rows_after"),
            *[check.violations.alias(check.name) for check in cleaning_checks(rules)],
        )
    )


def ride_key(trips_df: DataFrame) -> Column:
    """Hash the required columns. Duplicate trips share a hash across tables as long as the column types match."""
    return F.xxhash64(*astuple(TripColumns.of(trips_df)))


def clean_by_month(
    raw_df: DataFrame, rules: CleaningRules, dup_keys_df: DataFrame | None = None
) -> DataFrame:
    """Return clean trips with their `pickup_month`, ready to write, shuffling few full rows.

    Most rows are unique and arrive in the file for their pickup month. These are identified by counting hashes and
    written without a shuffle. The rest are deduplicated on the full row and repartitioned, so hash collisions do
    not affect the result.

    Pass `dup_keys_df` to skip the count. Its single column must contain the `ride_key` of every duplicated trip.
    """
    if "file_month" not in raw_df.columns or not _fills_files(raw_df):
        return by_pickup_month(clean(raw_df, rules))
    valid_df = plausible(raw_df, rules)
    key = fresh_name()
    if dup_keys_df is None:
        dup_keys_df = materialize(
            valid_df.groupBy(ride_key(valid_df).alias(key))
            .count()
            .filter(F.col("count") > 1)
            .select(key)
        )
    # Rows delivered in another month's file get a null key, so they are always shuffled.
    valid_df = valid_df.withColumn(
        key, F.when(_is_on_time(valid_df), ride_key(valid_df))
    )
    shuffle_filter = KeyFilter(
        local_frame(raw_df.sparkSession, [[None]], {key: "bigint"}).union(dup_keys_df),
        [key],
    )
    unshuffled_df = (
        shuffle_filter.failing(valid_df)
        .drop(key, *DELIVERY_COLUMNS)
        .select("*", pickup_month_of(valid_df))
    )
    return stack(
        [
            unshuffled_df,
            by_pickup_month(
                clean(materialize(shuffle_filter.passing(valid_df).drop(key)), rules)
            ),
        ]
    )


def _is_on_time(raw_df: DataFrame) -> Column:
    return F.col("file_month").eqNullSafe(pickup_month_of(raw_df))


def _fills_files(raw_df: DataFrame) -> bool:
    """Return whether the average on-time row count per Spark partition and month reaches `MIN_ROWS_PER_FILE`."""
    partition_counts_df = (
        raw_df.filter(_is_on_time(raw_df))
        .groupBy(F.spark_partition_id(), "file_month")
        .count()
    )
    return (
        partition_counts_df.agg(F.avg("count")).first()[0] or 0
    ) >= MIN_ROWS_PER_FILE


def write_stage(
    warehouse: Warehouse, stage: str, trips: Mapping[Fleet, DataFrame]
) -> None:
    """Overwrite each fleet's table for a stage, partitioned by pickup month."""
    concurrently(
        warehouse.spark,
        lambda fleet: TripTable(warehouse, fleet.table(stage)).write(trips[fleet]),
        trips,
    )


def store_clean(data: TripData, warehouse: Warehouse) -> list[Row]:
    """Overwrite the `FLEET_clean` tables, keeping the raw column names, and return their `cleaning_summary`.

    Nothing is written if any fleet lacks a required column.
    """
    write_stage(
        warehouse,
        "clean",
        {fleet: clean(raw_df, data.rules) for fleet, raw_df in data.raw_tables.items()},
    )
    note_cleaned_files(data, warehouse)
    summary = sorted(
        cleaning_summary(
            data.raw(), read_stage(warehouse, "clean"), data.rules
        ).collect()
    )
    for row in summary:
        log.info(
            "Cleaned: %s",
            ", ".join(f"{name} = {value}" for name, value in row.asDict().items()),
        )
    return summary


def note_cleaned_files(data: TripData, warehouse: Warehouse) -> None:
    """Add a marker to the clean tables for each processed source file, so later merges skip it."""
    markers = [
        (fleet.table("clean"), f"{HOLDS_FILE}{month}")
        for fleet in FLEETS
        for month in data.tables.partition_values(fleet.table("trips"), "file_month")
    ]
    concurrently(data.spark, lambda marker: warehouse.mark(*marker), markers)


def failed_rows(raw_df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return the raw rows that fail validation, with the names of all failed rules in `reasons`."""
    failures = rules.failures(TripColumns.of(raw_df))
    reasons = F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in failures.items()]
    )
    return (
        as_wall_clock(raw_df)
        .withColumn("reasons", reasons)
        .filter(F.col("reasons") != "")
    )


def tally_copies(raw_df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Count duplicates, returning one row per valid record and source file.

    `is_first` flags the record's earliest file, and `surplus` is the number of duplicates to drop. Aggregating
    before the window reduces its input to one row per record and file.
    """
    identity_cols = identity_columns(raw_df)
    counts_df = plausible(raw_df, rules).groupBy(*identity_cols, "file_month").count()
    is_first = F.col("file_month") == F.min("file_month").over(
        Window.partitionBy(*identity_cols)
    )
    duplicate_count = F.col("count") - F.col("is_first").cast("int")
    return (
        counts_df.withColumn("is_first", is_first)
        .withColumn("surplus", duplicate_count)
        .drop("count")
    )


def store_clean_and_rejected(data: TripData, warehouse: Warehouse) -> None:
    """Overwrite the clean tables and the quarantine table of rejected rows. Fails unless row counts reconcile."""
    raw_tables = data.raw_tables
    duplicate_counts = concurrently(
        data.spark,
        materialize,
        [tally_copies(raw_df, data.rules) for raw_df in raw_tables.values()],
    )
    clean_dfs, rejected_dfs = {}, {}
    for (fleet, raw_df), counts_df in zip(raw_tables.items(), duplicate_counts):
        clean_dfs[fleet] = counts_df.filter("is_first").select(
            *identity_columns(raw_df)
        )
        duplicates_df = repeat_rows(counts_df.drop("is_first"), "surplus").withColumn(
            "reasons", F.lit("duplicate")
        )
        rejected_dfs[fleet] = stack([failed_rows(raw_df, data.rules), duplicates_df])
    side_by_side(
        data.spark,
        lambda: write_stage(warehouse, "clean", clean_dfs),
        lambda: warehouse.write(QUARANTINE, unify(rejected_dfs)),
    )
    note_cleaned_files(data, warehouse)
    reconcile(data.raw(), read_stage(warehouse, "clean"), warehouse.read(QUARANTINE))


def reconcile(raw_df: DataFrame, clean_df: DataFrame, rejected_df: DataFrame) -> None:
    """Raise DataTestError unless each fleet's clean and rejected row counts sum to its raw row count."""
    signed_df = stack(
        df.select("vehicle_type", F.lit(sign).alias("sign"))
        for df, sign in ((raw_df, 1), (clean_df, -1), (rejected_df, -1))
    )
    mismatches = (
        signed_df.groupBy("vehicle_type")
        .agg(F.sum("sign").alias("rows"))
        .filter("rows != 0")
        .collect()
    )
    if mismatches:
        raise DataTestError(
            f"Raw rows that are neither kept nor dropped: {dict(mismatches)}"
        )


@query
def clean_trips(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Remove duplicate and invalid trips, write and verify the clean tables, and return their trips."""
    warehouse = Warehouse(spark, out_dir)
    store_clean(TripData(spark, data_dir), warehouse)
    return read_stage(warehouse, "clean").select(
        *MAIN_COLUMNS, "vendorid", "store_and_fwd_flag"
    )


@query
def quarantine_rejected_trips(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine every raw row that cleaning rejects, with its rejection reasons for auditing."""
    warehouse = Warehouse(spark, out_dir)
    store_clean_and_rejected(TripData(spark, data_dir), warehouse)
    return warehouse.read(QUARANTINE).select(
        "vehicle_type",
        "file_month",
        "pickup",
        "dropoff",
        "passenger_count",
        "trip_distance",
        "total_amount",
        "reasons",
    )
