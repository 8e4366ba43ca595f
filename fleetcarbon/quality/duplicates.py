"""Detect trips recorded more than once: exact duplicates, reversed charges and near-duplicates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcarbon.catalog import query
from fleetcarbon.dataset import TripData
from fleetcarbon.functions.aggregates import sum_or_zero, trip_count
from fleetcarbon.functions.clock import seconds_between, to_epoch_seconds
from fleetcarbon.operators.columns import ROUTE, identity_columns
from fleetcarbon.operators.frames import stack
from fleetcarbon.operators.key_filter import KeyFilter


def exact_copies(raw_df: DataFrame) -> DataFrame:
    """Return one row per duplicated record, with its number of `copies` and its source file count and month range."""
    counts_df = raw_df.groupBy(*identity_columns(raw_df)).agg(
        F.count("*").alias("copies"),
        F.size(F.collect_set("file_month")).cast("bigint").alias("files"),
        F.min("file_month").alias("first_file_month"),
        F.max("file_month").alias("last_file_month"),
    )
    return counts_df.filter(F.col("copies") > 1)


def match_reversals(trips_df: DataFrame) -> DataFrame:
    """Return monthly counts of reversals and matched charge-reversal pairs, with the double-counted CO2.

    A reversal matches a charge of the opposite amount for the same ride. Charges with the same key are
    interchangeable, so the pair count is the smaller of the two counts and no self-join is needed.
    Trips are prefiltered to those whose timestamps may match a reversal before being grouped by ride.
    """
    amount = F.col("total_amount")
    ride_keys = [
        "vehicle_type",
        "vendorid",
        "pickup",
        "dropoff",
        *ROUTE,
        "trip_distance",
    ]
    candidates_df = KeyFilter(
        trips_df.filter(amount < 0), ["pickup", "dropoff"]
    ).passing(trips_df)
    charges_df = candidates_df.groupBy(
        *ride_keys, F.abs(amount).alias("amount"), "month_of_year", "trip_co2_kgs"
    ).agg(
        F.count_if(amount > 0).alias("charges"),
        F.count_if(amount < 0).alias("reversals"),
    )
    monthly_counts_df = trips_df.groupBy("vehicle_type", "month_of_year").agg(
        trip_count()
    )
    pair_count = F.least("charges", "reversals")
    return (
        stack([charges_df, monthly_counts_df])
        .groupBy("vehicle_type", F.col("month_of_year").alias("month"))
        .agg(
            F.sum("n").alias("n"),
            sum_or_zero("reversals").alias("reversals"),
            sum_or_zero(pair_count).alias("pairs"),
            sum_or_zero(pair_count * F.col("trip_co2_kgs")).alias("double_counted_kg"),
        )
    )


def near_copies(trips_df: DataFrame, max_gap_seconds: int = 60) -> DataFrame:
    """Cluster trips with matching ride attributes whose consecutive pickups are at most `max_gap_seconds` apart.

    Trips in the same gap-sized time bucket always share a cluster, so they are pre-aggregated. With the default
    gap, the sessionization window then sees at most one row per minute, however often a ride is duplicated.
    """
    ride_keys = [
        "vehicle_type",
        "vendorid",
        *ROUTE,
        "passenger_count",
        "trip_distance",
        "duration_seconds",
    ]
    buckets_df = (
        trips_df.withColumn("duration_seconds", seconds_between())
        .dropna(subset=ride_keys)
        .groupBy(
            *ride_keys,
            F.floor(to_epoch_seconds("pickup") / (max_gap_seconds + 1)).alias("stretch")
        )
        .agg(
            F.min("pickup").alias("first_pickup"),
            F.max("pickup").alias("last_pickup"),
            trip_count(),
            F.max("trip_co2_kgs").alias("kg"),
        )
    )
    window = Window.partitionBy(*ride_keys).orderBy("stretch")
    first_epoch = to_epoch_seconds("first_pickup")
    last_epoch = to_epoch_seconds("last_pickup")
    adjacency_flags = {
        "joins_previous": first_epoch - F.lag(last_epoch).over(window)
        <= max_gap_seconds,
        "joins_next": F.lead(first_epoch).over(window) - last_epoch <= max_gap_seconds,
    }
    starts_cluster = ~F.col("joins_previous").eqNullSafe(True)
    clusters_df = (
        buckets_df.withColumns(adjacency_flags)
        .filter("n > 1 OR joins_previous OR joins_next")
        .withColumn(
            "cluster",
            F.count_if(starts_cluster).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*ride_keys, "cluster")
        .agg(
            F.min("first_pickup").alias("first_pickup"),
            F.max("last_pickup").alias("last_pickup"),
            F.sum("n").alias("n"),
            (F.max("kg") * (F.sum("n") - 1)).alias("excess_kg"),
        )
    )
    return clusters_df.drop("cluster")


@query
def duplicate_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicated raw records with their occurrence counts and the monthly files they appear in."""
    trip_cols = [
        "vehicle_type",
        "pickup",
        "dropoff",
        "pulocationid",
        "trip_distance",
        "total_amount",
    ]
    duplicates_df = exact_copies(TripData(spark, data_dir).raw())
    return duplicates_df.select(
        *trip_cols, "copies", "files", "first_file_month", "last_file_month"
    )


@query
def reversed_charge_co2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match reversed charges to their trips and report the CO2 still double-counted after deduplication."""
    return match_reversals(TripData(spark, data_dir).enriched())


@query
def near_duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rides recorded multiple times with slightly different timestamps or charges."""
    return near_copies(TripData(spark, data_dir).enriched())
