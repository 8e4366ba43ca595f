"""Estimate how much implausible speeds and distances overstate or understate the CO2 totals."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcarbon.catalog import query
from fleetcarbon.dataset import TripData
from fleetcarbon.functions.aggregates import (
    round_for_ranking,
    sum_if,
    total_co2,
    trip_count,
)
from fleetcarbon.functions.clock import seconds_between
from fleetcarbon.functions.emissions import co2_kg
from fleetcarbon.functions.periods import month_of
from fleetcarbon.operators.cleaning import rides
from fleetcarbon.operators.columns import ROUTE, has_route
from fleetcarbon.operators.portions import in_portions
from fleetcarbon.operators.ranking import lower_medians
from fleetcarbon.session import materialize


def speed_classes(
    trips_df: DataFrame, min_mph: float = 1.0, max_mph: float = 80.0
) -> DataFrame:
    """Aggregate trips and CO2 by fleet, meter vendor and speed class, with each class's share of the vendor's CO2."""
    duration_seconds = seconds_between()
    rounded_mph = round_for_ranking("avg_mph")
    speed_class = (
        F.when(duration_seconds < 0, "negative_duration")
        .when(duration_seconds == 0, "zero_duration")
        # Rounding is slow, so short-circuit for the vast majority of trips that are already within the limits.
        .when(F.col("avg_mph").between(min_mph, max_mph), "plausible")
        .when(rounded_mph > max_mph, "too_fast")
        .when(rounded_mph < min_mph, "too_slow")
        .otherwise("plausible")
    )
    vendor_keys = ["vehicle_type", "vendorid"]
    totals_df = trips_df.groupBy(*vendor_keys, speed_class.alias("speed_class")).agg(
        trip_count(), total_co2()
    )
    vendor_kg = F.sum("total_co2_kg").over(Window.partitionBy(*vendor_keys))
    return totals_df.withColumn("co2_share", F.try_divide("total_co2_kg", vendor_kg))


def detours(
    trips_df: DataFrame, factor: Column, min_trips: int = 5, ratio: float = 2.0
) -> DataFrame:
    """Return trips longer than `ratio` times their route's exact median distance, with the CO2 of the excess miles.

    The trips are read twice, so the five required columns are materialized to avoid rerunning cleaning.
    """
    trip_cols = ["vehicle_type", "pickup", *ROUTE, "trip_distance"]
    route_trips_df = materialize(trips_df.filter(has_route()).select(*trip_cols))
    group_keys = [*ROUTE, "trip_distance"]
    counts_df = in_portions(
        route_trips_df, group_keys, lambda df: df.groupBy(*group_keys).agg(trip_count())
    )
    medians_df = lower_medians(counts_df, ROUTE, "trip_distance")
    baseline_df = materialize(medians_df.filter(F.col("n") >= min_trips))
    miles = F.col("trip_distance")
    median = F.col("median")
    return (
        route_trips_df.join(baseline_df, ROUTE)
        .filter(miles > ratio * median)
        .select(
            *trip_cols,
            F.col("n").alias("route_trips"),
            median.alias("median_miles"),
            co2_kg(miles - median, factor).alias("excess_kg"),
        )
    )


def estimate_unmetered(rides_df: DataFrame, factor: Column) -> DataFrame:
    """Estimate monthly CO2 for rides that are not `metered` by imputing their distance.

    Uses the median distance for the ride's fleet and route, falling back to the fleet-wide median.
    """
    is_metered = F.col("metered")
    route_keys = ["vehicle_type", *ROUTE]
    counts_df = materialize(
        rides_df.groupBy(
            *route_keys,
            is_metered,
            F.when(is_metered, F.col("trip_distance")).alias("miles"),
            F.when(~is_metered, month_of("pickup")).alias("month"),
        ).agg(trip_count())
    )
    distances_df = (
        counts_df.filter(is_metered)
        .groupingSets(
            [[*route_keys, "miles"], ["vehicle_type", "miles"]], *route_keys, "miles"
        )
        .agg(F.sum("n").alias("n"), (F.grouping(ROUTE[0]) == 1).alias("whole_fleet"))
        .filter(F.col("whole_fleet") | has_route())
    )
    medians_df = materialize(
        lower_medians(distances_df, [*route_keys, "whole_fleet"], "miles")
    )
    route_medians_df = medians_df.filter(~F.col("whole_fleet")).select(
        *route_keys, F.col("median").alias("route_miles")
    )
    fleet_medians_df = medians_df.filter("whole_fleet").select(
        "vehicle_type", F.col("median").alias("fleet_miles")
    )
    return (
        counts_df.filter(~is_metered)
        .join(route_medians_df, route_keys, "left")
        .join(F.broadcast(fleet_medians_df), "vehicle_type", "left")
        .groupBy("vehicle_type", "month")
        .agg(
            F.sum("n").alias("rides"),
            sum_if(F.col("route_miles").isNotNull(), "n").alias("from_route"),
            F.sum(
                F.col("n") * co2_kg(F.coalesce("route_miles", "fleet_miles"), factor)
            ).alias("recovered_kg"),
        )
    )


@query
def implausible_speed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report CO2 per meter vendor for trips that pass cleaning despite an implausible speed."""
    return speed_classes(TripData(spark, data_dir).enriched())


@query
def route_distance_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips far longer than the median for their pickup and dropoff zones, with their excess CO2."""
    data = TripData(spark, data_dir)
    return detours(data.clean(), data.factor())


@query
def recover_unmetered_co2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the CO2 missing from the totals because rides with an invalid distance are dropped."""
    data = TripData(spark, data_dir)
    return estimate_unmetered(rides(data.raw()), data.factor())
