"""Exact distributions of trip distance, speed and CO2.

Rows are pre-aggregated by value before sorting, and `running_totals` splits groups that are still too large.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcarbon.catalog import query
from fleetcarbon.dataset import TripData
from fleetcarbon.functions.aggregates import total_co2, trip_count
from fleetcarbon.functions.clock import seconds_between
from fleetcarbon.functions.emissions import speed_mph
from fleetcarbon.functions.periods import hour_of, month_of
from fleetcarbon.operators.columns import ROUTE
from fleetcarbon.operators.ranking import (
    interpolated_percentile,
    running_totals,
    top_rows,
)


def heaviest_trips(trips: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top trips by CO2 per fleet and month, breaking ties by earliest times, then lowest zone IDs."""
    tie_breakers = ["pickup", "dropoff", *ROUTE]
    order_by = [F.desc("trip_co2_kgs"), *map(F.asc_nulls_last, tie_breakers)]
    top_trips = top_rows(
        trips.withColumnRenamed("month_of_year", "month"),
        ["vehicle_type", "month"],
        order_by,
        limit,
    )
    return top_trips.select(
        "vehicle_type", "month", "place", *tie_breakers, "trip_distance", "trip_co2_kgs"
    )


def mile_bands(trips: DataFrame) -> DataFrame:
    """Aggregate trips and CO2 by distance rounded up to a whole mile, with cumulative shares per fleet."""
    bands = trips.groupBy(
        "vehicle_type", F.ceil("trip_distance").alias("up_to_miles")
    ).agg(trip_count(), total_co2())
    window = Window.partitionBy("vehicle_type")
    share_measures = {
        "cumulative_trip_share": "n",
        "cumulative_co2_share": "total_co2_kg",
    }
    return bands.withColumns(
        {
            name: F.try_divide(
                F.sum(measure).over(window.orderBy("up_to_miles")),
                F.sum(measure).over(window),
            )
            for name, measure in share_measures.items()
        }
    )


def concentration_curve(trips: DataFrame) -> DataFrame:
    """Compute the CO2 of each fleet's top 1, 2, ... 100 percent of trips by emissions, rounding trip counts up."""
    trip_kg = F.col("trip_co2_kgs")
    counts = (
        trips.groupBy("vehicle_type", trip_kg)
        .agg(trip_count())
        .withColumn("kg", trip_kg * F.col("n"))
    )
    cumulative = running_totals(counts, ["vehicle_type"], trip_kg.desc(), ["n", "kg"])
    # For each distinct CO2 value, find the percent cutoffs that fall within its rank range.
    min_pct = F.expr("100 * (n_through - n) div n_total + 1")
    max_pct = F.expr("100 * n_through div n_total")
    cutoffs = cumulative.filter(min_pct <= max_pct).withColumn(
        "top_percent", F.explode(F.sequence(min_pct, max_pct))
    )
    top_count = F.expr("(top_percent * n_total + 99) div 100")
    top_kg = F.col("kg_through") - (F.col("n_through") - top_count) * trip_kg
    share = F.when(top_count == F.col("n_total"), 1.0).otherwise(
        F.try_divide(top_kg, F.col("kg_total"))
    )
    return cutoffs.select(
        "vehicle_type",
        "top_percent",
        top_count.alias("n"),
        trip_kg.alias("min_co2"),
        top_kg.alias("total_co2_kg"),
        share.alias("co2_share"),
    )


def speed_spread(
    trips: DataFrame, percentiles: Sequence[int] = (10, 50, 90)
) -> DataFrame:
    """Compute exact speed percentiles and overall speed by fleet and pickup hour, for trips of positive duration."""
    valid_trips = trips.withColumn("seconds", seconds_between()).filter(
        F.col("seconds") > 0
    )
    group_keys = ["vehicle_type", "hour_of_day"]
    counts = (
        valid_trips.withColumn("hour_of_day", hour_of("pickup"))
        .groupBy(
            *group_keys,
            speed_mph(F.col("trip_distance"), F.col("seconds")).alias("mph"),
        )
        .agg(
            trip_count(),
            F.sum("trip_distance").alias("miles"),
            F.sum("seconds").alias("seconds"),
        )
    )
    return (
        running_totals(counts, group_keys, F.col("mph"), ["n"])
        .groupBy(*group_keys)
        .agg(
            F.sum("n").alias("n"),
            *[
                interpolated_percentile("mph", pct / 100).alias(f"p{pct}_mph")
                for pct in percentiles
            ],
            speed_mph(F.sum("miles"), F.sum("seconds")).alias("overall_mph"),
        )
    )


def distance_drift(trips: DataFrame) -> DataFrame:
    """Compute the two-sample Kolmogorov-Smirnov statistic of each month's trip distances against the prior month."""
    counts = trips.groupBy(
        "vehicle_type", month_of("pickup").alias("month"), "trip_distance"
    ).agg(trip_count())
    group_keys = ["vehicle_type", "month"]
    paired_counts = (
        counts.selectExpr(
            "vehicle_type",
            "trip_distance",
            "stack(2, month, n, 0L, month + 1, 0L, n) AS (month, now, before)",
        )
        .groupBy(*group_keys, "trip_distance")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    )
    cdf_diff = F.abs(
        F.col("now_through") / F.col("now_total")
        - F.col("before_through") / F.col("before_total")
    )
    return (
        running_totals(
            paired_counts, group_keys, F.col("trip_distance"), ["now", "before"]
        )
        .filter("now_total > 0 AND before_total > 0")
        .groupBy(*group_keys)
        .agg(
            F.sum("now").alias("n"),
            F.sum("before").alias("n_previous"),
            F.max(cdf_diff).alias("max_gap"),
        )
    )


@query
def top_trips_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten trips with the most CO2 for each fleet and month."""
    return heaviest_trips(TripData(spark, data_dir).enriched())


@query
def distance_band_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of trips and CO2 by trip distance, in one-mile bands."""
    return mile_bands(TripData(spark, data_dir).enriched())


@query
def co2_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each fleet's CO2 from its top 1 to 100 percent of trips by emissions."""
    return concentration_curve(TripData(spark, data_dir).enriched())


@query
def speed_percentiles_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact trip speed percentiles by hour of day, as a measure of congestion."""
    return speed_spread(TripData(spark, data_dir).clean())


@query
def monthly_distance_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in the distribution of trip distance, which determines CO2."""
    return distance_drift(TripData(spark, data_dir).clean())
