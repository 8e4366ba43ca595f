"""Queries for individual report metrics and their intermediate tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcarbon.catalog import query
from fleetcarbon.dataset import TripData
from fleetcarbon.functions.periods import GRAINS, HOUR, MONTH, WEEK, WEEKDAY, Grain
from fleetcarbon.reports.monthly import totals_by_month
from fleetcarbon.reports.periods import extremes, period_means, ranked_periods


def _means(
    spark: SparkSession, data_dir: str, grains: Sequence[Grain] = GRAINS
) -> DataFrame:
    return period_means(TripData(spark, data_dir).enriched(), grains)


@query
def largest_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CO2 and distance of each fleet's highest-emission trip."""
    trips_with_co2 = (
        TripData(spark, data_dir).enriched().filter(F.col("trip_co2_kgs").isNotNull())
    )
    return trips_with_co2.groupBy("vehicle_type").agg(
        F.max("trip_co2_kgs").alias("trip_co2_kgs"),
        F.max_by("trip_distance", "trip_co2_kgs").alias("trip_distance"),
    )


@query
def select_alias(
    spark: SparkSession, data_dir: str, column: str = HOUR.column
) -> DataFrame:
    """Select the inputs for a per-period mean: vehicle type, a calendar column aliased to `period`, and CO2."""
    return (
        TripData(spark, data_dir)
        .enriched()
        .select("vehicle_type", F.col(column).alias("period"), "trip_co2_kgs")
    )


@query
def avg_co2_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count and mean CO2 per trip for each hour, weekday, week and month."""
    return _means(spark, data_dir)


@query
def nonempty_periods(
    spark: SparkSession, data_dir: str, min_trips: int = 1
) -> DataFrame:
    """Return the periods with at least `min_trips` trips."""
    return (
        _means(spark, data_dir)
        .filter(F.col("n") >= min_trips)
        .select("vehicle_type", "grain", "period", "n")
    )


@query
def sort_periods_by_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort periods by descending mean CO2 within each fleet and grain."""
    return (
        ranked_periods(_means(spark, data_dir))
        .orderBy("vehicle_type", "grain", "place")
        .drop("place")
    )


@query
def period_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fleet's periods with the highest and lowest mean CO2 at each of the four grains."""
    return extremes(_means(spark, data_dir))


@query
def hour_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fleet's hours of the day with the highest and lowest mean CO2."""
    return extremes(_means(spark, data_dir, [HOUR]))


@query
def weekday_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fleet's days of the week with the highest and lowest mean CO2."""
    return extremes(_means(spark, data_dir, [WEEKDAY]))


@query
def week_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fleet's weeks of the year with the highest and lowest mean CO2."""
    return extremes(_means(spark, data_dir, [WEEK]))


@query
def month_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fleet's months with the highest and lowest mean CO2."""
    return extremes(_means(spark, data_dir, [MONTH]))


@query
def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total CO2 by fleet and month number."""
    return totals_by_month(TripData(spark, data_dir).enriched()).select(
        "vehicle_type", "month", "total_co2_kg"
    )


@query
def sort_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly totals in calendar order."""
    return monthly_totals(spark, data_dir).orderBy("month", "vehicle_type")


@query
def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled monthly series that the analysis stage writes, sorted by fleet, year and month."""
    return totals_by_month(TripData(spark, data_dir).enriched()).orderBy(
        "vehicle_type", "year", "month"
    )


@query
def multi_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month count, trip count and total CO2 by fleet and year for the ten-year dataset."""
    monthly_df = totals_by_month(TripData.decade(spark, data_dir).enriched())
    return monthly_df.groupBy("vehicle_type", "year").agg(
        F.count("*").alias("months"),
        F.sum("n").alias("n"),
        F.sum("total_co2_kg").alias("total_co2_kg"),
    )
