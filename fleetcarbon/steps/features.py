"""Queries that show each derived column of the clean trips alongside its source columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcarbon.catalog import query
from fleetcarbon.dataset import EMISSION_FACTORS_TABLE, TripData
from fleetcarbon.functions.clock import seconds_between
from fleetcarbon.functions.periods import (
    HOUR,
    MONTH,
    WEEK,
    WEEKDAY,
    Grain,
    iso_week_of,
    year_of,
)
from fleetcarbon.plans.transform import transformed_model


def _beside_pickup(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    return (
        TripData(spark, data_dir).enriched().select("vehicle_type", "pickup", *columns)
    )


def _labelled(spark: SparkSession, data_dir: str, grain: Grain) -> DataFrame:
    return _beside_pickup(
        spark, data_dir, grain.column, grain.label(F.col(grain.column)).alias("label")
    )


@query
def append_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean trips with all original columns and the six derived columns."""
    return TripData(spark, data_dir).enriched()


@query
def enrich_tagged_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich trips as the tested models do, using ISO weeks and dropping fleets missing from the lookup table."""
    dataset = TripData(spark, data_dir)
    return transformed_model(dataset.clean(), dataset.factors)


@query
def factor_scalar_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's emission factor, or null if its fleet is missing from the lookup table."""
    dataset = TripData(spark, data_dir)
    return dataset.clean().select(
        "vehicle_type",
        "pickup",
        "trip_distance",
        dataset.factor().alias("co2_grams_per_mile"),
    )


@query
def factor_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join trips to the emission factors on `vehicle_type`, dropping unmatched trips."""
    dataset = TripData(spark, data_dir)
    return (
        dataset.clean()
        .select("vehicle_type", "pickup", "trip_distance")
        .join(dataset.tables.read(EMISSION_FACTORS_TABLE), "vehicle_type")
    )


@query
def duration_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's signed duration in whole seconds."""
    return _beside_pickup(
        spark, data_dir, "dropoff", seconds_between().alias("duration_seconds")
    )


@query
def trip_co2_kgs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's CO2 emissions in kilograms."""
    return _beside_pickup(spark, data_dir, "trip_distance", "trip_co2_kgs")


@query
def avg_mph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's average speed, or null if its duration is not positive."""
    return _beside_pickup(spark, data_dir, "dropoff", "trip_distance", "avg_mph")


@query
def pickup_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's pickup year."""
    return _beside_pickup(spark, data_dir, year_of("pickup").alias("year"))


@query
def hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's pickup hour (0 to 23)."""
    return _beside_pickup(spark, data_dir, HOUR.column)


@query
def day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's pickup weekday (Sunday = 0 to Saturday = 6)."""
    return _beside_pickup(spark, data_dir, WEEKDAY.column)


@query
def week_zero_based(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's zero-based pickup week (0 to 52), as used in the report."""
    return _beside_pickup(spark, data_dir, WEEK.column)


@query
def week_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's ISO pickup week (1 to 53), as used in the tested models."""
    return _beside_pickup(spark, data_dir, iso_week_of("pickup").alias(WEEK.column))


@query
def month_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's pickup month (1 to 12)."""
    return _beside_pickup(spark, data_dir, MONTH.column)


@query
def hour_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report label for each trip's pickup hour (1 to 24)."""
    return _labelled(spark, data_dir, HOUR)


@query
def weekday_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report label for each trip's pickup weekday (Sun to Sat)."""
    return _labelled(spark, data_dir, WEEKDAY)


@query
def month_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report label for each trip's pickup month (Jan to Dec)."""
    return _labelled(spark, data_dir, MONTH)
