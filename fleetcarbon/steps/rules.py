"""Queries for individual cleaning rules and data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from fleetcarbon.catalog import query
from fleetcarbon.dataset import TripData
from fleetcarbon.operators.cleaning import drop_repeats
from fleetcarbon.plans.clean import MAIN_COLUMNS, cleaning_summary
from fleetcarbon.quality.checks import (
    audit_rows,
    cleaning_checks,
    co2_check,
    run_checks,
    week_check,
)


def _passing(dataset: TripData, rule_name: str) -> DataFrame:
    return dataset.raw().filter(dataset.rules.tests()[rule_name]).select(*MAIN_COLUMNS)


@query
def filter_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw trips with at least one passenger."""
    return _passing(TripData(spark, data_dir), "passengers")


@query
def filter_min_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw trips with a positive distance."""
    return _passing(TripData(spark, data_dir), "min_distance")


@query
def filter_max_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw trips with a distance of at most 100 miles."""
    return _passing(TripData(spark, data_dir), "max_distance")


@query
def filter_max_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw trips lasting at most one day, including zero and negative durations."""
    return _passing(TripData(spark, data_dir), "duration")


@query
def filter_pickup_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw trips with a pickup in the reporting year, regardless of source file or dropoff time."""
    return _passing(TripData(spark, data_dir), "year")


@query
def dedupe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw trips without filtering out invalid records."""
    return drop_repeats(TripData(spark, data_dir).raw())


@query
def cleaning_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fleet's row counts before and after cleaning."""
    dataset = TripData(spark, data_dir)
    return cleaning_summary(dataset.raw(), dataset.clean(), dataset.rules).select(
        "vehicle_type", "rows_before", "rows_after"
    )


@query
def check_cleaning_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows in the clean tables that still violate the passenger, distance or duration rules."""
    dataset = TripData(spark, data_dir)
    return run_checks(dataset.stored_clean(), cleaning_checks(dataset.rules))


@query
def check_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate rows remaining in the clean tables."""
    return audit_rows(TripData(spark, data_dir).stored_clean()).select(
        "vehicle_type", "row_count", "duplicates"
    )


@query
def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every enriched trip has a non-null CO2 value."""
    return run_checks(TripData(spark, data_dir).enriched(), [co2_check()])


@query
def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the week numbers of enriched trips are between 0 and 52."""
    return run_checks(TripData(spark, data_dir).enriched(), [week_check()])
