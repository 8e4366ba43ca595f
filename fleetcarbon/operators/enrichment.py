"""Enrich cleaned trips with CO2, speed and calendar columns."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcarbon.fleets import VEHICLE_TYPES, Fleet
from fleetcarbon.functions.clock import seconds_between
from fleetcarbon.functions.emissions import co2_kg, speed_mph
from fleetcarbon.functions.periods import (
    hour_of,
    month_of,
    weekday_of,
    zero_based_week_of,
)
from fleetcarbon.operators.columns import TripColumns

Factors = Mapping[str, int | None]
WeekNumbering = Callable[[str], Column]

FEATURE_COLUMNS = [
    "trip_co2_kgs",
    "avg_mph",
    "hour_of_day",
    "day_of_week",
    "week_of_year",
    "month_of_year",
]


def fleet_factors(lookup: DataFrame) -> Factors:
    """Collect emission factors (grams of CO2 per mile) by vehicle type for the fleets in the lookup.

    Raises ValueError if a fleet appears more than once. One row more than the number of fleets is enough to
    detect a duplicate, so no more are collected, regardless of the lookup's size.
    """
    fleet_lookup = lookup.filter(F.col("vehicle_type").isin(VEHICLE_TYPES)).select(
        "vehicle_type", "co2_grams_per_mile"
    )
    factors = {}
    for vehicle_type, factor in fleet_lookup.take(len(VEHICLE_TYPES) + 1):
        if vehicle_type in factors:
            raise ValueError(f"The factor lookup lists {vehicle_type} more than once")
        factors[vehicle_type] = factor
    return factors


def factor_of_fleet(factors: Factors) -> Column:
    """Build an expression that maps `vehicle_type` to its emission factor, or null if it has none."""
    factor = F.lit(None).cast("bigint")
    for vehicle_type, value in factors.items():
        factor = F.when(F.col("vehicle_type") == vehicle_type, value).otherwise(factor)
    return factor


def add_features(
    trips: DataFrame, factor: Column, week_fn: WeekNumbering = zero_based_week_of
) -> DataFrame:
    """Append the six feature columns. No row is added, dropped or shuffled; a null factor gives null CO2."""
    columns = TripColumns.of(trips)
    miles = F.col(columns.distance)
    features = (
        co2_kg(miles, factor),
        speed_mph(miles, seconds_between(columns.pickup, columns.dropoff)),
        hour_of(columns.pickup),
        weekday_of(columns.pickup),
        week_fn(columns.pickup),
        month_of(columns.pickup),
    )
    return trips.withColumns(dict(zip(FEATURE_COLUMNS, features)))


def enrich(
    trips: DataFrame, factors: Factors, week_fn: WeekNumbering = zero_based_week_of
) -> DataFrame:
    """Append the feature columns to trips from any fleet, looking up emission factors by `vehicle_type`."""
    return add_features(trips, factor_of_fleet(factors), week_fn)


def enrich_fleet(trips: DataFrame, fleet: Fleet, factors: Factors) -> DataFrame:
    """Append the feature columns to a single-fleet table, which has no `vehicle_type` column."""
    return add_features(trips, F.lit(factors.get(fleet.vehicle_type)))
