"""Per-trip CO2 and speed metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetcarbon.functions.clock import SECONDS_PER_HOUR

GRAMS_PER_KG = 1000.0


def co2_kg(miles: Column, grams_per_mile: Column) -> Column:
    """Compute the CO2 emitted over a distance, in kilograms, without rounding."""
    return miles * grams_per_mile / GRAMS_PER_KG


def speed_mph(miles: Column, seconds: Column) -> Column:
    """Compute the average speed in mph, or null if the duration is not positive. The result is not capped."""
    return F.when(seconds > 0, miles / (seconds / float(SECONDS_PER_HOUR)))
