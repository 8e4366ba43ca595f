"""Aggregate and sort expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MEAN_TIE_DECIMALS = 9


def trip_count() -> Column:
    """Return the row count, aliased as `n`."""
    return F.count("*").alias("n")


def total_co2() -> Column:
    """Return the total trip CO2, aliased as `total_co2_kg`."""
    return F.sum("trip_co2_kgs").alias("total_co2_kg")


def mean_co2() -> Column:
    """Return the mean CO2 per trip, aliased as `avg_co2`."""
    return F.avg("trip_co2_kgs").alias("avg_co2")


def sum_or_zero(col: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(col), F.lit(0))


def sum_if(condition: Column, col_name: str) -> Column:
    """Sum a column over the rows matching a condition, returning 0 if none match."""
    return sum_or_zero(F.when(condition, F.col(col_name)))


def round_for_ranking(col_name: str, decimals: int = MEAN_TIE_DECIMALS) -> Column:
    """Round a sum or mean so that floating-point summation order cannot affect a ranking."""
    return F.round(col_name, decimals)
