"""Validate and deduplicate raw trip records."""

import operator
from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcarbon.functions.clock import SECONDS_PER_DAY, start_of_day, seconds_between
from fleetcarbon.operators.columns import (
    DELIVERY_COLUMNS,
    TripColumns,
    as_wall_clock,
    identity_columns,
    ride_columns,
)
from fleetcarbon.operators.portions import in_portions

REPORTING_YEAR = 2024
DISTANCE_TESTS = ("min_distance", "max_distance")


@dataclass(frozen=True)
class CleaningRules:
    """Thresholds for a valid trip. All are inclusive, and zero or negative durations are allowed."""

    first_year: int = REPORTING_YEAR
    last_year: int = REPORTING_YEAR
    max_miles: float = 100.0
    max_seconds: int = SECONDS_PER_DAY

    def __post_init__(self) -> None:
        if self.first_year > self.last_year:
            raise ValueError(
                f"The first year, {self.first_year}, lies after the last, {self.last_year}"
            )

    @property
    def years(self) -> range:
        return range(self.first_year, self.last_year + 1)

    @property
    def first_day(self) -> date:
        return date(self.first_year, 1, 1)

    @property
    def last_day(self) -> date:
        return date(self.last_year, 12, 31)

    def tests(self, columns: TripColumns = TripColumns()) -> dict[str, Column]:
        """Return the validation checks by name, in reporting order. A check on a null value is null and fails."""
        distance = F.col(columns.distance)
        pickup = F.col(columns.pickup)
        return {
            "passengers": F.col(columns.passengers) > 0,
            "min_distance": distance > 0,
            "max_distance": distance <= self.max_miles,
            "duration": seconds_between(columns.pickup, columns.dropoff)
            <= self.max_seconds,
            # A range predicate is pushed down to the Parquet scan, whereas year(pickup) would not be.
            "year": (pickup >= start_of_day(self.first_day))
            & (pickup < start_of_day(date(self.last_year + 1, 1, 1))),
        }

    def passes(
        self, columns: TripColumns = TripColumns(), waive: Collection[str] = ()
    ) -> Column:
        """Return a predicate for rows that pass every check not listed in `waive`."""
        return reduce(
            operator.and_,
            (check for name, check in self.tests(columns).items() if name not in waive),
        )

    def failures(self, columns: TripColumns = TripColumns()) -> dict[str, Column]:
        """Return a failure flag for each check. The flags are never null."""
        return {
            name: ~check.eqNullSafe(True) for name, check in self.tests(columns).items()
        }


STANDARD_RULES = CleaningRules()
DECADE_RULES = CleaningRules(first_year=REPORTING_YEAR - 9)


def rule_settings(**overrides: float | None) -> dict[str, str]:
    """Build the session config that overrides cleaning thresholds for named queries, e.g. `first_year=2020`."""
    return {
        f"spark.fleetcarbon.{name}": str(value)
        for name, value in overrides.items()
        if value is not None
    }


def session_rules(
    spark: SparkSession, default: CleaningRules = STANDARD_RULES
) -> CleaningRules:
    """Return a query's default rules with any overrides from the session config applied."""
    overrides = {
        name: spark.conf.get(f"spark.fleetcarbon.{name}", None)
        for name in vars(default)
    }
    return replace(
        default,
        **{
            name: type(getattr(default, name))(value)
            for name, value in overrides.items()
            if value
        },
    )


def plausible(
    raw: DataFrame, rules: CleaningRules = STANDARD_RULES, waive: Collection[str] = ()
) -> DataFrame:
    """Return the rows that pass validation, including duplicates."""
    return as_wall_clock(raw).filter(rules.passes(TripColumns.of(raw), waive))


def drop_repeats(rows: DataFrame) -> DataFrame:
    """Deduplicate rows, regardless of which source files they came from.

    This is the only shuffle of full rows. Map-side aggregation collapses frequent duplicates first, so even a
    record duplicated a billion times is shuffled only once per task.
    """
    records = rows.drop(*DELIVERY_COLUMNS)
    return in_portions(
        records, records.columns, lambda df: df.distinct(), try_first=ride_columns(rows)
    )


def clean(raw: DataFrame, rules: CleaningRules = STANDARD_RULES) -> DataFrame:
    """Return the valid, deduplicated trips with their original column names. This is idempotent."""
    return drop_repeats(plausible(raw, rules))


def first_arrivals(raw: DataFrame, rules: CleaningRules = STANDARD_RULES) -> DataFrame:
    """Return the clean trips, each with the earliest `file_month` in which it appears."""
    keys = identity_columns(raw)
    first_month = F.min("file_month").alias("file_month")
    trips = plausible(raw, rules)
    return in_portions(
        trips,
        keys,
        lambda df: df.groupBy(*keys).agg(first_month),
        try_first=ride_columns(raw),
    )


def rides(raw: DataFrame, rules: CleaningRules = STANDARD_RULES) -> DataFrame:
    """Return the clean trips (`metered` is true) and the distinct rows that fail only distance checks (false)."""
    failures = rules.failures(TripColumns.of(raw))
    is_unmetered = reduce(operator.or_, (failures[name] for name in DISTANCE_TESTS))
    return drop_repeats(plausible(raw, rules, waive=DISTANCE_TESTS)).withColumn(
        "metered", ~is_unmetered
    )
