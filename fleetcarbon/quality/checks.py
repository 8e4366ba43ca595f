"""Data quality checks that validate the output of cleaning and enrichment independently of upstream stages."""

import operator
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcarbon.catalog import query
from fleetcarbon.dataset import TripData
from fleetcarbon.functions.aggregates import sum_if, sum_or_zero
from fleetcarbon.functions.clock import seconds_between
from fleetcarbon.functions.periods import iso_week_of, year_of, zero_based_week_of
from fleetcarbon.operators.cleaning import STANDARD_RULES, CleaningRules
from fleetcarbon.operators.columns import identity_columns
from fleetcarbon.operators.frames import fleet_frame, stack

ACCEPTED_WEEKS = range(53)


class DataTestError(Exception):
    """Raised when a table violates a constraint that downstream stages rely on."""


@dataclass(frozen=True)
class Check:
    """A data quality check, defined by a predicate matching failing rows and an aggregate counting violations."""

    name: str
    offends: Column
    violations: Column


def never(name: str, condition: Column) -> Check:
    """Build a check that counts each row matching `condition` as a violation."""
    return Check(name, condition, F.count_if(condition))


def not_null(name: str, value: Column) -> Check:
    """Build a check that counts each null as a violation."""
    return never(name, value.isNull())


def accepted_values(name: str, value: Column, accepted: Collection) -> Check:
    """Build a check that counts each distinct value outside `accepted` as one violation. Nulls pass."""
    is_invalid = ~value.isin(list(accepted))
    return Check(name, is_invalid, F.count_distinct(F.when(is_invalid, value)))


def cleaning_checks(rules: CleaningRules = STANDARD_RULES) -> list[Check]:
    """Return checks for the four types of invalid trip that cleaning must remove. Null and negative values pass."""
    return [
        never("zero_passengers", F.col("passenger_count") == 0),
        never("zero_distance", F.col("trip_distance") == 0),
        never("too_far", F.col("trip_distance") > rules.max_miles),
        never("too_long", seconds_between() > rules.max_seconds),
    ]


def co2_check() -> Check:
    """Build a not-null check on trip CO2, which fails when an emission factor is missing."""
    return not_null("co2_not_null", F.col("trip_co2_kgs"))


def week_check(accepted_weeks: Collection[int] = ACCEPTED_WEEKS) -> Check:
    """Build an accepted-values check on the stored week numbers."""
    return accepted_values("week_accepted", F.col("week_of_year"), accepted_weeks)


def run_checks(
    rows: DataFrame, checks: Sequence[Check], by: Sequence[str] = ("vehicle_type",)
) -> DataFrame:
    """Evaluate all checks in a single pass and return one row per group and check."""
    result_structs = [
        F.struct(
            F.lit(check.name).alias("check_name"),
            check.violations.alias("violations"),
            F.count_if(check.offends).alias("failing_rows"),
        )
        for check in checks
    ]
    results_df = rows.groupBy(*by).agg(F.array(*result_structs).alias("results"))
    return results_df.select(*by, F.inline("results")).withColumn(
        "passed", F.col("violations") == 0
    )


def enforce(rows: DataFrame, checks: Sequence[Check]) -> None:
    """Raise DataTestError if any check fails, listing each failing fleet and check.

    Filters to failing rows first so that predicate pushdown can skip row groups based on their statistics.
    """
    invalid_df = rows.filter(reduce(operator.or_, (check.offends for check in checks)))
    failures = run_checks(invalid_df, checks).filter(~F.col("passed")).collect()
    if failures:
        details = (
            f"{row.vehicle_type} fails {row.check_name} in {row.failing_rows} rows"
            for row in sorted(failures)
        )
        raise DataTestError("; ".join(details))


def audit_rows(rows: DataFrame, rules: CleaningRules = STANDARD_RULES) -> DataFrame:
    """Count rows, violations of each cleaning check and duplicates per fleet."""
    distinct_df = rows.groupBy(*identity_columns(rows)).agg(
        F.count("*").alias("copies")
    )
    return (
        stack([distinct_df, fleet_frame(rows.sparkSession)])
        .groupBy("vehicle_type")
        .agg(
            sum_or_zero("copies").alias("row_count"),
            *[
                sum_if(check.offends, "copies").alias(check.name)
                for check in cleaning_checks(rules)
            ],
            sum_or_zero(F.col("copies") - 1).alias("duplicates"),
        )
    )


@query
def verify_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row, violation and duplicate counts before and after cleaning. Violations do not raise."""
    data = TripData(spark, data_dir)
    audits = {
        "raw": audit_rows(data.raw(), data.rules),
        "clean": audit_rows(data.stored_clean(), data.rules),
    }
    return stack(
        df.select("vehicle_type", F.lit(stage).alias("stage"), *df.columns[1:])
        for stage, df in audits.items()
    )


@query
def check_trip_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the model tests on ten years of trips with both ISO and zero-based weeks. ISO week 53 fails its test."""
    trips_df = (
        TripData.decade(spark, data_dir)
        .enriched()
        .withColumn("year", year_of("pickup"))
    )
    checks = [
        co2_check(),
        accepted_values("iso_week_accepted", iso_week_of("pickup"), ACCEPTED_WEEKS),
        accepted_values(
            "zero_based_week_accepted", zero_based_week_of("pickup"), ACCEPTED_WEEKS
        ),
    ]
    return run_checks(trips_df, checks, by=["vehicle_type", "year"])
