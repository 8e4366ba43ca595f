"""Validate and apply emission factor revisions, prioritised by latest `effective_from`, then highest `revision_id`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcarbon.fleets import VEHICLE_TYPES
from fleetcarbon.operators.frames import stack


def flaw() -> Column:
    """Build an expression for a revision's rejection reason, or null if it is valid."""
    return (
        F.when(F.col("vehicle_type").isNull(), "no_type")
        .when(F.col("effective_from").isNull(), "no_date")
        .when(~(F.col("co2_grams_per_mile") >= 0).eqNullSafe(True), "bad_factor")
    )


def usable(revisions: DataFrame) -> DataFrame:
    """Return the valid revisions: those with a vehicle type, an effective date and a non-negative factor."""
    return revisions.filter(flaw().isNull())


def unusable(revisions: DataFrame) -> DataFrame:
    """Return the distinct invalid revisions, with the rejection reason in `flaw`."""
    return (
        revisions.withColumn("flaw", flaw())
        .filter(F.col("flaw").isNotNull())
        .distinct()
    )


def factor_history(revisions: DataFrame) -> DataFrame:
    """Return the emission factor from the latest valid revision for each fleet and effective date."""
    return (
        usable(revisions)
        .filter(F.col("vehicle_type").isin(VEHICLE_TYPES))
        .groupBy("vehicle_type", "effective_from")
        .agg(F.max_by("co2_grams_per_mile", "revision_id").alias("co2_grams_per_mile"))
    )


def revise_lookup(lookup: DataFrame, revisions: DataFrame) -> DataFrame:
    """Upsert each vehicle type's latest valid revision into the lookup, replacing the whole row, nulls included.

    Rows retain their `revision_id` and `effective_from`, so further revisions can be applied in any order
    or batching without an older one overwriting a newer one. `outcome` is the change relative to the
    original lookup, before any revision: `kept`, `updated` or `inserted`.
    """
    is_original = (
        F.col("outcome") != "inserted" if "outcome" in lookup.columns else F.lit(True)
    )
    candidates = stack(
        [
            lookup.withColumn("is_original", is_original).drop("outcome"),
            usable(revisions),
        ]
    )
    value_cols = candidates.drop("vehicle_type", "is_original").columns
    latest = candidates.groupBy("vehicle_type").agg(
        F.max_by(
            F.struct(*value_cols), F.struct("effective_from", "revision_id")
        ).alias("winner"),
        F.bool_or("is_original").alias("is_original"),
    )
    outcome = (
        F.when(F.col("winner.revision_id").isNull(), "kept")
        .when(F.col("is_original"), "updated")
        .otherwise("inserted")
    )
    return latest.select("vehicle_type", "winner.*", outcome.alias("outcome"))
