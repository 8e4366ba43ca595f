"""Apply emission factor revisions to the stored lookup and trip tables."""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcarbon.catalog import query
from fleetcarbon.dataset import (
    EMISSION_FACTORS_TABLE,
    REVISIONS_TABLE,
    TripData,
    read_stage,
)
from fleetcarbon.fleets import FLEETS, Fleet
from fleetcarbon.functions.aggregates import trip_count
from fleetcarbon.functions.emissions import co2_kg
from fleetcarbon.operators.enrichment import Factors, factor_of_fleet, fleet_factors
from fleetcarbon.operators.frames import stack
from fleetcarbon.operators.revisions import revise_lookup, unusable
from fleetcarbon.plans.transform import store_transformed_from_raw
from fleetcarbon.session import checkpoint, concurrently
from fleetcarbon.sources.deliveries import FACTOR_COLUMNS
from fleetcarbon.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

UNUSABLE = "unusable_revisions"


def apply_revisions(warehouse: Warehouse, revisions_df: DataFrame) -> DataFrame:
    """Upsert a batch of revisions into the lookup table, quarantine invalid ones, and return the lookup.

    The lookup keeps the version marker of its source CSV, so the end-to-end job does not reload it.
    Replaying already processed revisions rewrites no files.
    """
    _update_if_changed(
        warehouse,
        EMISSION_FACTORS_TABLE,
        lambda lookup_df: revise_lookup(lookup_df, revisions_df),
    )
    warehouse.recover(UNUSABLE)
    if warehouse.has(UNUSABLE):
        _update_if_changed(
            warehouse,
            UNUSABLE,
            lambda existing_df: stack([existing_df, unusable(revisions_df)]).distinct(),
        )
    else:
        warehouse.write(UNUSABLE, unusable(revisions_df))
    return warehouse.read(EMISSION_FACTORS_TABLE)


def _update_if_changed(
    warehouse: Warehouse, table_name: str, upsert: Callable[[DataFrame], DataFrame]
) -> None:
    warehouse.recover(table_name)
    existing_df = warehouse.read(table_name)
    if (
        upsert(existing_df).dtypes != existing_df.dtypes
        or not upsert(existing_df).subtract(existing_df).isEmpty()
    ):
        warehouse.update(table_name, upsert)


def restate(warehouse: Warehouse, factors: Factors) -> DataFrame:
    """Recompute `trip_co2_kgs` in the stored enriched trips, and return the monthly CO2 before and after.

    This is idempotent because CO2 is derived from the distance, not from the previous value. A fleet's
    table is written once, and only if it contains stale rows.
    """
    for fleet in FLEETS:
        warehouse.recover(fleet.table("transformed"))
    factor = factor_of_fleet(factors)
    is_current = F.col("trip_co2_kgs").eqNullSafe(
        co2_kg(F.col("trip_distance"), factor)
    )
    before_df = checkpoint(
        _monthly_kg(warehouse, "kg_before", F.bool_and(is_current).alias("is_current"))
    )
    stale_types = {
        row.vehicle_type for row in before_df.filter(~F.col("is_current")).collect()
    }

    def restate_fleet(fleet: Fleet) -> None:
        new_kg = co2_kg(F.col("trip_distance"), F.lit(factors.get(fleet.vehicle_type)))
        warehouse.update(
            fleet.table("transformed"),
            lambda trips_df: trips_df.withColumn("trip_co2_kgs", new_kg),
        )
        log.info(
            "Restated the %s fleet at %s grams per mile",
            fleet.name,
            factors.get(fleet.vehicle_type),
        )

    concurrently(
        warehouse.spark,
        restate_fleet,
        [fleet for fleet in FLEETS if fleet.vehicle_type in stale_types],
    )
    comparison_df = _monthly_kg(warehouse, "kg_after", trip_count()).join(
        before_df, ["vehicle_type", "month"]
    )
    return comparison_df.select(
        "vehicle_type",
        "month",
        "n",
        factor.alias("new_factor"),
        "kg_before",
        "kg_after",
    )


def _monthly_kg(warehouse: Warehouse, output_col: str, extra_agg: Column) -> DataFrame:
    by_month = read_stage(warehouse, "transformed").groupBy(
        "vehicle_type", F.col("month_of_year").alias("month")
    )
    return by_month.agg(F.sum("trip_co2_kgs").alias(output_col), extra_agg)


@query
def upsert_emission_factors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the revision feed into a stored copy of the factor lookup, keeping one row per vehicle type."""
    source = Warehouse(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    warehouse.copy_from(source, EMISSION_FACTORS_TABLE)
    return apply_revisions(warehouse, source.read(REVISIONS_TABLE)).select(
        *FACTOR_COLUMNS, "revision_id", "outcome"
    )


@query
def restate_trip_co2(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recompute the CO2 of stored trips with the revised factors, and report old and new monthly totals."""
    data = TripData(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    store_transformed_from_raw(data, warehouse)
    return restate(
        warehouse,
        fleet_factors(
            revise_lookup(
                data.tables.read(EMISSION_FACTORS_TABLE),
                data.tables.read(REVISIONS_TABLE),
            )
        ),
    )
