"""Transform stage: build the `FLEET_transformed` reporting tables from clean trips.

The tables can be built in two ways. The basic build uses zero-based weeks and keeps trips with no emission
factor. The tested model build adds a fleet tag, uses ISO weeks and filters those trips out.
"""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcarbon.catalog import query
from fleetcarbon.dataset import TripData, read_stage
from fleetcarbon.fleets import FLEETS, get_stage_table_names
from fleetcarbon.functions.periods import iso_week_of
from fleetcarbon.operators.cleaning import clean
from fleetcarbon.operators.columns import PICKUP_MONTH, tag_fleet
from fleetcarbon.operators.enrichment import (
    FEATURE_COLUMNS,
    Factors,
    enrich,
    enrich_fleet,
)
from fleetcarbon.plans.clean import MAIN_COLUMNS, store_clean, write_stage
from fleetcarbon.quality.checks import ACCEPTED_WEEKS, co2_check, enforce, week_check
from fleetcarbon.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def store_transformed(warehouse: Warehouse, factors: Factors) -> dict[str, int]:
    """Overwrite the transformed tables with the stored clean trips plus six feature columns. Return the row counts."""
    warehouse.require(get_stage_table_names("clean"))
    trips = {
        fleet: enrich_fleet(warehouse.read(fleet.table("clean")), fleet, factors)
        for fleet in FLEETS
    }
    write_stage(warehouse, "transformed", trips)
    row_counts = dict(
        warehouse.row_counts(get_stage_table_names("transformed")).collect()
    )
    for table_name, count in row_counts.items():
        log.info("Stored %s: %d rows", table_name, count)
    return row_counts


def store_transformed_from_raw(data: TripData, warehouse: Warehouse) -> None:
    """Clean, transform and store raw trips without writing the intermediate clean tables."""
    trips = {
        fleet: enrich_fleet(clean(df, data.rules), fleet, data.factors)
        for fleet, df in data.raw_tables.items()
    }
    write_stage(warehouse, "transformed", trips)


def transformed_model(staging_df: DataFrame, factors: Factors) -> DataFrame:
    """Filter tagged trips to fleets in the emission factor lookup and add the feature columns, using ISO weeks."""
    return enrich(
        staging_df.filter(F.col("vehicle_type").isin(list(factors))),
        factors,
        iso_week_of,
    )


def build_models(
    warehouse: Warehouse,
    factors: Factors,
    accepted_weeks: Collection[int] = ACCEPTED_WEEKS,
) -> None:
    """Create the `FLEET_staging` temp views, then build and test the transformed tables.

    Raises DataTestError if a test fails.
    """
    warehouse.require(get_stage_table_names("clean"))
    tables = {}
    for fleet in FLEETS:
        staging_df = tag_fleet(warehouse.read(fleet.table("clean")), fleet)
        staging_df.drop(PICKUP_MONTH).createOrReplaceTempView(fleet.table("staging"))
        tables[fleet] = transformed_model(staging_df, factors)
    write_stage(warehouse, "transformed", tables)
    enforce(
        read_stage(warehouse, "transformed"), [co2_check(), week_check(accepted_weeks)]
    )
    log.info("Built and tested %s", ", ".join(get_stage_table_names("transformed")))


@query
def enrich_trips(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add CO2, speed and calendar columns to every clean trip, and store the result."""
    data = TripData(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    store_clean(data, warehouse)
    store_transformed(warehouse, data.factors)
    return read_stage(warehouse, "transformed").select(*MAIN_COLUMNS, *FEATURE_COLUMNS)


@query
def build_trip_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and test the staging and transformed trip models, with a fleet tag and ISO weeks."""
    data = TripData(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    store_clean(data, warehouse)
    build_models(warehouse, data.factors)
    return read_stage(warehouse, "transformed").select(*MAIN_COLUMNS, *FEATURE_COLUMNS)
