"""Analysis stage: write the emissions report and monthly series without modifying the transformed tables."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from fleetcarbon.catalog import query
from fleetcarbon.dataset import TripData
from fleetcarbon.fleets import FLEETS, Fleet, get_stage_table_names
from fleetcarbon.functions.periods import WEEK, zero_based_week_of
from fleetcarbon.operators.cleaning import DECADE_RULES, CleaningRules
from fleetcarbon.operators.columns import unify
from fleetcarbon.plans.transform import store_transformed_from_raw
from fleetcarbon.reports.monthly import store_series, totals_by_month
from fleetcarbon.reports.periods import hourly_summary, report, report_lines
from fleetcarbon.session import checkpoint, side_by_side
from fleetcarbon.sources.deliveries import months_of
from fleetcarbon.sources.trip_tables import TripTable
from fleetcarbon.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REPORT = "emissions_report"


def transformed_trips(
    warehouse: Warehouse, years: Iterable[int] | None = None
) -> DataFrame:
    """Read the enriched trips, skipping missing fleet tables with a warning and raising if all are missing.

    The tables may have been built with either week numbering, so the week is recomputed from the pickup time.
    """
    tables = {}
    months = None if years is None else months_of(years)
    for fleet in FLEETS:
        name = fleet.table("transformed")
        if warehouse.has(name):
            tables[fleet] = TripTable(warehouse, name).read(months)
        else:
            log.warning(
                "Skipping the %s fleet: %s is missing, so the transform stage has to run",
                fleet.name,
                name,
            )
    if not tables:
        warehouse.require(get_stage_table_names("transformed"))
    return unify(tables).withColumn(WEEK.column, zero_based_week_of("pickup"))


def store_report(
    warehouse: Warehouse,
    trips: DataFrame,
    fleets: Iterable[Fleet] = FLEETS,
    summarised: bool = False,
) -> list[str]:
    """Overwrite the report table and return its results as labelled lines, with `no data` for empty fleets."""
    warehouse.write(REPORT, report(trips, summarised))
    lines = report_lines(
        warehouse.read(REPORT), [fleet.vehicle_type for fleet in fleets]
    )
    for line in lines:
        log.info(line)
    return lines


def analyse(warehouse: Warehouse, years: Iterable[int] | None = None) -> list[str]:
    """Rebuild the report and monthly series from `years` (default: all stored years) and return the report lines."""
    # There are at most 8,784 hourly rows per fleet and year regardless of trip count, so one partition is enough.
    hourly = checkpoint(hourly_summary(transformed_trips(warehouse, years))).coalesce(1)
    fleets = [fleet for fleet in FLEETS if warehouse.has(fleet.table("transformed"))]
    lines, _ = side_by_side(
        warehouse.spark,
        lambda: store_report(warehouse, hourly, fleets, summarised=True),
        lambda: store_series(warehouse, totals_by_month(hourly, summarised=True)),
    )
    return lines


def report_from_raw(dataset: TripData, warehouse: Warehouse) -> DataFrame:
    """Write and return the report table, first writing the enriched trips unless up-to-date ones already exist."""
    source = dataset.tables if dataset.has_stored_trips else warehouse
    if not dataset.has_stored_trips:
        store_transformed_from_raw(dataset, warehouse)
    tables = [TripTable(source, name) for name in get_stage_table_names("transformed")]
    dataset.warn_of_empty_years(
        month.year for table in tables for month in table.months()
    )
    store_report(warehouse, transformed_trips(source, dataset.rules.years))
    return warehouse.read(REPORT)


@query
def emissions_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report each fleet's highest-CO2 trip and its highest- and lowest-emission hour, weekday, week and month."""
    return report_from_raw(TripData(spark, data_dir), Warehouse(spark, out_dir))


@query
def decade_emissions_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_year: int = DECADE_RULES.first_year,
    last_year: int = DECADE_RULES.last_year,
) -> DataFrame:
    """Build the emissions report from legacy and current file layouts, aggregating periods across a range of years."""
    dataset = TripData.decade(spark, data_dir, CleaningRules(first_year, last_year))
    return report_from_raw(dataset, Warehouse(spark, out_dir))
