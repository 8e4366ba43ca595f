"""Backfill or rebuild a range of years in a warehouse, with a separate report for each year."""

import logging
from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcarbon.catalog import query
from fleetcarbon.dataset import TripData, read_stage
from fleetcarbon.fleets import FLEETS
from fleetcarbon.functions.aggregates import round_for_ranking, mean_co2, trip_count
from fleetcarbon.functions.periods import GRAINS, year_of
from fleetcarbon.operators.cleaning import REPORTING_YEAR, CleaningRules
from fleetcarbon.operators.frames import fleet_frame, stack
from fleetcarbon.plans.months import refresh_fleet
from fleetcarbon.reports.monthly import totals_by_month
from fleetcarbon.reports.periods import SINGLE_TRIP, by_period
from fleetcarbon.session import bounded_writes, concurrently
from fleetcarbon.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

YEARLY_REPORTS = "yearly_reports"
YEARLY_SERIES = "yearly_series"
UNDER_WAY = "replacing"
NO_DATA = "no data"


def yearly_reports(trips: DataFrame, years: Iterable[int]) -> DataFrame:
    """Build one report row per fleet and year.

    Each row has the `status`, trip count, maximum trip CO2 and, for each time grain, the periods with the
    highest and lowest mean CO2.
    """
    trips_with_year = trips.withColumn("year", year_of("pickup"))
    measures = trip_count(), mean_co2(), F.max("trip_co2_kgs").alias("max_co2")
    periods = by_period(
        trips_with_year, *measures, overall=SINGLE_TRIP, by=["vehicle_type", "year"]
    )
    avg_co2 = round_for_ranking("avg_co2")
    extreme_exprs = []
    for grain in GRAINS:
        is_candidate = (F.col("grain") == grain.name) & avg_co2.isNotNull()
        for extreme, sort_key in (("heaviest", -avg_co2), ("lightest", avg_co2)):
            top_ranked = F.min(F.when(is_candidate, F.struct(sort_key, "period")))
            extreme_exprs.append(top_ranked["period"].alias(f"{extreme}_{grain.name}"))
    return (
        stack([periods, _fleet_years(trips.sparkSession, years)])
        .groupBy("vehicle_type", "year")
        .agg(
            F.when(F.max("max_co2").isNull(), NO_DATA).otherwise("ok").alias("status"),
            F.coalesce(F.max("n"), F.lit(0)).alias("n"),
            F.max("max_co2").alias("max_co2"),
            *extreme_exprs,
        )
    )


def _fleet_years(spark: SparkSession, years: Iterable[int]) -> DataFrame:
    return fleet_frame(spark).withColumn(
        "year", F.explode(F.lit(list(years)).cast("array<bigint>"))
    )


def backfill(
    source: Warehouse, warehouse: Warehouse, rules: CleaningRules
) -> DataFrame:
    """Write trips, reports and monthly totals for `rules.years`, and return the reports for all stored years.

    Both file layouts are read for any range. Other years are left unchanged, except that any year left with
    status `replacing` by an interrupted run is reprocessed first.
    """
    if warehouse.has(YEARLY_REPORTS):
        unfinished = (
            warehouse.read(YEARLY_REPORTS)
            .filter(F.col("status") == UNDER_WAY)
            .select("year")
            .distinct()
        )
        for year in sorted(
            {row.year for row in unfinished.collect()} - set(rules.years)
        ):
            _store_years(
                source, warehouse, replace(rules, first_year=year, last_year=year)
            )
    _store_years(source, warehouse, rules)
    reports = warehouse.read(YEARLY_REPORTS)
    for row in sorted(
        reports.filter(
            F.col("year").isin(list(rules.years)) & (F.col("status") == NO_DATA)
        ).collect()
    ):
        log.warning("%s %d: %s", row.vehicle_type, row.year, NO_DATA)
    return reports


def _store_years(source: Warehouse, warehouse: Warehouse, rules: CleaningRules) -> None:
    spark = warehouse.spark
    dataset = TripData(warehouse.spark, source.root, rules, with_archives=True)
    empty_reports = yearly_reports(dataset.enriched(), rules.years).limit(0)
    in_progress = _fleet_years(spark, rules.years).withColumn(
        "status", F.lit(UNDER_WAY)
    )
    warehouse.replace_partitions(
        YEARLY_REPORTS, stack([empty_reports, in_progress]), ["year"]
    )

    with bounded_writes(spark):
        concurrently(
            spark,
            lambda fleet: refresh_fleet(dataset, warehouse, fleet, dataset.factors),
            FLEETS,
        )
    trips = read_stage(warehouse, "transformed", rules.years)
    for year in set(map(int, warehouse.partition_values(YEARLY_SERIES, "year"))) & set(
        rules.years
    ):
        warehouse.write_partition(
            YEARLY_SERIES, "year", year, totals_by_month(trips).drop("year").limit(0)
        )
    warehouse.replace_partitions(
        YEARLY_SERIES, totals_by_month(trips).repartition("year"), ["year"]
    )
    warehouse.replace_partitions(
        YEARLY_REPORTS, yearly_reports(trips, rules.years), ["year"]
    )


@query
def backfill_years(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_year: int = 2013,
    last_year: int = 2023,
) -> DataFrame:
    """Load the reporting year, then backfill a range of other years, each with its own report or `no data`."""
    source = Warehouse(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    backfill(source, warehouse, CleaningRules(REPORTING_YEAR, REPORTING_YEAR))
    return backfill(source, warehouse, CleaningRules(first_year, last_year))
