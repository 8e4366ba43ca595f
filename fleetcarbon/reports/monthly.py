"""Monthly and weekly CO2 time series used by the charts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcarbon.catalog import query
from fleetcarbon.dataset import TripData
from fleetcarbon.fleets import FLEETS
from fleetcarbon.functions.aggregates import mean_co2, sum_if, total_co2, trip_count
from fleetcarbon.functions.emissions import GRAMS_PER_KG
from fleetcarbon.functions.periods import iso_week_of, label_month, year_of
from fleetcarbon.operators.cleaning import DECADE_RULES, CleaningRules, first_arrivals
from fleetcarbon.operators.enrichment import enrich
from fleetcarbon.sources.warehouse import Warehouse

SERIES = "monthly_series"


def totals_by_month(trips: DataFrame, summarised: bool = False) -> DataFrame:
    """Aggregate trips and CO2 by fleet, pickup year and pickup month. Months without trips are omitted.

    Set `summarised` if `trips` is the pre-aggregated output of `hourly_summary`.
    """
    by_month = trips.groupBy(
        "vehicle_type",
        year_of("pickup").alias("year"),
        F.col("month_of_year").alias("month"),
    )
    label = label_month(F.col("month")).alias("label")
    aggs = (
        [F.sum(name).alias(name) for name in ("n", "total_co2_kg")]
        if summarised
        else [trip_count(), total_co2()]
    )
    return by_month.agg(*aggs).select(
        "vehicle_type", "year", "month", label, "n", "total_co2_kg"
    )


def store_series(warehouse: Warehouse, totals: DataFrame) -> DataFrame:
    """Write monthly totals as one file per fleet, in calendar order, and return the stored table."""
    sorted_totals = totals.repartition("vehicle_type").sortWithinPartitions(
        "vehicle_type", "year", "month"
    )
    warehouse.write(SERIES, sorted_totals, partition_by=["vehicle_type"])
    return warehouse.read(SERIES)


def fleets_side_by_side(trips: DataFrame) -> DataFrame:
    """Pivot CO2 totals to one row per month and one column per fleet, null where a fleet has no trips."""
    fleet_aggs = [
        F.sum(
            F.when(F.col("vehicle_type") == fleet.vehicle_type, F.col("trip_co2_kgs"))
        ).alias(fleet.name)
        for fleet in FLEETS
    ]
    pivoted = trips.groupBy(F.col("month_of_year").alias("month")).agg(*fleet_aggs)
    return pivoted.select(
        "month",
        label_month(F.col("month")).alias("label"),
        *[fleet.name for fleet in FLEETS],
    )


def change_on_last_year(totals: DataFrame) -> DataFrame:
    """Compute year-over-year ratios of monthly totals, where `co2_ratio` = `trips_ratio` * `per_trip_ratio`."""
    prev_year_window = (
        Window.partitionBy("vehicle_type", "month").orderBy("year").rangeBetween(-1, -1)
    )
    total_kg = F.col("total_co2_kg")
    num_trips = F.col("n")
    base_kg = F.max(total_kg).over(prev_year_window)
    base_trips = F.max(num_trips).over(prev_year_window)
    return totals.select(
        "vehicle_type",
        "year",
        "month",
        "total_co2_kg",
        base_kg.alias("base_co2_kg"),
        F.try_divide(total_kg, base_kg).alias("co2_ratio"),
        (num_trips / base_trips).alias("trips_ratio"),
        F.try_divide(total_kg / num_trips, base_kg / base_trips).alias(
            "per_trip_ratio"
        ),
    )


def totals_by_iso_week(trips: DataFrame) -> DataFrame:
    """Aggregate trips and CO2 by ISO week (Monday to Sunday). A week belongs to the year of its Thursday."""
    week_start = F.date_sub("pickup", F.weekday("pickup")).alias("week_start")
    active_days = F.bit_count(F.bit_or(F.expr("shiftleft(1, weekday(pickup))"))).cast(
        "bigint"
    )
    weekly_totals = trips.groupBy("vehicle_type", week_start).agg(
        trip_count(), active_days.alias("active_days"), total_co2(), mean_co2()
    )
    return weekly_totals.select(
        "vehicle_type",
        year_of(F.date_add("week_start", 3)).alias("iso_year"),
        iso_week_of("week_start").alias("iso_week"),
        *weekly_totals.columns[1:],
    )


def per_passenger(trips: DataFrame) -> DataFrame:
    """Compute monthly CO2 per passenger and per passenger-mile (ratios of sums), and the CO2 share of solo trips."""
    passengers = F.col("passenger_count")
    total_kg = F.sum("trip_co2_kgs")
    passenger_miles = F.sum(passengers * F.col("trip_distance"))
    return trips.groupBy("vehicle_type", F.col("month_of_year").alias("month")).agg(
        F.try_sum(passengers).try_cast("bigint").alias("passengers"),
        passenger_miles.alias("passenger_miles"),
        (total_kg / F.sum(passengers.cast("double"))).alias("kg_per_passenger"),
        (GRAMS_PER_KG * total_kg / passenger_miles).alias("grams_per_passenger_mile"),
        F.try_divide(sum_if(passengers == 1, "trip_co2_kgs"), total_kg).alias(
            "solo_co2_share"
        ),
    )


def totals_as_known(trips: DataFrame) -> DataFrame:
    """Compute each pickup month's cumulative CO2 as of each file, from trips tagged with their first `file_month`."""
    increments = trips.groupBy(
        "vehicle_type", F.col("month_of_year").alias("month"), "file_month"
    ).agg(trip_count(), F.sum("trip_co2_kgs").alias("added_kg"))
    month_window = Window.partitionBy("vehicle_type", "month")
    cumulative = increments.withColumn(
        "known_kg", F.sum("added_kg").over(month_window.orderBy("file_month"))
    )
    return cumulative.withColumn(
        "known_share", F.try_divide("known_kg", F.max("known_kg").over(month_window))
    )


@query
def monthly_co2_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each fleet's labelled monthly CO2 totals for the year in calendar order, and return them."""
    totals = totals_by_month(TripData(spark, data_dir).enriched())
    return store_series(Warehouse(spark, out_dir), totals).drop("year", "n")


@query
def decade_monthly_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_year: int = DECADE_RULES.first_year,
    last_year: int = DECADE_RULES.last_year,
) -> DataFrame:
    """Write each fleet's monthly CO2 totals for a range of years in calendar order, and return them."""
    data = TripData.decade(spark, data_dir, CleaningRules(first_year, last_year))
    series = store_series(Warehouse(spark, out_dir), totals_by_month(data.enriched()))
    data.warn_of_empty_years(row.year for row in series.select("year").collect())
    return series


@query
def monthly_totals_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly CO2 totals in wide format, for a chart with one series per fleet."""
    return fleets_side_by_side(TripData(spark, data_dir).enriched())


@query
def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's year-over-year CO2 change, decomposed into trip count and CO2 per trip."""
    return change_on_last_year(
        totals_by_month(TripData.decade(spark, data_dir).enriched())
    )


@query
def iso_week_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten years of CO2 by ISO year and week, so late December is not grouped with the preceding January."""
    return totals_by_iso_week(TripData.decade(spark, data_dir).enriched())


@query
def co2_per_passenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly CO2 per passenger and per passenger-mile, and the CO2 share of solo trips."""
    return per_passenger(TripData(spark, data_dir).enriched())


@query
def late_trip_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track how late-arriving trips restate each month's CO2, to help decide when a month is final."""
    data = TripData(spark, data_dir)
    return totals_as_known(enrich(first_arrivals(data.raw()), data.factors))
