"""CO2 emissions by zone, borough and route.

Trips are aggregated by zone ID before joining the zone lookup, so busy zones do not skew the join. The
lookup has no broadcast hint: Spark broadcasts it automatically based on its size.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcarbon.catalog import query
from fleetcarbon.dataset import TripData
from fleetcarbon.functions.aggregates import (
    round_for_ranking,
    mean_co2,
    total_co2,
    trip_count,
)
from fleetcarbon.operators.columns import ROUTE, has_route
from fleetcarbon.operators.ranking import top_rows, with_fleet_total

UNKNOWN_BOROUGH = "Unknown"
TOTAL_TIE_DECIMALS = 6


def with_zone_attributes(
    df: DataFrame, zones: DataFrame, id_column: str, **columns: str
) -> DataFrame:
    """Left join zone lookup columns, given as `new_name="column"`. They are null for unmatched IDs."""
    aliased_columns = [F.col(column).alias(name) for name, column in columns.items()]
    zone_lookup = zones.select(F.col("locationid").alias(id_column), *aliased_columns)
    return df.join(zone_lookup, id_column, "left").select(*df.columns, *columns)


def with_borough(
    df: DataFrame, zones: DataFrame, id_column: str, output_column: str
) -> DataFrame:
    """Add the zone's borough, defaulting to `Unknown` for a null ID, an unmatched ID or a null borough."""
    return with_zone_attributes(
        df, zones, id_column, **{output_column: "borough"}
    ).fillna({output_column: UNKNOWN_BOROUGH})


def with_both_boroughs(routes: DataFrame, zones: DataFrame) -> DataFrame:
    """Add `from_borough` and `to_borough`."""
    with_origin = with_borough(routes, zones, "pulocationid", "from_borough")
    return with_borough(with_origin, zones, "dolocationid", "to_borough")


def by_pickup_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute trip count, CO2 and share of fleet CO2 per pickup zone. Null zones form their own group."""
    zone_keys = ["vehicle_type", "pulocationid"]
    totals = trips.groupBy(*zone_keys).agg(trip_count(), total_co2(), mean_co2())
    with_fleet_kg = with_fleet_total(totals, "total_co2_kg", "fleet_kg")
    enriched = with_zone_attributes(
        with_fleet_kg, zones, "pulocationid", borough="borough", zone_name="zone_name"
    )
    share = F.try_divide("total_co2_kg", "fleet_kg").alias("co2_share")
    return enriched.select(
        *zone_keys, "borough", "zone_name", "n", "total_co2_kg", "avg_co2", share
    )


def borough_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips, miles and CO2 per borough pair, with each flow's share of its origin borough's CO2."""
    measures = ["n", "miles", "total_co2_kg"]
    routes = trips.groupBy("vehicle_type", *ROUTE).agg(
        trip_count(), F.sum("trip_distance").alias("miles"), total_co2()
    )
    routes = with_both_boroughs(routes, zones)
    origin_keys = ["vehicle_type", "from_borough"]
    flows = routes.groupBy(*origin_keys, "to_borough").agg(
        *[F.sum(name).alias(name) for name in measures]
    )
    origin_kg = F.sum("total_co2_kg").over(Window.partitionBy(*origin_keys))
    return flows.withColumn("origin_share", F.try_divide("total_co2_kg", origin_kg))


def one_way_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute total trips, unmatched trips and empty-return CO2 for each flow between two known boroughs.

    Trips are netted against same-day trips in the opposite direction. Each unmatched trip is assumed to
    return empty along the same route, at that day's mean CO2 per trip. Return fares via a third borough are
    not matched, so the estimate is biased upward.
    """
    routes = trips.groupBy(
        "vehicle_type", F.to_date("pickup").alias("day"), *ROUTE
    ).agg(trip_count(), total_co2())
    flow_keys = ["from_borough", "to_borough"]
    daily_flows = (
        with_both_boroughs(routes, zones)
        .filter(
            (F.col("from_borough") != F.col("to_borough"))
            & ~F.array_contains(F.array(*flow_keys), UNKNOWN_BOROUGH)
        )
        .groupBy("vehicle_type", "day", *flow_keys)
        .agg(F.sum("n").alias("n"), F.sum("total_co2_kg").alias("kg"))
    )
    pair_window = Window.partitionBy(
        "vehicle_type", "day", F.least(*flow_keys), F.greatest(*flow_keys)
    )
    return_trips = F.sum("n").over(pair_window) - F.col("n")
    return (
        daily_flows.withColumn(
            "unmatched", F.greatest(F.col("n") - return_trips, F.lit(0))
        )
        .groupBy("vehicle_type", *flow_keys)
        .agg(
            F.sum("n").alias("n"),
            F.sum("unmatched").alias("unmatched_trips"),
            F.sum(F.col("unmatched") * F.col("kg") / F.col("n")).alias(
                "empty_return_kg"
            ),
        )
    )


def heaviest_routes(trips: DataFrame, zones: DataFrame, limit: int = 20) -> DataFrame:
    """Return each fleet's top routes by total CO2, with zone names. Ties are broken by lowest zone IDs."""
    routes = (
        trips.filter(has_route())
        .groupBy("vehicle_type", *ROUTE)
        .agg(trip_count(), total_co2())
    )
    top = top_rows(
        routes,
        ["vehicle_type"],
        [round_for_ranking("total_co2_kg", TOTAL_TIE_DECIMALS).desc(), *ROUTE],
        limit,
    )
    top = with_zone_attributes(top, zones, "pulocationid", from_zone="zone_name")
    top = with_zone_attributes(top, zones, "dolocationid", to_zone="zone_name")
    return top.select(
        "vehicle_type", "place", *ROUTE, "from_zone", "to_zone", "n", "total_co2_kg"
    )


def hour_extremes_by_zone(trips: DataFrame) -> DataFrame:
    """Find the hours with the highest and lowest mean CO2 per fleet and pickup zone. Ties go to the earliest hour."""
    zone_keys = ["vehicle_type", "pulocationid"]
    hourly = (
        trips.filter(F.col("pulocationid").isNotNull())
        .groupBy(*zone_keys, "hour_of_day")
        .agg(trip_count(), mean_co2())
    )
    rounded_mean = round_for_ranking("avg_co2")
    agg_exprs = []
    for extreme, sort_value in (
        ("heaviest", -rounded_mean),
        ("lightest", rounded_mean),
    ):
        sort_key = F.struct(sort_value, "hour_of_day")
        agg_exprs.append(F.min_by("hour_of_day", sort_key).alias(f"{extreme}_hour"))
        agg_exprs.append(F.min_by("avg_co2", sort_key).alias(f"{extreme}_avg_co2"))
    return hourly.groupBy(*zone_keys).agg(F.sum("n").alias("n"), *agg_exprs)


@query
def zone_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fleet's CO2 by pickup zone, with zone names for mapping."""
    data = TripData(spark, data_dir)
    return by_pickup_zone(data.enriched(), data.zones())


@query
def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts and CO2 for each origin-destination borough pair."""
    data = TripData(spark, data_dir)
    return borough_flows(data.enriched(), data.zones())


@query
def empty_return_co2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unmetered CO2 from empty return trips (deadheading) caused by imbalanced borough flows."""
    data = TripData(spark, data_dir)
    return one_way_flows(data.enriched(), data.zones())


@query
def top_routes_by_co2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fleet's top 20 zone-to-zone routes by total CO2."""
    data = TripData(spark, data_dir)
    return heaviest_routes(data.enriched(), data.zones())


@query
def zone_hour_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours with the highest and lowest mean CO2 per trip in each pickup zone."""
    return hour_extremes_by_zone(TripData(spark, data_dir).enriched())
