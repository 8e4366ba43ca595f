"""Graph analysis of the taxi network, with zones as nodes and observed routes as edges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcarbon.catalog import query
from fleetcarbon.dataset import TripData
from fleetcarbon.functions.aggregates import sum_if, trip_count
from fleetcarbon.geography.zones import with_zone_attributes
from fleetcarbon.operators.columns import has_route
from fleetcarbon.operators.communities import louvain
from fleetcarbon.operators.graph import page_rank, shortest_paths
from fleetcarbon.operators.ranking import top_rows
from fleetcarbon.session import materialize

EDGE_COLUMN_MAPPING = {"pulocationid": "source", "dolocationid": "target"}

# Standard modularity (resolution 1.0) splits the centre into neighbourhoods, so most CO2 would be inter-district.
DISTRICT_RESOLUTION = 0.7


def rank_zones(trips: DataFrame, damping_factor: float = 0.85) -> DataFrame:
    """Return each zone's departures, arrivals and trip-weighted PageRank `score` (its long-run share of stops)."""
    routes = (
        trips.filter(has_route())
        .withColumnsRenamed(EDGE_COLUMN_MAPPING)
        .groupBy("source", "target")
    )
    edges = materialize(routes.agg(F.count("*").alias("weight")))
    zone_counts = (
        edges.selectExpr(
            "stack(2, source, weight, 0L, target, 0L, weight) AS (node, departures, arrivals)"
        )
        .groupBy("node")
        .agg(
            F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals")
        )
    )
    return zone_counts.join(page_rank(edges, damping_factor), "node").withColumnRenamed(
        "node", "locationid"
    )


def cheapest_paths(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Compute the CO2-weighted shortest path cost from each fleet's busiest pickup zone to every reachable zone.

    Edges are routes between two distinct zones with at least `min_trips` trips, weighted by mean CO2 per trip.
    """
    routes = materialize(
        trips.withColumnsRenamed(EDGE_COLUMN_MAPPING)
        .filter(F.col("source").isNotNull())
        .groupBy("vehicle_type", "source", "target")
        .agg(trip_count(), F.avg("trip_co2_kgs").alias("cost"))
    )
    pickup_counts = routes.groupBy("vehicle_type", F.col("source").alias("origin")).agg(
        F.sum("n").alias("n")
    )
    origins = materialize(
        top_rows(pickup_counts, ["vehicle_type"], [F.desc("n"), "origin"], 1).drop(
            "n", "place"
        )
    )
    edges = routes.filter(
        (F.col("n") >= min_trips)
        & (F.col("source") != F.col("target"))
        & F.col("cost").isNotNull()
    )
    path_costs = shortest_paths(
        edges, origins.withColumnRenamed("origin", "node"), by=["vehicle_type"]
    )
    direct_costs = edges.selectExpr(
        "vehicle_type", "source AS origin", "target AS node", "cost AS direct_kg"
    )
    return (
        path_costs.join(F.broadcast(origins), "vehicle_type")
        .join(direct_costs, ["vehicle_type", "origin", "node"], "left")
        .selectExpr(
            "vehicle_type",
            "node AS locationid",
            "origin",
            "cost AS least_kg",
            "direct_kg",
        )
    )


def draw_districts(
    trips: DataFrame, zones: DataFrame, resolution: float = DISTRICT_RESOLUTION
) -> DataFrame:
    """Assign every zone with a route to a `district`, identified by the district's lowest zone id.

    Districts are Louvain communities: zones linked by more trips and CO2 than expected from their traffic. Each row
    includes the outbound trips and CO2 of the zone and of its district, and the intra-district share of each.
    `is_candidate` requires both shares to exceed 50%; an outlying district's long trips may end in the centre.
    """
    routes = (
        trips.filter(has_route())
        .withColumnsRenamed(EDGE_COLUMN_MAPPING)
        .groupBy("source", "target")
    )
    edges = materialize(
        routes.agg(F.count("*").alias("weight"), F.sum("trip_co2_kgs").alias("kg"))
    )
    # Weight each route equally by its share of total CO2 and of total trips, in thousandths of a trip.
    trips_per_kg = (
        edges.agg(F.try_divide(F.sum("weight"), F.sum("kg"))).first()[0] or 0.0
    )
    combined_weight = F.round(
        1000 * (F.col("weight") + F.coalesce("kg", F.lit(0.0)) * trips_per_kg)
    ).cast("bigint")
    communities = materialize(
        louvain(edges.withColumn("weight", combined_weight), resolution)
    )
    target_communities = communities.selectExpr(
        "node AS target", "community AS ends_in"
    )
    is_intra_district = F.col("ends_in") == F.col("community")
    zone_stats = (
        communities.join(
            edges.join(target_communities, "target").withColumnRenamed(
                "source", "node"
            ),
            "node",
            "left",
        )
        .fillna(0, ["weight", "kg"])
        .groupBy(F.col("node").alias("locationid"), "community")
        .agg(
            F.sum("weight").alias("n"),
            F.sum("kg").alias("total_co2_kg"),
            sum_if(is_intra_district, "weight").alias("inside_trips"),
            sum_if(is_intra_district, "kg").alias("inside_co2_kg"),
        )
    )
    district_stats = zone_stats.groupBy("community").agg(
        F.min("locationid").alias("district"),
        F.count("*").alias("district_zones"),
        F.sum("n").alias("district_trips"),
        F.sum("total_co2_kg").alias("district_co2_kg"),
        F.try_divide(F.sum("inside_trips"), F.sum("n")).alias("inside_trip_share"),
        F.try_divide(F.sum("inside_co2_kg"), F.sum("total_co2_kg")).alias(
            "inside_co2_share"
        ),
    )
    is_candidate = (F.col("inside_trip_share") > 0.5) & (
        F.col("inside_co2_share") > 0.5
    )
    district_stats = district_stats.withColumn(
        "is_candidate", is_candidate.eqNullSafe(True)
    )
    enriched_zones = with_zone_attributes(
        zone_stats, zones, "locationid", borough="borough", zone_name="zone_name"
    )
    return enriched_zones.join(district_stats, "community").select(
        "locationid",
        "borough",
        "zone_name",
        "district",
        "n",
        "total_co2_kg",
        *district_stats.columns[2:]
    )


@query
def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by PageRank over trip flows, to help site chargers for cleaner vehicles."""
    return rank_zones(TripData(spark, data_dir).clean())


@query
def lowest_co2_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum CO2 to reach each zone from a fleet's busiest zone, using observed routes."""
    return cheapest_paths(TripData(spark, data_dir).enriched())


@query
def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster zones into districts, flagging those with mostly internal trips and CO2 as low-emission candidates."""
    data = TripData(spark, data_dir)
    return draw_districts(data.enriched(), data.zones())
