"""Compact approximations of the full trip table: sketches, heavy-hitter routes and a stratified sample."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcarbon.catalog import query
from fleetcarbon.dataset import TripData
from fleetcarbon.functions.aggregates import trip_count
from fleetcarbon.functions.periods import month_of, year_of
from fleetcarbon.operators.columns import ROUTE, has_route
from fleetcarbon.operators.enrichment import FEATURE_COLUMNS
from fleetcarbon.operators.ranking import top_rows, with_fleet_total
from fleetcarbon.sources.warehouse import Warehouse

ALL_YEARS = 0
ROUTE_SKETCHES = "route_sketches"

# 2^14 registers take 16 KB and give a standard error below one percent.
SKETCH_PRECISION = 14


def co2_quantiles(
    trips: DataFrame, percents: Sequence[int] = (50, 90, 99), rank_error: float = 0.0005
) -> DataFrame:
    """Estimate percentiles of CO2 per trip by fleet and year, with an all-years rollup as year 0.

    Each estimate is an observed value whose rank is off by at most `rank_error` times the trip count.
    """
    probabilities = [pct / 100 for pct in percents]
    quantiles = F.percentile_approx(
        "trip_co2_kgs", probabilities, int(1 / rank_error)
    ).alias("co2_kg")
    stats = (
        trips.withColumn("year", year_of("pickup"))
        .groupingSets(
            [["vehicle_type", "year"], ["vehicle_type"]], "vehicle_type", "year"
        )
        .agg(trip_count(), quantiles)
        .fillna({"year": ALL_YEARS})
    )
    exploded = F.inline(
        F.arrays_zip(F.lit(list(percents)).cast("array<bigint>").alias("pct"), "co2_kg")
    )
    return stats.select("vehicle_type", "year", "n", exploded).select(
        "vehicle_type", "year", "pct", "n", "co2_kg"
    )


def sketch_routes(trips: DataFrame) -> DataFrame:
    """Compute the trip count and a HyperLogLog sketch of routes for each fleet, year and month."""
    route_hash = F.when(has_route(), F.xxhash64(*ROUTE))
    by_month = trips.groupBy(
        "vehicle_type",
        year_of("pickup").alias("year"),
        month_of("pickup").alias("month"),
    )
    return by_month.agg(
        trip_count(), F.hll_sketch_agg(route_hash, SKETCH_PRECISION).alias("sketch")
    )


def routes_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and year-to-date distinct route counts from sketches, without scanning trips."""
    ytd_window = Window.partitionBy("vehicle_type", "year").orderBy("month")
    return sketches.select(
        "vehicle_type",
        "year",
        "month",
        "n",
        F.hll_sketch_estimate("sketch").alias("routes"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(ytd_window)).alias(
            "routes_to_date"
        ),
    )


def heavy_routes(trips: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return routes that account for at least `min_share` of their fleet's CO2, ignoring trips without a route.

    Each task's partial aggregates per route are no larger than a frequency sketch would be, so no sketch
    is used and `estimated_kg` is exact.
    """
    routes = (
        trips.filter(has_route())
        .groupBy("vehicle_type", *ROUTE)
        .agg(F.sum("trip_co2_kgs").alias("estimated_kg"))
    )
    routes_with_total = with_fleet_total(routes, "estimated_kg", "fleet_kg")
    return routes_with_total.filter(
        F.col("estimated_kg") >= min_share * F.col("fleet_kg")
    )


def sample_by_month(trips: DataFrame, size: int = 200, seed: int = 2024) -> DataFrame:
    """Sample up to `size` trips per fleet and month, with a `weight` that scales them to the stratum size.

    Selects the trips with the lowest hash of their non-feature columns, so the sample is deterministic
    for a given seed, regardless of row order or partitioning.
    """
    strata_keys = ["vehicle_type", "month"]
    trip_cols = ["pickup", "dropoff", "pulocationid", "trip_distance", "trip_co2_kgs"]
    row_hash = F.xxhash64(
        F.lit(seed), *sorted(set(trips.columns) - set(FEATURE_COLUMNS))
    )
    candidates = trips.select(
        "vehicle_type",
        F.col("month_of_year").alias("month"),
        *trip_cols,
        row_hash.alias("lot")
    )
    strata_counts = candidates.groupBy(*strata_keys).agg(
        F.count("*").alias("stratum_trips")
    )
    sampled = top_rows(candidates, strata_keys, ["lot", *trip_cols], size).join(
        F.broadcast(strata_counts), strata_keys
    )
    weight = F.col("stratum_trips") / F.least("stratum_trips", F.lit(size))
    return sampled.select(
        *strata_keys, *trip_cols, "stratum_trips", weight.alias("weight")
    )


@query
def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of CO2 per trip for each year and the whole decade."""
    return co2_quantiles(TripData.decade(spark, data_dir).enriched())


@query
def approx_distinct_routes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write monthly route sketches and estimate each fleet's monthly and year-to-date distinct routes from them."""
    warehouse = Warehouse(spark, out_dir)
    warehouse.write(ROUTE_SKETCHES, sketch_routes(TripData(spark, data_dir).clean()))
    return routes_from_sketches(warehouse.read(ROUTE_SKETCHES)).drop("year")


@query
def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fleet's heavy-hitter routes by share of CO2 over ten years."""
    return heavy_routes(TripData.decade(spark, data_dir).enriched())


@query
def stratified_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic weighted sample of 200 trips per fleet and month, for charts and quick estimates."""
    return sample_by_month(TripData(spark, data_dir).enriched())
