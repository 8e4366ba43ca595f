"""Clustering of pickup zones by their hourly CO2 profile.

Implements Lloyd's k-means without collecting the profiles to the driver. MLlib's random initialization
depends on partitioning and may leave a cluster empty; planners need reproducible, non-empty clusters.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcarbon.catalog import query
from fleetcarbon.dataset import TripData
from fleetcarbon.functions.aggregates import total_co2, trip_count
from fleetcarbon.session import checkpoint

HOURS = range(24)
SHARE_DECIMALS = 12

Centroids = Sequence[Sequence[float]]


def hourly_profiles(trips: DataFrame, min_trips: int = 20) -> DataFrame:
    """Compute `n`, `total_co2_kg` and `profile` (24 hourly CO2 shares) per pickup zone with at least `min_trips`."""
    hourly = (
        trips.dropna(subset=["pulocationid"])
        .groupBy("pulocationid", "hour_of_day")
        .agg(trip_count(), total_co2())
    )
    # Round so that identical profiles compare equal regardless of floating-point summation order.
    shares = ", ".join(
        f"round(coalesce(try_divide(sum(IF(hour_of_day = {hour}, total_co2_kg, 0)), sum(total_co2_kg)), 0),"
        f" {SHARE_DECIMALS})"
        for hour in HOURS
    )
    zones = hourly.groupBy("pulocationid").agg(
        F.expr(f"array({shares}) AS profile"),
        F.sum("n").alias("n"),
        F.sum("total_co2_kg").alias("total_co2_kg"),
    )
    return zones.filter(F.col("n") >= min_trips)


def cluster_profiles(
    zones: DataFrame, n_clusters: int = 4, max_iterations: int = 500
) -> DataFrame:
    """Assign each zone a `cluster_no` and `centre_distance`. Clusters are numbered from 1 by their lowest zone ID."""
    zones = checkpoint(zones)
    busiest = zones.orderBy(F.desc("n"), "pulocationid").take(1)
    centroids = [busiest[0].profile if busiest else [0.0 for _ in HOURS]]
    means = F.expr(
        "array({})".format(
            ", ".join(
                f"round(avg(profile[{hour}]), {SHARE_DECIMALS})" for hour in HOURS
            )
        )
    )
    for _ in range(max_iterations):
        centroids = _add_missing_centroids(zones, centroids, n_clusters)
        clusters = (
            zones.groupBy(_nearest_centroid(centroids)["cluster"])
            .agg(F.min("pulocationid"), means)
            .collect()
        )
        new_centroids = [
            mean for _, _, mean in sorted(clusters, key=lambda row: row[1])
        ]
        if not new_centroids or _centroids_are_close(new_centroids, centroids):
            break
        centroids = new_centroids
    else:
        raise RuntimeError(
            f"The zone clusters did not settle in {max_iterations} passes"
        )
    cluster_exprs = [
        "nearest.cluster + 1L AS cluster_no",
        "sqrt(nearest.squares) AS centre_distance",
    ]
    return zones.withColumn("nearest", _nearest_centroid(centroids)).selectExpr(
        "pulocationid", "n", "total_co2_kg", *cluster_exprs
    )


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return a struct with the nearest centroid's squared distance (`squares`) and index (`cluster`)."""
    literals = ", ".join(
        "array({})".format(", ".join(f"{share!r}D" for share in centroid))
        for centroid in centroids
    )
    sq_distance = "aggregate(zip_with(profile, centre, (a, b) -> (a - b) * (a - b)), 0D, (sum, term) -> sum + term)"
    return F.expr(
        f"array_min(transform(array({literals}), (centre, cluster) -> struct({sq_distance} AS squares, cluster)))"
    )


def _add_missing_centroids(
    zones: DataFrame, centroids: Centroids, n_clusters: int
) -> Centroids:
    """Add centroids, up to `n_clusters`, by repeatedly picking the profile farthest from its nearest centroid.

    Squared distances are weighted by trip count, since outlier profiles mostly come from low-volume zones.
    """
    while len(centroids) < n_clusters:
        candidates = zones.withColumn(
            "misfit", _nearest_centroid(centroids)["squares"] * F.col("n")
        ).filter("misfit > 0")
        farthest = candidates.orderBy(F.desc("misfit"), "pulocationid").first()
        if farthest is None:
            break
        centroids = [*centroids, farthest.profile]
    return centroids


def _centroids_are_close(current: Centroids, previous: Centroids) -> bool:
    pairs = (pair for new, old in zip(current, previous) for pair in zip(new, old))
    return len(current) == len(previous) and all(
        abs(a - b) < 2 * 10**-SHARE_DECIMALS for a, b in pairs
    )


@query
def cluster_zone_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickup zones into four clusters by hourly CO2 profile, such as morning, evening and night zones."""
    return cluster_profiles(hourly_profiles(TripData(spark, data_dir).enriched()))
