"""Anomaly detection for trips whose values pass the cleaning rules individually but are jointly implausible."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcarbon.catalog import query
from fleetcarbon.dataset import TripData
from fleetcarbon.functions.clock import seconds_between
from fleetcarbon.learning.cells import CellModel, Grouping
from fleetcarbon.learning.features import (
    HIGHER_ZONE,
    LOG_MILES,
    LOWER_ZONE,
    signed_log,
    log_bucket,
)
from fleetcarbon.operators.columns import ROUTE
from fleetcarbon.session import materialize
from fleetcarbon.sources.warehouse import Warehouse

MODEL_TABLE = "normal_trip_model"
INITIAL_MODEL_TABLE = "normal_trip_first_fit"
MAX_INLIER_Z_SCORE = 3.5
ANOMALY_SCORE_THRESHOLD = 5.0

# Distance is conditioned on the zone pair, duration on distance and time of day, and fare on distance and rate code.
GROUPINGS = (
    Grouping("distance", LOWER_ZONE, HIGHER_ZONE, LOG_MILES),
    Grouping(
        "duration",
        log_bucket("trip_distance", 6),
        "hour(pickup) div 3",
        signed_log("seconds"),
    ),
    Grouping(
        "fare", log_bucket("trip_distance", 10), "ratecodeid", signed_log("fare_amount")
    ),
)


def _with_z_scores(model: CellModel, trips: DataFrame) -> DataFrame:
    """Add each target's z-score relative to the model's estimate. Null targets get a null z-score."""
    z_scores = [
        f"({g.target} - {g.mean}) / sqrt({g.variance}) AS {g.name}_z" for g in GROUPINGS
    ]
    return model.expect(trips.withColumn("seconds", seconds_between())).selectExpr(
        *trips.columns, "seconds", *z_scores
    )


def fit_anomaly_model(warehouse: Warehouse, trips: DataFrame) -> None:
    """Fit and save a model of normal trips in two passes, excluding first-pass outliers from the second."""
    initial_model = CellModel(warehouse, INITIAL_MODEL_TABLE, GROUPINGS)
    initial_model.fit(trips.withColumn("seconds", seconds_between()))
    inlier_groupings = [
        replace(
            g, target=f"IF(abs({g.name}_z) <= {MAX_INLIER_Z_SCORE}, {g.target}, NULL)"
        )
        for g in GROUPINGS
    ]
    CellModel(warehouse, MODEL_TABLE, inlier_groupings).fit(
        _with_z_scores(initial_model, trips)
    )


def score(warehouse: Warehouse, trips: DataFrame) -> DataFrame:
    """Add the three z-scores, their L2 norm (`anomaly_score`), the most extreme target (`oddest`) and `is_anomaly`."""
    abs_z = {g.name: f"coalesce(abs({g.name}_z), 0D)" for g in GROUPINGS}
    sum_squares = " + ".join(f"pow({z}, 2)" for z in abs_z.values())
    cases = " ".join(f"WHEN {z} THEN '{name}'" for name, z in abs_z.items())
    scored = _with_z_scores(
        CellModel(warehouse, MODEL_TABLE, GROUPINGS), trips
    ).selectExpr(
        "*",
        f"sqrt({sum_squares}) AS anomaly_score",
        f"CASE greatest({', '.join(abs_z.values())}) {cases} END AS oddest",
    )
    return scored.drop("seconds").withColumn(
        "is_anomaly", F.col("anomaly_score") > ANOMALY_SCORE_THRESHOLD
    )


@query
def trip_anomaly_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score clean trips for anomalous combinations of distance, duration, fare and zones that fixed rules miss."""
    columns = [
        "vehicle_type",
        "pickup",
        "dropoff",
        *ROUTE,
        "ratecodeid",
        "trip_distance",
        "fare_amount",
    ]
    trips = materialize(TripData(spark, data_dir).clean().select(*columns))
    warehouse = Warehouse(spark, out_dir)
    fit_anomaly_model(warehouse, trips)
    return score(warehouse, trips)
