"""Distance imputation for rides with a faulty meter, based on fare, duration and zones."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcarbon.catalog import query
from fleetcarbon.dataset import TripData
from fleetcarbon.functions.clock import start_of_day, seconds_between
from fleetcarbon.learning.cells import CellModel, Grouping
from fleetcarbon.learning.evaluation import compute_mae, report_errors, approx_median
from fleetcarbon.learning.features import (
    HIGHER_ZONE,
    LOG_MILES,
    LOWER_ZONE,
    SAME_ZONE,
    log_bucket,
)
from fleetcarbon.learning.quotes import HOLDOUT_START_DATE
from fleetcarbon.operators.cleaning import STANDARD_RULES, rides
from fleetcarbon.operators.columns import ROUTE
from fleetcarbon.session import materialize
from fleetcarbon.sources.warehouse import Warehouse

MODEL_TABLE = "distance_model"
ESTIMATES_TABLE = "distance_estimates"
ERRORS_TABLE = "distance_errors"

# Metered fares predict distance well. Flat fares do not, so their cells have high variance and the route dominates.
GROUPINGS = (
    Grouping("fare", log_bucket("fare_amount", 20), "ratecodeid", LOG_MILES),
    Grouping("route", LOWER_ZONE, HIGHER_ZONE, LOG_MILES),
    Grouping("duration", log_bucket("greatest(seconds, 0)", 6), SAME_ZONE, LOG_MILES),
)


def train(warehouse: Warehouse, trips: DataFrame) -> None:
    """Fit the distance model on clean trips and save it."""
    CellModel(warehouse, MODEL_TABLE, GROUPINGS).fit(
        trips.withColumn("seconds", seconds_between())
    )


def predict_distance(
    warehouse: Warehouse, df: DataFrame, max_miles: float = STANDARD_RULES.max_miles
) -> DataFrame:
    """Add `predicted_miles` from the saved model, capped at `max_miles`. The recorded distance is not a feature."""
    model = CellModel(warehouse, MODEL_TABLE, GROUPINGS)
    miles = F.exp(model.consensus())
    estimates = model.expect(df.withColumn("seconds", seconds_between()))
    capped_miles = F.when(miles > max_miles, max_miles).otherwise(miles)
    return estimates.select(*df.columns, capped_miles.alias("predicted_miles"))


def train_and_impute(
    warehouse: Warehouse, all_rides: DataFrame, split_date: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Train on metered rides before `split_date`, then predict distances for holdout (`test`) and `unmetered` rides."""
    output_columns = ["pickup", "dropoff", "fare_amount", "trip_distance"]
    split = (
        F.when(~F.col("metered"), "unmetered")
        .when(F.col("pickup") < start_of_day(split_date), "train")
        .otherwise("test")
    )
    df = materialize(
        all_rides.select(
            "vehicle_type", split.alias("kind"), *output_columns, *ROUTE, "ratecodeid"
        )
    )
    train_df = df.filter("kind = 'train'")
    train(warehouse, train_df)
    estimates = predict_distance(warehouse, df.filter("kind != 'train'"))
    warehouse.write(
        ESTIMATES_TABLE,
        estimates.select("vehicle_type", "kind", *output_columns, "predicted_miles"),
    )

    median = train_df.agg(approx_median("trip_distance")).first()[0]
    test_df = warehouse.read(ESTIMATES_TABLE).filter("kind = 'test'")
    report_errors(
        warehouse,
        ERRORS_TABLE,
        compute_mae(test_df, "trip_distance", "predicted_miles", F.lit(median)),
    )
    return warehouse.read(ESTIMATES_TABLE)


@query
def learn_unmetered_distance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict distance from fare, duration and zones for holdout trips and rides with a faulty meter."""
    return train_and_impute(
        Warehouse(spark, out_dir), rides(TripData(spark, data_dir).raw())
    )
