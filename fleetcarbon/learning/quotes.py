"""Trip CO2 prediction using only the features available at booking time."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcarbon.catalog import query
from fleetcarbon.dataset import TripData
from fleetcarbon.functions.clock import start_of_day
from fleetcarbon.functions.emissions import co2_kg
from fleetcarbon.learning.cells import CellModel, Grouping
from fleetcarbon.learning.evaluation import compute_mae, report_errors, approx_median
from fleetcarbon.learning.features import HIGHER_ZONE, LOG_MILES, LOWER_ZONE, SAME_ZONE
from fleetcarbon.operators.cleaning import REPORTING_YEAR
from fleetcarbon.operators.columns import ROUTE
from fleetcarbon.session import materialize
from fleetcarbon.sources.warehouse import Warehouse

OUTPUT_COLUMNS = ["vehicle_type", "pickup", *ROUTE, "passenger_count", "trip_co2_kgs"]
HOLDOUT_START_DATE = date(REPORTING_YEAR, 11, 1)
MODEL_TABLE = "co2_quote_model"
QUOTES_TABLE = "co2_quotes"
ERRORS = "co2_quote_errors"

GROUPINGS = (
    Grouping("route", LOWER_ZONE, HIGHER_ZONE, LOG_MILES),
    Grouping("origin", "pulocationid", SAME_ZONE, LOG_MILES),
    Grouping("destination", "dolocationid", SAME_ZONE, LOG_MILES),
    Grouping("hour", "hour(pickup)", SAME_ZONE, LOG_MILES),
)


def train(warehouse: Warehouse, trips: DataFrame) -> None:
    """Fit and save a distance model. Predicting miles pools the fleets and stays valid if emission factors change."""
    CellModel(warehouse, MODEL_TABLE, GROUPINGS).fit(trips)


def predict_co2(
    warehouse: Warehouse, bookings: DataFrame, emission_factor: Column
) -> DataFrame:
    """Add `predicted_kg` from the saved model. Bookings need a fleet, a pickup time and both zone IDs."""
    model = CellModel(warehouse, MODEL_TABLE, GROUPINGS)
    predicted_kg = co2_kg(F.exp(model.consensus()), emission_factor)
    return model.expect(bookings).select(
        *bookings.columns, predicted_kg.alias("predicted_kg")
    )


def train_and_test(
    warehouse: Warehouse,
    trips: DataFrame,
    emission_factor: Column,
    split_date: date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Train on trips before `split_date`, predict the rest, and report MAE against a fleet-median baseline."""
    is_training = F.col("pickup") < start_of_day(split_date)
    train(warehouse, trips.filter(is_training))
    warehouse.write(
        QUOTES_TABLE,
        predict_co2(
            warehouse,
            trips.filter(~is_training).select(*OUTPUT_COLUMNS),
            emission_factor,
        ),
    )

    train_by_fleet = trips.filter(is_training).groupBy("vehicle_type")
    fleet_medians = train_by_fleet.agg(approx_median("trip_co2_kgs").alias("median_kg"))
    test_df = warehouse.read(QUOTES_TABLE).join(
        F.broadcast(fleet_medians), "vehicle_type", "left"
    )
    report_errors(
        warehouse,
        ERRORS,
        compute_mae(test_df, "trip_co2_kgs", "predicted_kg", F.col("median_kg")),
    )
    return warehouse.read(QUOTES_TABLE)


@query
def predict_trip_co2(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict CO2 at booking time for November and December trips, using a model trained on earlier months."""
    data = TripData(spark, data_dir)
    trips = data.enriched().select(*OUTPUT_COLUMNS, "trip_distance")
    # The trips are read several times, so materialize them to avoid repeating the cleaning step.
    trips = trips if data.has_stored_trips else materialize(trips)
    return train_and_test(Warehouse(spark, out_dir), trips, data.factor())
