"""Daily CO2 forecasting based on weekly seasonality and the recent level."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcarbon.catalog import query
from fleetcarbon.dataset import TripData
from fleetcarbon.learning.evaluation import compute_mae, report_errors
from fleetcarbon.operators.cleaning import REPORTING_YEAR
from fleetcarbon.reports.daily import days_of
from fleetcarbon.session import materialize
from fleetcarbon.sources.warehouse import Warehouse

FORECAST_FROM = date(REPORTING_YEAR, 12, 1)
MODEL_TABLE = "forecast_model"
ERRORS_TABLE = "forecast_errors"


def fit(
    history: DataFrame, lookback_days: int = 21, horizon_days: int = 31
) -> DataFrame:
    """Fit a model on a gap-free daily history, returning one row per weekday for each fleet with trips.

    `baseline_kg` is the weekday mean. `recent_level` is the mean relative deviation from the baseline over
    the last `lookback_days`. `persistence` is the least-squares slope of the level over the next
    `horizon_days` on the recent level, clamped to [0, 1]. `recent_level` is clamped to the range used to fit
    that slope, so a single outlier month cannot dominate the forecast.
    """
    fleet_window = Window.partitionBy("vehicle_type")
    date_window = fleet_window.orderBy("pickup_date")
    lookback = date_window.rowsBetween(1 - lookback_days, 0)
    horizon = date_window.rowsBetween(1, horizon_days)
    kg = F.col("total_co2_kg")
    daily = (
        history.withColumn("weekday", F.dayofweek("pickup_date"))
        .withColumn(
            "baseline_kg", F.avg(kg).over(Window.partitionBy("vehicle_type", "weekday"))
        )
        .withColumn("level", F.try_divide(kg, F.col("baseline_kg")) - 1)
        .withColumns(
            {
                "recent": F.avg("level").over(lookback),
                "coming": F.avg("level").over(horizon),
            }
        )
        .withColumn(
            "is_whole",
            F.count("*").over(lookback) + F.count("*").over(horizon)
            == lookback_days + horizon_days,
        )
    )
    predictor = F.when(F.col("is_whole"), F.col("recent"))
    slope = F.try_divide(
        F.sum(predictor * F.col("coming")).over(fleet_window),
        F.sum(predictor * predictor).over(fleet_window),
    )
    latest_level = F.max_by("recent", "pickup_date").over(fleet_window)
    clamped_level = _clamp(
        latest_level,
        F.min(predictor).over(fleet_window),
        F.max(predictor).over(fleet_window),
    )
    fitted = daily.select(
        "vehicle_type",
        "weekday",
        "baseline_kg",
        F.coalesce(clamped_level, F.lit(0.0)).alias("recent_level"),
        _clamp(slope, F.lit(0.0), F.lit(1.0)).alias("persistence"),
        F.sum("n").over(fleet_window).alias("trips"),
    )
    return fitted.filter(F.col("trips") > 0).distinct()


def _clamp(value: Column, lower: Column, upper: Column) -> Column:
    return F.least(F.greatest(value, lower), upper)


def predict(model: DataFrame, daily: DataFrame) -> DataFrame:
    """Add `baseline_kg` and `forecast_kg` to daily rows, dropping fleets that are not in the model."""
    forecast = F.col("baseline_kg") * F.greatest(
        1 + F.col("persistence") * F.col("recent_level"), F.lit(0.0)
    )
    joined = daily.withColumn("weekday", F.dayofweek("pickup_date")).join(
        model, ["vehicle_type", "weekday"]
    )
    return joined.select(*daily.columns, "baseline_kg", forecast.alias("forecast_kg"))


def backtest(
    warehouse: Warehouse, daily: DataFrame, split_date: date = FORECAST_FROM
) -> DataFrame:
    """Fit on the days before `split_date`, forecast the rest, and report model and baseline MAE per fleet."""
    daily = materialize(daily)
    is_training = F.col("pickup_date") < split_date
    warehouse.write(MODEL_TABLE, fit(daily.filter(is_training)))
    test_df = daily.filter(~is_training).select(
        "vehicle_type", "pickup_date", F.col("total_co2_kg").alias("actual_kg")
    )
    forecast = predict(warehouse.read(MODEL_TABLE), test_df)
    metrics = compute_mae(
        forecast, "actual_kg", "forecast_kg", F.col("baseline_kg"), by=["vehicle_type"]
    )
    report_errors(warehouse, ERRORS_TABLE, metrics)
    return forecast


@query
def forecast_daily_co2(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forecast each fleet's daily CO2 for December from the preceding months, alongside the actual values."""
    return backtest(Warehouse(spark, out_dir), days_of(TripData(spark, data_dir)))
