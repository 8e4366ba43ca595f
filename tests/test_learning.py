"""Test the models for holdout accuracy, data leakage, and handling of edge-case or empty input."""

import random
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetcarbon.dataset import TripData
from fleetcarbon.learning import distance, forecast, quotes
from fleetcarbon.learning.anomalies import trip_anomaly_scores
from fleetcarbon.learning.effects import calendar_effects
from fleetcarbon.learning.rhythms import (
    cluster_profiles,
    cluster_zone_profiles,
    hourly_profiles,
)
from fleetcarbon.operators.cleaning import rides
from fleetcarbon.operators.frames import local_frame
from fleetcarbon.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, query_shared_relations
from tests.tables import enriched, trip, write_tables

HOLDOUT_FILTER = "pickup >= TIMESTAMP_NTZ '2024-11-01'"


def load_reference_trips(data_dir) -> pd.DataFrame:
    calendar_columns = (
        "hour(pickup) AS hour, dayofweek(pickup) AS weekday, month(pickup) AS month"
    )
    columns = f"vehicle_type, pickup, pulocationid::VARCHAR AS zone, trip_distance, kg, {calendar_columns}"
    return query_shared_relations(data_dir, f"SELECT {columns} FROM trips").to_pandas()


@pytest.mark.parametrize("tables", ["small_city", "city"])
def test_co2_predictions_beat_fleet_median_baseline(spark, request, warehouse, tables):
    data_dir = request.getfixturevalue(tables)
    predictions = (
        quotes.predict_trip_co2(spark, data_dir, warehouse.root).toArrow().to_pandas()
    )
    trips = load_reference_trips(data_dir)
    medians = trips[trips.month < 11].groupby("vehicle_type").kg.median()
    model_mae = (predictions.predicted_kg - predictions.trip_co2_kgs).abs().mean()
    baseline_mae = (
        (predictions.vehicle_type.map(medians) - predictions.trip_co2_kgs).abs().mean()
    )
    assert model_mae <= 0.6 * baseline_mae
    metrics = warehouse.read(quotes.ERRORS).first()
    assert metrics == pytest.approx(
        ((trips.month >= 11).sum(), model_mae, baseline_mae), rel=0.01
    )


@pytest.mark.parametrize("tables", ["small_city", "city"])
def test_distance_predictions_beat_median_baseline(spark, request, warehouse, tables):
    data_dir = request.getfixturevalue(tables)
    predictions = (
        distance.learn_unmetered_distance(spark, data_dir, warehouse.root)
        .toArrow()
        .to_pandas()
    )
    holdout = predictions[predictions.kind == "test"]
    trips = load_reference_trips(data_dir)
    model_mae = (holdout.predicted_miles - holdout.trip_distance).abs().mean()
    baseline_mae = (
        (trips[trips.month < 11].trip_distance.median() - holdout.trip_distance)
        .abs()
        .mean()
    )
    assert model_mae <= 0.2 * baseline_mae
    metrics = warehouse.read(distance.ERRORS_TABLE).first()
    assert metrics == pytest.approx(
        ((trips.month >= 11).sum(), model_mae, baseline_mae), rel=0.01
    )


def test_holdout_distances_do_not_leak_into_predictions(spark, small_city):
    data = TripData(spark, small_city)
    perturbed_distance = F.expr(
        f"IF({HOLDOUT_FILTER} OR trip_distance <= 0, 77, trip_distance)"
    )
    for df, predict in (
        (
            data.enriched(),
            lambda trips_df: quotes.train_and_test(
                Warehouse(spark), trips_df, data.factor()
            ),
        ),
        (
            rides(data.raw()),
            lambda trips_df: distance.train_and_impute(Warehouse(spark), trips_df).drop(
                "trip_distance"
            ),
        ),
    ):
        assert_same_rows(
            predict(df.withColumn("trip_distance", perturbed_distance)), predict(df)
        )


def test_predictions_on_edge_cases_are_in_range(spark, awkward):
    assert (
        quotes.predict_trip_co2(spark, awkward)
        .toArrow()
        .to_pandas()
        .predicted_kg.between(0, 38)
        .all()
    )
    predictions = (
        distance.learn_unmetered_distance(spark, awkward).toArrow().to_pandas()
    )
    assert predictions.predicted_miles.between(0, 100).all()
    only_distance_invalid = "passengers_ok AND duration_ok AND year_ok AND NOT all_ok"
    unmetered_sql = f"SELECT DISTINCT * EXCLUDE (file_month) FROM tested_trips WHERE {only_distance_invalid}"
    assert (predictions.kind == "unmetered").sum() == len(
        query_shared_relations(awkward, unmetered_sql)
    )


def test_empty_training_set_yields_no_predictions(spark, tmp_path):
    data_dir = write_tables(tmp_path, yellow_trips=[trip("2024-12-01 10:00:00")])
    assert quotes.predict_trip_co2(spark, data_dir).select(
        "predicted_kg"
    ).collect() == [(None,)]
    assert distance.learn_unmetered_distance(spark, data_dir).select(
        "predicted_miles"
    ).collect() == [(None,)]
    assert forecast.forecast_daily_co2(spark, data_dir).isEmpty()


def test_predicts_unseen_zones_and_fleets_from_single_training_trip(spark, tmp_path):
    holdout_rows = [
        trip("2024-11-01 00:00:00", pulocationid=zone, dolocationid=8)
        for zone in (None, 7)
    ]
    predictions_df = quotes.predict_trip_co2(
        spark, write_tables(tmp_path, yellow_trips=[trip()], green_trips=holdout_rows)
    )
    assert [row.predicted_kg for row in predictions_df.collect()] == pytest.approx(
        [0.7, 0.7]
    )


@pytest.mark.parametrize("tables", ["city", "awkward"])
def test_forecast_error_is_within_tolerance_of_weekday_mean_baseline(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    forecasts = (
        forecast.forecast_daily_co2(spark, data_dir)
        .toArrow()
        .to_pandas()
        .sort_values("pickup_date")
    )
    dates = pd.date_range("2024-01-01", "2024-12-31")
    for fleet, trips in load_reference_trips(data_dir).groupby("vehicle_type"):
        daily_kg = (
            trips.groupby(trips.pickup.dt.floor("D"))
            .kg.sum()
            .reindex(dates, fill_value=0)
        )
        train = daily_kg[:"2024-11-30"]
        holdout = daily_kg["2024-12-01":]
        fleet_forecasts = forecasts[forecasts.vehicle_type == fleet]
        assert list(fleet_forecasts.actual_kg) == pytest.approx(list(holdout))
        weekday_means = train.groupby(train.index.weekday).mean()
        assert list(fleet_forecasts.baseline_kg) == pytest.approx(
            list(weekday_means[holdout.index.weekday])
        )
        assert (fleet_forecasts.forecast_kg >= 0).all()
        assert error_ratio(fleet_forecasts) <= 1.1


def run_backtest(spark, daily_kg_fn):
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(366)]
    schema = {
        "vehicle_type": "string",
        "pickup_date": "date",
        "n": "bigint",
        "total_co2_kg": "double",
    }
    history_df = local_frame(
        spark, [("yellow_taxi", day, 1, daily_kg_fn(day)) for day in days], schema
    )
    return forecast.backtest(Warehouse(spark), history_df)


def error_ratio(forecasts: pd.DataFrame) -> float:
    return (forecasts.forecast_kg - forecasts.actual_kg).abs().mean() / (
        forecasts.baseline_kg - forecasts.actual_kg
    ).abs().mean()


def test_forecast_follows_trend_without_holdout_leakage(spark):
    def linear_trend(day):
        return 100.0 + day.timetuple().tm_yday

    forecast_df = run_backtest(spark, linear_trend)
    assert error_ratio(forecast_df.toArrow().to_pandas()) < 0.5
    perturbed_df = run_backtest(
        spark, lambda day: 9.0 if day.month == 12 else linear_trend(day)
    )
    assert_same_rows(perturbed_df.drop("actual_kg"), forecast_df.drop("actual_kg"))


@pytest.mark.parametrize(
    "freak, scale", [("2024-11", 6), ("2024-11-25", 180), ("2024-03-05", 180)]
)
def test_forecast_is_robust_to_outlier_period(spark, freak, scale):
    rng = random.Random(2)

    def seasonal_kg(day):
        return (100 + 10 * np.sin(day.month) + rng.gauss(0, 5)) * (
            scale if str(day).startswith(freak) else 1
        )

    assert error_ratio(run_backtest(spark, seasonal_kg).toArrow().to_pandas()) < 1.1


@pytest.mark.parametrize("tables", ["small_city", "awkward", "empty"])
def test_calendar_effects_match_least_squares_fit_over_all_trips(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    effects = (
        calendar_effects(spark, data_dir).toArrow().to_pandas().set_index("period")
    )
    assert set(effects.vehicle_type) == set(load_reference_trips(data_dir).vehicle_type)
    for fleet, trips in load_reference_trips(data_dir).groupby("vehicle_type"):
        mean, effects_by_grain = trips.kg.mean(), dict(
            list(effects[effects.vehicle_type == fleet].groupby("grain"))
        )
        residual = (
            trips.kg
            - mean
            - sum(
                trips[grain].map(rows.adjusted_co2) - mean
                for grain, rows in effects_by_grain.items()
            )
        )
        assert sorted(effects_by_grain) == ["hour", "month", "weekday"]
        for grain, rows in effects_by_grain.items():
            assert rows.n.to_dict() == trips[grain].value_counts().to_dict()
            assert rows.avg_co2.to_dict() == pytest.approx(
                trips.groupby(grain).kg.mean().to_dict()
            )
            assert np.average(rows.adjusted_co2, weights=rows.n) == pytest.approx(mean)
            assert residual.groupby(trips[grain]).mean().abs().max() < 1e-9


@pytest.mark.parametrize("tables", ["city", "awkward"])
def test_zone_clustering_converges_and_is_deterministic(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    clusters_df = cluster_zone_profiles(spark, data_dir)
    trips = load_reference_trips(data_dir)
    zones = clusters_df.toArrow().to_pandas().sort_values("pulocationid")
    zones.index = zones.pulocationid.astype(str)
    assert zones.n.to_dict() == trips.zone.value_counts()[lambda n: n >= 20].to_dict()
    assert list(zones.cluster_no.unique()) == [1, 2, 3, 4]
    profiles = pd.crosstab(
        trips.zone, trips.hour, trips.kg, aggfunc="sum", normalize="index"
    ).loc[zones.index]
    centroids = profiles.groupby(zones.cluster_no).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assigned_centroid_distances = distances[np.arange(len(zones)), zones.cluster_no - 1]
    assert list(zones.centre_distance) == pytest.approx(
        assigned_centroid_distances, abs=1e-9
    )
    assert list(zones.centre_distance) == pytest.approx(distances.min(axis=1), abs=1e-9)
    assert_same_rows(
        cluster_profiles(
            hourly_profiles(TripData(spark, data_dir).enriched()).repartition(5)
        ),
        clusters_df,
    )


def test_cluster_count_does_not_exceed_distinct_profiles(spark):
    hour_by_zone = {5: 8, 6: 22, 7: 8}
    rows = [
        trip(datetime(2024, 5, 1, hour_by_zone[zone], minute), pulocationid=zone)
        for zone in hour_by_zone
        for minute in range(20)
    ]
    clusters_df = cluster_profiles(hourly_profiles(enriched(spark, rows))).drop(
        "n", "total_co2_kg"
    )
    assert sorted(clusters_df.collect()) == [(5, 1, 0), (6, 2, 0), (7, 1, 0)]


def test_flags_only_injected_anomalies(spark, tmp_path):
    rng = random.Random(5)

    def make_trip(hour_offset, distance_scale=1.0, duration_scale=1.0, fare_scale=1.0):
        source, target = rng.sample(range(6), 2)
        miles = 2 * abs(source - target) * rng.uniform(0.9, 1.1) * distance_scale
        zones = {"pulocationid": source, "dolocationid": target}
        pickup = datetime(2024, 1, 1) + timedelta(hours=hour_offset)
        seconds = int(miles * rng.uniform(240, 360) * duration_scale)
        fare = (3 + 3 * miles) * fare_scale
        return trip(pickup, seconds, trip_distance=miles, fare_amount=fare, **zones)

    anomalies = {
        "distance": make_trip(5000, distance_scale=4),
        "duration": make_trip(5001, duration_scale=0.05),
        "fare": make_trip(5002, fare_scale=6),
    }
    data_dir = write_tables(
        tmp_path, yellow_trips=[*map(make_trip, range(3000)), *anomalies.values()]
    )
    flagged_df = (
        trip_anomaly_scores(spark, data_dir)
        .where("is_anomaly")
        .select("oddest", "pickup")
    )
    assert sorted(flagged_df.collect()) == [
        (feature, row["pickup"]) for feature, row in anomalies.items()
    ]


@pytest.mark.parametrize("tables", ["small_city", "awkward", "empty"])
def test_every_clean_trip_has_finite_anomaly_score(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    scores = trip_anomaly_scores(spark, data_dir).toArrow()["anomaly_score"].to_numpy()
    assert np.isfinite(scores).sum() == len(load_reference_trips(data_dir))


def test_empty_input_returns_no_rows(spark, empty):
    for query in (
        quotes.predict_trip_co2,
        distance.learn_unmetered_distance,
        cluster_zone_profiles,
    ):
        assert query(spark, empty).isEmpty()
