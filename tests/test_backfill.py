"""Tests that a backfill limits rows per task and writes the same trips as the standard cleaning path."""

from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetcarbon.dataset import TripData, read_stage
from fleetcarbon.operators.cleaning import DECADE_RULES
from fleetcarbon.plans.backfill import backfill
from fleetcarbon.session import temporary_settings
from fleetcarbon.sources.trip_tables import TripTable
from fleetcarbon.sources.warehouse import Warehouse
from tests.compare import assert_same_rows
from tests.tables import make_arrow_table, trip, write_tables

SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
ROW_GROUP_SIZE = 500


@pytest.fixture(scope="module")
def mixed_years(tmp_path_factory) -> str:
    """Write a synthetic archive whose row groups each span 24 months, with one duplicate and one null dropoff."""
    months = [
        datetime(2020 + n % 24 // 12, n % 12 + 1, 1) for n in range(8 * ROW_GROUP_SIZE)
    ]
    trips = [
        trip(month + timedelta(minutes=n), file_month=month.date())
        for n, month in enumerate(months)
    ]
    archive_table = make_arrow_table(
        "yellow_archive", [*trips, trips[0], {**trips[1], "dropoff": None}]
    )
    data_dir = write_tables(
        tmp_path_factory.mktemp("mixed"), yellow_trips=[trip()], green_trips=[trip()]
    )
    pq.write_table(
        archive_table,
        f"{data_dir}/yellow_archive.parquet",
        row_group_size=ROW_GROUP_SIZE,
    )
    return data_dir


@pytest.fixture
def on_write(monkeypatch):
    """Return a helper that spies on `TripTable.write`, recording a callback's result for each DataFrame written."""

    def install_spy(callback) -> list:
        original_write, results = TripTable.write, []

        def spy_write(table, trips_df):
            results.append(callback(trips_df))
            original_write(table, trips_df)

        monkeypatch.setattr(TripTable, "write", spy_write)
        return results

    return install_spy


def assert_backfills_all_trips(spark, data_dir, warehouse):
    backfill(Warehouse(spark, data_dir), warehouse, DECADE_RULES)
    expected_df = TripData.decade(spark, data_dir).enriched()
    assert_same_rows(
        read_stage(warehouse, "transformed").select(expected_df.columns), expected_df
    )


def test_write_plan_has_no_sort(spark, awkward, warehouse, on_write, tmp_path):
    spark.sql(
        f"CREATE TABLE by_month (miles DOUBLE) USING parquet PARTITIONED BY (month DATE) LOCATION '{tmp_path}/t'"
    )
    explain_sql = (
        "EXPLAIN INSERT INTO by_month SELECT trip_distance, pickup_month FROM {trips}"
    )
    plans = on_write(lambda df: spark.sql(explain_sql, trips=df).first().plan)
    assert_backfills_all_trips(spark, awkward, warehouse)
    assert len(plans) == 4
    assert all("WriteFiles" in plan and "Sort [" not in plan for plan in plans)


def test_rows_per_write_task_are_bounded_by_split_size(
    spark, mixed_years, warehouse, on_write, monkeypatch
):
    monkeypatch.setattr("fleetcarbon.session.PARQUET_BYTES_PER_PARTITION", 8_000)
    monkeypatch.setattr("fleetcarbon.plans.clean.MIN_ROWS_PER_FILE", 0)
    max_partition_sizes = on_write(
        lambda df: df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert_backfills_all_trips(spark, mixed_years, warehouse)
    assert max(max_partition_sizes) <= 2 * ROW_GROUP_SIZE


def test_preserves_stricter_session_limits(spark, empty, warehouse, on_write):
    limits = on_write(
        lambda _: (spark.conf.get(SPLIT_BYTES), spark.conf.get(OPEN_FILES))
    )
    with temporary_settings(spark, {SPLIT_BYTES: "1m", OPEN_FILES: "2"}):
        assert_backfills_all_trips(spark, empty, warehouse)
    assert set(limits) == {(str(1024**2), "2")}


def test_interrupted_backfill_restores_session_config(spark, empty, warehouse, stop_at):
    with pytest.raises(stop_at("write", "yellow_clean")):
        backfill(Warehouse(spark, empty), warehouse, DECADE_RULES)
    assert spark.conf.get(SPLIT_BYTES, None) is None
    assert spark.conf.get(OPEN_FILES, None) is None
