"""Incremental jobs rewrite only the affected partitions and can run in any order."""

import logging
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fleetcarbon.dataset import EMISSION_FACTORS_TABLE, TripData, read_stage
from fleetcarbon.fleets import YELLOW
from fleetcarbon.operators.cleaning import CleaningRules
from fleetcarbon.plans import end_to_end
from fleetcarbon.plans.backfill import YEARLY_SERIES, backfill
from fleetcarbon.plans.factors import apply_revisions, restate
from fleetcarbon.plans.load import load_new_files
from fleetcarbon.plans.merge import merge_new_files
from fleetcarbon.plans.reissues import FleetTables
from fleetcarbon.plans.repair import HAS_FINDINGS, audit_clean_tables, repair
from fleetcarbon.plans.transform import store_transformed
from fleetcarbon.sources.deliveries import Landing
from fleetcarbon.sources.warehouse import Warehouse
from fleetcarbon.steps.rules import check_cleaning_rules, check_duplicates
from tests.compare import assert_same_rows
from tests.tables import (
    EMISSION_FACTORS,
    make_arrow_table,
    write_landing_files,
    make_dataframe,
    trip,
    write_tables,
)

MARCH = date(2024, 3, 1)
IN_MARCH_FILE = [
    trip("2024-01-20 10:00:00", file_month=MARCH),
    trip("2024-02-20 10:00:00", file_month=MARCH),
]
YELLOW_ROWS = [
    trip("2024-01-10 10:00:00"),
    trip("2024-03-10 10:00:00"),
    trip(),
    *IN_MARCH_FILE,
]
MAY_REISSUE = trip(trip_distance=10.0, issued_at=datetime(2024, 7, 1))
REVISION = {
    "revision_id": 1,
    "vehicle_type": "yellow_taxi",
    "co2_grams_per_mile": 100,
    "effective_from": MARCH,
}


@pytest.fixture
def landing(spark, tmp_path, warehouse):
    """A landing zone with six months of files, already processed into the warehouse."""
    data_dir = write_tables(
        tmp_path / "tables", yellow_trips=YELLOW_ROWS, green_trips=[trip()]
    )
    landing_zone = Landing(
        spark, write_landing_files(data_dir, tmp_path / "in", range(1, 7))
    )
    run(landing_zone, warehouse)
    return landing_zone


def run(landing, warehouse):
    end_to_end.run(landing, warehouse, allow_gaps=True)


def write_landing_file(landing, month, rows, schema_name="yellow_trips"):
    pq.write_table(
        make_arrow_table(schema_name, rows).drop_columns("file_month"),
        landing.path(YELLOW, month),
    )


def list_data_files(warehouse):
    return {
        path.relative_to(warehouse.root)
        for path in Path(warehouse.root).rglob("part-*.parquet")
    }


def get_changed_partitions(files_before, warehouse):
    paths = files_before ^ list_data_files(warehouse)
    return {
        (path.parts[0][:-8], path.parts[1][-10:-3])
        for path in paths
        if "_month=" in path.parts[1]
    }


def assert_matches_full_rebuild(warehouse):
    rebuilt = TripData(warehouse.spark, warehouse.root)
    rebuilt.has_stored_trips = False
    assert_same_rows(read_stage(warehouse, "clean"), rebuilt.clean())
    assert_same_rows(
        read_stage(warehouse, "transformed").select(rebuilt.enriched().columns),
        rebuilt.enriched(),
    )


def test_changed_file_rewrites_only_affected_partitions(landing, warehouse):
    files_before = list_data_files(warehouse)
    run(landing, warehouse)
    assert list_data_files(warehouse) == files_before
    write_landing_file(landing, MARCH, [IN_MARCH_FILE[0], trip("2024-03-11 10:00:00")])
    run(landing, warehouse)
    downstream = {
        (table, month)
        for table in ("yellow_clean", "yellow_transformed")
        for month in ("2024-02", "2024-03")
    }
    assert get_changed_partitions(files_before, warehouse) == {
        ("yellow_trips", "2024-03"),
        *downstream,
    }
    assert_matches_full_rebuild(warehouse)


def test_reissue_is_preserved_after_transform_emptied_file_and_type_widening(
    spark, landing, warehouse
):
    FleetTables(warehouse, YELLOW, EMISSION_FACTORS).apply_reissues(
        make_dataframe(spark, [MAY_REISSUE], "yellow_reissues")
    )
    store_transformed(warehouse, EMISSION_FACTORS)
    assert (
        warehouse.read("yellow_transformed").filter("trip_distance = 10").count() == 1
    )
    write_landing_file(landing, MARCH, [])
    write_landing_file(
        landing,
        date(2024, 7, 1),
        [trip("2024-07-01 10:00:00", passenger_count=1.5)],
        "yellow_archive",
    )
    run(landing, warehouse)
    transformed_df = warehouse.read("yellow_transformed").select(
        "month_of_year", "passenger_count", "trip_distance"
    )
    assert sorted(transformed_df.collect()) == [(1, 1, 2), (5, 1, 10), (7, 1.5, 2)]
    assert_matches_full_rebuild(warehouse)


def test_merge_after_pipeline_run_appends_only_new_file(spark, landing, warehouse):
    files_before = list_data_files(warehouse)
    write_landing_file(
        landing,
        date(2024, 7, 1),
        [trip(), trip("2024-05-02 10:00:00"), trip("2024-07-01 10:00:00")],
    )
    load_new_files(landing, warehouse)
    merge_log_df = merge_new_files(TripData(spark, warehouse.root), warehouse)
    assert merge_log_df.collect() == [("yellow_taxi", date(2024, 7, 1), 3, 0, 2, 1, 7)]
    assert files_before <= list_data_files(warehouse)
    run(landing, warehouse)
    assert_matches_full_rebuild(warehouse)


def test_retrying_interrupted_merge_after_pipeline_run_adds_no_duplicates(
    spark, landing, warehouse, stop_at
):
    write_landing_file(landing, date(2024, 7, 1), [trip("2024-07-01 10:00:00")])
    load_new_files(landing, warehouse)
    with pytest.raises(stop_at("mark_partition", "yellow_clean")):
        merge_new_files(TripData(spark, warehouse.root), warehouse)
    run(landing, warehouse)
    merge_new_files(TripData(spark, warehouse.root), warehouse)
    assert_matches_full_rebuild(warehouse)


def test_interrupted_revision_is_not_reverted_by_next_run(
    spark, landing, warehouse, stop_at
):
    files_before = list_data_files(warehouse)
    with pytest.raises(stop_at("declare", EMISSION_FACTORS_TABLE)):
        apply_revisions(
            warehouse, make_dataframe(spark, [REVISION], "emission_revisions")
        )
    run(landing, warehouse)
    assert TripData(spark, warehouse.root).factors == {
        **EMISSION_FACTORS,
        "yellow_taxi": 100,
    }
    assert {table for table, _ in get_changed_partitions(files_before, warehouse)} == {
        "yellow_transformed"
    }


def test_restate_leaves_no_staging_files(landing, warehouse):
    restate(warehouse, {**EMISSION_FACTORS, "yellow_taxi": 100})
    assert not [
        path for path in list_data_files(warehouse) if path.parts[0] == "drafts"
    ]


def test_incremental_update_is_idempotent(spark, landing, warehouse):
    updates = {
        YELLOW: make_dataframe(spark, [MAY_REISSUE], "yellow_reissues")
    }, make_dataframe(spark, [REVISION], "emission_revisions")
    end_to_end.keep_current(landing, warehouse, *updates)
    files_before = list_data_files(warehouse)
    history_df = end_to_end.keep_current(landing, warehouse, *updates)
    assert list_data_files(warehouse) == files_before
    may_df = history_df.filter("vehicle_type = 'yellow_taxi' AND month = 5")
    assert may_df.select("refresh_no", "total_co2_kg").collect() == [(1, 1.0)]


def test_corrupted_clean_table_is_reported_and_repaired(spark, landing, warehouse):
    stale_trip = trip(trip_distance=7.0)
    corrupted_df = make_dataframe(
        spark, [stale_trip, stale_trip, trip(passenger_count=0)]
    ).drop("file_month")
    warehouse.write_partition(
        "yellow_clean", "pickup_month", date(2024, 5, 1), corrupted_df
    )
    assert check_duplicates(spark, warehouse.root).filter(
        "duplicates > 0"
    ).collect() == [("yellow_taxi", 7, 1)]
    assert (
        check_cleaning_rules(spark, warehouse.root)
        .filter("NOT passed")
        .first()
        .check_name
        == "zero_passengers"
    )

    files_before = list_data_files(warehouse)
    raw_tables = TripData(spark, warehouse.root).raw_tables
    findings = audit_clean_tables(warehouse, raw_tables).filter(HAS_FINDINGS).collect()
    assert findings == [("yellow_taxi", date(2024, 5, 1), 3, 1, 1, 1, 1)]
    repair(warehouse, raw_tables)
    assert get_changed_partitions(files_before, warehouse) == {
        ("yellow_clean", "2024-05")
    }
    assert_matches_full_rebuild(warehouse)


def test_backfill_preserves_other_years_and_resumes_interrupted_run(
    spark, tmp_path, warehouse, stop_at, caplog
):
    archive_rows = [
        trip(f"{year}-05-01 10:00:00", file_month=date(year, 5, 1))
        for year in (2020, 2022)
    ]
    source = Warehouse(
        spark,
        write_tables(
            tmp_path / "tables", yellow_trips=[trip()], yellow_archive=archive_rows
        ),
    )
    backfill(source, warehouse, CleaningRules(2024, 2024))
    files_before = list_data_files(warehouse)
    with pytest.raises(stop_at("replace_partitions", "yellow_transformed")):
        backfill(source, warehouse, CleaningRules(2020, 2020))
    with caplog.at_level(logging.WARNING):
        reports_df = backfill(source, warehouse, CleaningRules(2021, 2022))
    assert files_before < list_data_files(warehouse)
    yellow_df = reports_df.filter("vehicle_type = 'yellow_taxi'").select(
        "year", "status", "n"
    )
    assert sorted(yellow_df.collect()) == [
        (2020, "ok", 1),
        (2021, "no data", 0),
        (2022, "ok", 1),
        (2024, "ok", 1),
    ]
    assert sorted(row.year for row in warehouse.read(YEARLY_SERIES).collect()) == [
        2020,
        2022,
        2024,
    ]
    assert "green_taxi 2022: no data" in caplog.text
