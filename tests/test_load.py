"""Test landing file ingestion: full loads, schema evolution, and recovery from interrupted incremental loads."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fleetcarbon.dataset import EMISSION_FACTORS_TABLE, TripData, read_stage
from fleetcarbon.operators.cleaning import DECADE_RULES
from fleetcarbon.plans.load import (
    LOADED_FILES,
    control_totals,
    load,
    load_new_files,
    loaded_files,
)
from fleetcarbon.sources.deliveries import Landing
from tests.compare import assert_same_rows, query_shared_relations
from tests.tables import make_arrow_table, write_landing_files, trip


def test_full_load_preserves_source_rows_and_is_idempotent(
    spark, awkward, tmp_path, warehouse
):
    landing = Landing(spark, write_landing_files(awkward, tmp_path / "in"))
    data = TripData(spark, awkward)
    load(landing, warehouse)
    counts = dict(load(landing, warehouse).collect())
    assert counts == {
        name: data.tables.read(name).count()
        for name in ("yellow_trips", "green_trips", EMISSION_FACTORS_TABLE)
    }
    assert_same_rows(read_stage(warehouse, "trips"), data.raw())
    assert_same_rows(
        warehouse.read(EMISSION_FACTORS_TABLE), data.tables.read(EMISSION_FACTORS_TABLE)
    )


def test_missing_month_is_reported_before_any_write(
    spark, awkward, tmp_path, warehouse
):
    with pytest.raises(
        FileNotFoundError,
        match="yellow_tripdata_2024-12.parquet.*green_tripdata_2024-12.parquet",
    ):
        load(
            Landing(spark, write_landing_files(awkward, tmp_path / "in", range(1, 12))),
            warehouse,
        )
    assert not Path(warehouse.root).exists()


def test_file_missing_required_column_is_reported(spark, awkward, tmp_path, warehouse):
    landing = Landing(spark, write_landing_files(awkward, tmp_path / "in"))
    path = tmp_path / "in" / "green_tripdata_2024-03.parquet"
    pq.write_table(pq.read_table(path).drop_columns("trip_distance"), path)
    with pytest.raises(
        ValueError, match="green_tripdata_2024-03.parquet .* missing: trip_distance"
    ):
        load(landing, warehouse)
    assert not Path(warehouse.root).exists()


def test_schemas_are_merged_by_column_name_with_type_widening(
    spark, awkward, tmp_path, warehouse
):
    for year in (2015, 2016, 2020, 2021, 2023, 2024):
        landing = Landing(
            spark, write_landing_files(awkward, tmp_path / "in", year=year)
        )
    load(landing, warehouse, DECADE_RULES.years, allow_gaps=True)
    assert_same_rows(
        read_stage(warehouse, "trips"), TripData(spark, awkward, DECADE_RULES).raw()
    )
    totals_sql = """
        SELECT vehicle_type, year(file_month) AS file_year, count(DISTINCT file_month) AS files, count(*) AS row_count,
               sum(passenger_count) AS passengers, sum(trip_distance) AS miles,
               count(*) FILTER (payment_type = 1) AS card_rows, count(congestion_surcharge) AS surcharge_rows
        FROM raw_decade GROUP BY ALL"""
    assert_same_rows(
        control_totals(read_stage(warehouse, "trips")),
        query_shared_relations(awkward, totals_sql),
    )


def test_emission_factors_csv_is_read_by_header_name_and_validated(spark, tmp_path):
    path = tmp_path / "vehicle_emissions.csv"
    landing = Landing(spark, tmp_path)
    path.write_text("CO2_grams_per_mile,note,vehicle_type\n380,new,yellow_taxi\n")
    row = landing.read_factors().first()
    assert row.asDict() == {
        "co2_grams_per_mile": 380,
        "note": "new",
        "vehicle_type": "yellow_taxi",
    }
    path.write_text("vehicle_type,co2_grams_per_mile\nyellow_taxi,lots\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        landing.read_factors().collect()
    path.write_text("vehicle_type\nyellow_taxi\n")
    with pytest.raises(ValueError, match="co2_grams_per_mile"):
        landing.read_factors()


@pytest.mark.parametrize("table", ["green_trips", LOADED_FILES])
def test_files_are_loaded_exactly_once_after_interruption(
    spark, awkward, tmp_path, warehouse, stop_at, table
):
    load_new_files(
        Landing(spark, write_landing_files(awkward, tmp_path / "in", range(1, 7))),
        warehouse,
    )
    landing = Landing(
        spark, write_landing_files(awkward, tmp_path / "in", range(7, 13))
    )
    with pytest.raises(stop_at("replace_partitions", table)):
        load_new_files(landing, warehouse)
    partial_load_df = (
        warehouse.read("yellow_trips")
        .filter("file_month = '2024-01-01'")
        .drop("file_month")
        .limit(3)
    )
    warehouse.write_partition(
        "yellow_trips", "file_month", date(2024, 7, 1), partial_load_df
    )

    assert load_new_files(landing, warehouse)
    assert not load_new_files(landing, warehouse)
    assert_same_rows(read_stage(warehouse, "trips"), TripData(spark, awkward).raw())
    runs = {
        (row.file_month.month > 6, row.load_run)
        for row in loaded_files(warehouse).collect()
    }
    assert runs == {(False, 1), (True, 2)}


def test_incremental_load_rejects_incompatible_schema(
    spark, awkward, tmp_path, warehouse
):
    landing = Landing(spark, write_landing_files(awkward, tmp_path / "in", [1]))
    load_new_files(landing, warehouse)
    legacy_table = make_arrow_table(
        "yellow_archive", [trip(passenger_count=1.5)]
    ).drop_columns("file_month")
    pq.write_table(legacy_table, tmp_path / "in" / "yellow_tripdata_2024-02.parquet")
    with pytest.raises(ValueError, match="passenger_count double"):
        load_new_files(landing, warehouse)
