"""Test the persisted stages of the yearly pipeline, individually and as one restartable job."""

import logging
import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fleetcarbon.dataset import TripData, read_stage
from fleetcarbon.operators.cleaning import CleaningRules
from fleetcarbon.operators.columns import PICKUP_MONTH
from fleetcarbon.operators.enrichment import FEATURE_COLUMNS
from fleetcarbon.plans import analysis, end_to_end
from fleetcarbon.plans.clean import (
    QUARANTINE,
    reconcile,
    store_clean,
    store_clean_and_rejected,
)
from fleetcarbon.plans.transform import build_models, store_transformed
from fleetcarbon.quality.checks import DataTestError
from fleetcarbon.reports.monthly import SERIES, decade_monthly_totals
from fleetcarbon.reports.periods import report
from fleetcarbon.sources.deliveries import Landing
from fleetcarbon.sources.trip_tables import TripTable
from fleetcarbon.sources.warehouse import Warehouse
from fleetcarbon.steps.answers import sort_months, sort_periods_by_avg
from tests.compare import assert_same_rows
from tests.tables import (
    EMISSION_FACTORS,
    make_arrow_table,
    write_landing_files,
    trip,
    write_tables,
)


def list_table_files(warehouse, table_name):
    return set(warehouse.read(table_name).inputFiles())


def test_stored_tables_preserve_raw_column_names(spark, awkward, warehouse):
    data = TripData(spark, awkward)
    green_audit, _ = store_clean(data, warehouse)
    row_counts = store_transformed(warehouse, data.factors)
    raw_df = data.tables.read("green_trips")
    clean_df = warehouse.read("green_clean")
    assert clean_df.dtypes == [
        *raw_df.drop("file_month").dtypes,
        (PICKUP_MONTH, "date"),
    ]
    assert warehouse.read("green_transformed").columns == [
        *clean_df.columns[:-1],
        *FEATURE_COLUMNS,
        PICKUP_MONTH,
    ]
    assert green_audit == (
        "green_taxi",
        raw_df.count(),
        row_counts["green_transformed"],
        0,
        0,
        0,
        0,
    )
    assert_same_rows(read_stage(warehouse, "clean"), data.clean())


def test_stored_trips_are_partitioned_and_pruned_by_pickup_month(
    spark, awkward, warehouse, capsys
):
    store_clean(TripData(spark, awkward), warehouse)
    store_transformed(warehouse, EMISSION_FACTORS)
    for name in ("yellow_clean", "green_transformed"):
        assert warehouse.partition_columns(name) == [PICKUP_MONTH]
        assert (
            spark.read.parquet(warehouse.path(name)).dtypes
            == warehouse.read(name).dtypes
        )
        march_df = TripTable(warehouse, name).read([date(2024, 3, 1)])
        march_df.explain(mode="formatted")
        assert re.search(
            r"PartitionFilters: .*pickup_month\S* = 2024-03-01", capsys.readouterr().out
        )
        assert 0 < march_df.count() < warehouse.read(name).count()


def test_report_matches_across_build_paths_and_flags_fleet_without_factor(
    spark, awkward, warehouse
):
    store_clean(TripData(spark, awkward), warehouse)
    build_models(warehouse, EMISSION_FACTORS)
    model_report = analysis.analyse(warehouse)
    store_transformed(warehouse, {"yellow_taxi": EMISSION_FACTORS["yellow_taxi"]})
    *yellow_lines, green_line = analysis.analyse(warehouse)
    assert yellow_lines == [line for line in model_report if line.startswith("yellow")]
    assert green_line.startswith("green_taxi: no data")


def test_year_range_reads_current_and_archive_tables_and_warns_on_empty_years(
    spark, tmp_path, caplog
):
    early_trip = trip("2024-01-01 00:01:00", file_month=date(2023, 12, 1))
    data_dir = write_tables(
        tmp_path / "in",
        yellow_trips=[trip("2024-01-05 10:00:00")],
        yellow_archive=[early_trip],
    )
    with caplog.at_level(logging.WARNING):
        for first_year in (2022, 2024):
            assert [
                row.n
                for row in decade_monthly_totals(
                    spark, data_dir, first_year=first_year
                ).collect()
            ] == [2]
    assert "has a trip of 2022, 2023" in caplog.text
    assert (
        analysis.decade_emissions_report(spark, data_dir, first_year=2024)
        .filter("grain = 'month'")
        .first()
        .n
        == 2
    )


def test_clean_stage_writes_nothing_if_any_fleet_lacks_required_column(
    spark, tmp_path, warehouse
):
    data_dir = write_tables(tmp_path / "in", yellow_trips=[trip()])
    incomplete_table = make_arrow_table("green_trips", [trip()]).drop_columns(
        "passenger_count"
    )
    pq.write_table(incomplete_table, f"{data_dir}/green_trips.parquet")
    with pytest.raises(ValueError, match="passenger_count"):
        store_clean(TripData(spark, data_dir), warehouse)
    assert not Path(warehouse.root).exists()


def test_stage_error_lists_missing_tables(warehouse):
    with pytest.raises(FileNotFoundError, match="yellow_clean, green_clean"):
        store_transformed(warehouse, EMISSION_FACTORS)
    with pytest.raises(FileNotFoundError, match="yellow_transformed"):
        analysis.analyse(warehouse)


def test_quarantine_preserves_all_columns_and_leaves_clean_trips_unchanged(
    spark, awkward, warehouse
):
    data = TripData(spark, awkward)
    store_clean_and_rejected(data, warehouse)
    assert_same_rows(read_stage(warehouse, "clean"), data.clean())
    assert set(warehouse.read(QUARANTINE).columns) == {*data.raw().columns, "reasons"}
    with pytest.raises(DataTestError, match="neither kept nor dropped"):
        reconcile(
            data.raw(),
            data.clean(),
            warehouse.read(QUARANTINE).filter("reasons != 'duplicate'"),
        )


def test_models_fail_on_week_outside_accepted_range(spark, tmp_path, warehouse):
    data_dir = write_tables(
        tmp_path / "in", green_archive=[trip("2020-12-31 10:00:00")]
    )
    store_clean(TripData(spark, data_dir, CleaningRules(2020, 2020)), warehouse)
    with pytest.raises(DataTestError, match="green_taxi fails week_accepted"):
        build_models(warehouse, EMISSION_FACTORS)
    build_models(warehouse, EMISSION_FACTORS, accepted_weeks=range(1, 54))
    assert spark.table("green_staging").first().vehicle_type == "green_taxi"
    model_df = warehouse.read("green_transformed")
    assert model_df.columns == [
        *spark.table("green_staging").columns,
        *FEATURE_COLUMNS,
        PICKUP_MONTH,
    ]


def test_analysis_skips_missing_fleet_with_warning(spark, awkward, warehouse, caplog):
    source_warehouse = Warehouse(spark)
    analysis.report_from_raw(TripData(spark, awkward), source_warehouse)
    warehouse.copy_from(source_warehouse, "green_transformed")
    files_before = list_table_files(warehouse, "green_transformed")
    with caplog.at_level(logging.WARNING):
        lines = analysis.analyse(warehouse)
    assert [line.split()[0] for line in lines] == ["green_taxi"] * 9
    assert "Skipping the yellow fleet" in caplog.text
    assert list_table_files(warehouse, "green_transformed") == files_before


def test_each_series_is_one_file_in_chronological_order(spark, small_city, warehouse):
    decade_monthly_totals(spark, small_city, warehouse.root, first_year=2022)
    files = list(Path(warehouse.path(SERIES)).glob("*/*.parquet"))
    assert len(files) == 2
    for path in files:
        months = [
            (row["year"], row["month"])
            for row in pq.ParquetFile(path).read().to_pylist()
        ]
        assert months == sorted(months)
        assert months[0][0] == 2022


def test_sort_steps_return_ordered_rows(spark, small_city):
    assert [row.month for row in sort_months(spark, small_city).collect()] == sorted(
        [*range(1, 13)] * 2
    )
    periods = [
        (row.vehicle_type, row.grain, -row.avg_co2)
        for row in sort_periods_by_avg(spark, small_city).collect()
    ]
    assert periods == sorted(
        periods, key=lambda period: (*period[:2], round(period[2], 9))
    )


def test_pipeline_resumes_after_completed_stages(
    spark, awkward, tmp_path, warehouse, stop_at
):
    landing = Landing(spark, write_landing_files(awkward, tmp_path / "in"))
    with pytest.raises(stop_at("declare", "green_transformed")):
        end_to_end.run(landing, warehouse)
    files_before = {
        name: list_table_files(warehouse, name)
        for name in ("yellow_trips", "green_clean")
    }

    table_stats = {
        row.table_name: row for row in end_to_end.run(landing, warehouse).collect()
    }
    assert files_before == {
        name: list_table_files(warehouse, name) for name in files_before
    }
    assert len(table_stats) == 9
    total_co2_kg = (
        table_stats["yellow_transformed"].total_co2_kg
        + table_stats["green_transformed"].total_co2_kg
    )
    assert table_stats[SERIES].total_co2_kg == pytest.approx(total_co2_kg)
    assert_same_rows(
        warehouse.read(analysis.REPORT), report(TripData(spark, awkward).enriched())
    )


def test_queries_reuse_stored_trips_unless_stale(spark, awkward, tmp_path, warehouse):
    def reads_transformed_tables(data):
        return all("_transformed" in path for path in data.enriched().inputFiles())

    landing = Landing(spark, write_landing_files(awkward, tmp_path / "in"))
    end_to_end.run(landing, warehouse)
    data = TripData(spark, warehouse.root)
    source_data = TripData(spark, awkward)
    assert reads_transformed_tables(data)
    assert_same_rows(data.clean(), source_data.clean())
    other_warehouse = Warehouse(spark)
    assert_same_rows(
        analysis.report_from_raw(data, other_warehouse), warehouse.read(analysis.REPORT)
    )
    assert not other_warehouse.has("yellow_transformed")
    assert not reads_transformed_tables(
        TripData(spark, warehouse.root, CleaningRules(max_miles=50))
    )
    warehouse.empty_partition("yellow_trips", "file_month", "2024-03-01")
    assert not reads_transformed_tables(TripData(spark, warehouse.root))


def test_new_factors_rerun_only_transform_and_must_cover_all_fleets(
    spark, awkward, tmp_path, warehouse
):
    landing = Landing(spark, write_landing_files(awkward, tmp_path / "in"))
    end_to_end.run(landing, warehouse)
    files_before = {
        name: list_table_files(warehouse, name)
        for name in ("yellow_trips", "green_clean")
    }
    Path(landing.factor_path).write_text(
        "vehicle_type,co2_grams_per_mile\nyellow_taxi,1\n"
    )
    for _ in range(2):
        with pytest.raises(DataTestError, match="green_taxi fails co2_not_null"):
            end_to_end.run(landing, warehouse)
    assert files_before == {
        name: list_table_files(warehouse, name) for name in files_before
    }


def test_partially_written_table_is_not_read(spark, warehouse):
    spark.range(3).write.parquet(warehouse.path("yellow_trips"))
    Path(warehouse.path("yellow_trips"), "_temporary").mkdir()
    with pytest.raises(FileNotFoundError, match="yellow_trips"):
        warehouse.read("yellow_trips")
