"""Maintenance jobs minimise scans of the trip data without changing the results."""

import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from fleetcarbon.dataset import TripData, read_stage
from fleetcarbon.fleets import YELLOW
from fleetcarbon.operators.enrichment import enrich_fleet
from fleetcarbon.plans import analysis
from fleetcarbon.plans.clean import write_stage
from fleetcarbon.plans.repair import audit_clean_tables, repair
from fleetcarbon.plans.transform import store_transformed_from_raw
from fleetcarbon.quality import checks
from fleetcarbon.reports.monthly import SERIES, totals_by_month
from fleetcarbon.reports.periods import report
from tests.compare import assert_same_rows
from tests.tables import EMISSION_FACTORS, make_dataframe, trip, write_tables

MAY, JUNE = date(2024, 5, 1), date(2024, 6, 1)
CHUNK_SIZE = 100
VALID_TRIPS = [
    trip(datetime(2024, 5, 1) + timedelta(minutes=minute))
    for minute in range(10 * CHUNK_SIZE)
]
DUPLICATE_TRIPS = [VALID_TRIPS[0], {**VALID_TRIPS[1], "file_month": JUNE}]


@pytest.fixture
def as_if_large(monkeypatch):
    """Force small tables onto the large-table code paths: chunking, and cleaning without a full shuffle."""
    monkeypatch.setattr("fleetcarbon.operators.portions.PARQUET_BYTES_PER_PARTITION", 0)
    monkeypatch.setattr("fleetcarbon.operators.portions.ROWS_PER_PORTION", CHUNK_SIZE)
    monkeypatch.setattr(
        "fleetcarbon.operators.portions.SAMPLES_PER_PORTION", CHUNK_SIZE
    )
    monkeypatch.setattr("fleetcarbon.plans.clean.MIN_ROWS_PER_FILE", 0)


def write_corrupted_tables(data, warehouse, transform=lambda df: df):
    tables = {
        fleet.table("clean"): transform(df.drop("file_month"))
        for fleet, df in data.raw_tables.items()
    }
    warehouse.write_all(tables)


def with_read_counter(df):
    """Return a DataFrame with the same rows and an accumulator that counts each row read."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_row():
        rows_read.add(1)
        return True

    return df.filter(F.udf(count_row, "boolean").asNondeterministic()()), rows_read


def assert_matches_trip_level_analysis(warehouse):
    analysis.analyse(warehouse)
    trips_df = analysis.transformed_trips(warehouse)
    assert_same_rows(warehouse.read(analysis.REPORT), report(trips_df))
    assert_same_rows(warehouse.read(SERIES), totals_by_month(trips_df))


def test_report_and_monthly_series_share_single_scan(
    spark, awkward, warehouse, monkeypatch
):
    store_transformed_from_raw(TripData(spark, awkward), warehouse)
    trips_df, rows_read = with_read_counter(analysis.transformed_trips(warehouse))
    monkeypatch.setattr(analysis, "transformed_trips", lambda *_: trips_df)
    analysis.analyse(warehouse)
    assert rows_read.value == read_stage(warehouse, "transformed").count() > 0


@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_analysis_matches_trip_level_results_on_edge_cases(
    spark, request, warehouse, tables
):
    store_transformed_from_raw(
        TripData.decade(spark, request.getfixturevalue(tables)), warehouse
    )
    assert_matches_trip_level_analysis(warehouse)


def test_null_co2_trips_are_counted_but_excluded_from_mean(spark, warehouse):
    null_co2_trips = [trip(trip_distance=None)] * 3 + [
        trip("2024-06-01 03:00:00", trip_distance=None)
    ]
    null_pickup_trip = {**trip(trip_distance=4.0), "pickup": None}
    trips_df = make_dataframe(
        spark,
        [
            trip(),
            trip(),
            trip("2024-05-02 10:00:00", trip_distance=9.0),
            null_pickup_trip,
            *null_co2_trips,
        ],
    )
    enriched_df = enrich_fleet(trips_df, YELLOW, EMISSION_FACTORS).withColumn(
        "pickup_month", F.lit(date(2024, 5, 1))
    )
    write_stage(warehouse, "transformed", {YELLOW: enriched_df})
    assert_matches_trip_level_analysis(warehouse)


def test_co2_check_pushes_down_null_filter(
    spark, awkward, warehouse, monkeypatch, capsys
):
    original = checks.run_checks

    def explain_and_run_checks(df, *args):
        df.explain(mode="formatted")
        return original(df, *args)

    monkeypatch.setattr(checks, "run_checks", explain_and_run_checks)
    data = TripData(spark, awkward)
    data.factors = {"yellow_taxi": 380}
    store_transformed_from_raw(data, warehouse)
    n_green = warehouse.read("green_transformed").count()
    with pytest.raises(
        checks.DataTestError, match=f"^green_taxi fails co2_not_null in {n_green} rows$"
    ):
        checks.enforce(read_stage(warehouse, "transformed"), [checks.co2_check()])
    assert (
        re.findall(r"PushedFilters: (.*)", capsys.readouterr().out)
        == ["[IsNull(trip_co2_kgs)]"] * 2
    )


def test_repair_counts_source_duplicates_once(spark, tmp_path, warehouse, as_if_large):
    data = TripData(
        spark,
        write_tables(tmp_path / "tables", yellow_trips=VALID_TRIPS + DUPLICATE_TRIPS),
    )
    write_corrupted_tables(data, warehouse)
    raw_df, rows_read = with_read_counter(data.raw_tables[YELLOW])
    audit = repair(warehouse, {YELLOW: raw_df}).collect()
    assert audit == [
        ("yellow_taxi", MAY, len(VALID_TRIPS) + 2, 0, 2, 0, 0, len(VALID_TRIPS))
    ]
    assert rows_read.value <= 6 * len(VALID_TRIPS + DUPLICATE_TRIPS)


@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_repair_matches_audit_on_edge_cases(
    spark, request, warehouse, as_if_large, tables
):
    data = TripData(spark, request.getfixturevalue(tables))
    write_corrupted_tables(data, warehouse)
    expected = audit_clean_tables(warehouse, data.raw_tables).toArrow()
    assert_same_rows(repair(warehouse, data.raw_tables).drop("rows_after"), expected)
    assert_same_rows(read_stage(warehouse, "clean"), data.clean())


def test_repair_deduplicates_table_with_different_column_types(
    spark, tmp_path, warehouse, as_if_large
):
    rows = VALID_TRIPS[:5] + DUPLICATE_TRIPS
    data = TripData(
        spark, write_tables(tmp_path / "tables", yellow_trips=rows, green_trips=rows)
    )
    write_corrupted_tables(
        data,
        warehouse,
        lambda df: df.withColumn(
            "passenger_count", F.col("passenger_count").cast("double")
        ),
    )
    repair(warehouse, data.raw_tables)
    assert_same_rows(read_stage(warehouse, "clean"), data.clean())


@pytest.mark.parametrize(
    "charges",
    [[12.0] * 5 * CHUNK_SIZE, range(5 * CHUNK_SIZE)],
    ids=["copies", "lookalikes"],
)
def test_repair_avoids_partition_skew_from_hot_key(
    spark, tmp_path, warehouse, as_if_large, monkeypatch, charges
):
    dataframe_cls = type(spark.range(0))
    max_partition_sizes = []
    original = dataframe_cls.repartition

    def repartition_spy(df, *args):
        repartitioned_df = original(df, *args)
        max_partition_sizes.append(
            repartitioned_df.groupBy(F.spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
            or 0
        )
        return repartitioned_df

    monkeypatch.setattr(dataframe_cls, "repartition", repartition_spy)
    hot_key_trips = [trip(total_amount=float(charge)) for charge in charges]
    data = TripData(
        spark,
        write_tables(tmp_path / "tables", yellow_trips=VALID_TRIPS + hot_key_trips),
    )
    write_corrupted_tables(data, warehouse)
    audit = repair(warehouse, data.raw_tables).first()
    assert audit.rows_after == len(VALID_TRIPS) + len(set(charges) - {12})
    assert max(max_partition_sizes) < 2 * CHUNK_SIZE
