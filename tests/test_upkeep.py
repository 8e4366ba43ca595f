"""Incremental jobs produce the same tables as a full rebuild, even when interrupted or rerun."""

from datetime import date, datetime
from pathlib import Path

import pytest

from fleetcarbon.crosscheck import get_reference_sql
from fleetcarbon.dataset import (
    EMISSION_FACTORS_TABLE,
    REVISIONS_TABLE,
    TripData,
    read_stage,
)
from fleetcarbon.fleets import GREEN, YELLOW
from fleetcarbon.operators.cleaning import clean, plausible
from fleetcarbon.operators.enrichment import enrich
from fleetcarbon.operators.increments import possible_copies
from fleetcarbon.operators.revisions import revise_lookup, unusable
from fleetcarbon.plans.factors import UNUSABLE, apply_revisions, restate
from fleetcarbon.plans.merge import CleanTable, merge_monthly_clean, merge_new_files
from fleetcarbon.plans.reissues import FleetTables, replace_reissued_months
from fleetcarbon.plans.transform import store_transformed_from_raw
from tests.compare import assert_same_rows, run_duckdb_sql
from tests.tables import EMISSION_FACTORS, make_dataframe, trip

JANUARY = date(2024, 1, 1)
MARCH = date(2024, 3, 1)


@pytest.mark.parametrize("keys_per_filter", [0, 20, 1_000_000])
def test_duplicate_prefilter_has_no_false_negatives_at_any_size(
    spark, awkward, keys_per_filter
):
    raw_df = TripData(spark, awkward).raw()
    stored_df = clean(raw_df.filter("month(file_month) != 2"))
    new_df = plausible(raw_df.filter("month(file_month) = 2"))
    candidates_df = possible_copies(stored_df, new_df, keys_per_filter)
    new_trips_df = new_df.drop("file_month")
    assert_same_rows(
        candidates_df.intersectAll(new_trips_df), stored_df.intersectAll(new_trips_df)
    )
    assert 0 < candidates_df.count() < stored_df.count()


@pytest.mark.parametrize("history", [3_000, 90_000])
def test_duplicate_candidates_scale_with_incoming_rows_not_history(spark, history):
    pickup = f"TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, 0, id * 259200 div {history})"
    columns = (
        f"{pickup} AS pickup",
        f"{pickup} AS dropoff",
        "1 AS passenger_count",
        "id AS trip_distance",
    )
    stored_df = spark.range(history).selectExpr(*columns)
    late_df = stored_df.filter(f"trip_distance % {history // 30} = 0")
    assert (
        possible_copies(stored_df, late_df, keys_per_filter=0).count()
        == late_df.count()
        == 30
    )


@pytest.mark.parametrize(
    "method, table",
    [("replace_partitions", "yellow_merges"), ("mark_partition", "yellow_clean")],
)
def test_incremental_merge_matches_batch_cleaning(
    spark, awkward, warehouse, stop_at, method, table
):
    data = TripData(spark, awkward)
    with pytest.raises(stop_at(method, table, skip=2)):
        merge_new_files(data, warehouse)
    for _ in range(2):
        assert_same_rows(
            merge_new_files(data, warehouse),
            run_duckdb_sql(awkward, get_reference_sql(merge_monthly_clean)),
        )
        assert_same_rows(read_stage(warehouse, "clean"), data.clean())
    merges = warehouse.read("yellow_merges").orderBy("file_month").collect()
    assert [row.merge_no for row in merges] == list(range(1, len(merges) + 1))


def test_uncommitted_merge_is_rolled_back_before_merging_late_file(
    spark, warehouse, stop_at
):
    table = CleanTable(warehouse, YELLOW)
    duplicates = [trip(file_month=MARCH), trip(file_month=JANUARY)]
    with pytest.raises(stop_at("replace_partitions", table.record)):
        table.catch_up(make_dataframe(spark, duplicates[:1]))
    merge_log = table.catch_up(make_dataframe(spark, duplicates))
    assert sorted(merge_log.select("file_month", "inserted", "repeats").collect()) == [
        (JANUARY, 1, 0),
        (MARCH, 0, 1),
    ]
    assert_same_rows(
        warehouse.read(table.name).drop("pickup_month"),
        clean(make_dataframe(spark, duplicates)),
    )


@pytest.mark.parametrize(
    "method, table",
    [
        ("replace_partitions", "yellow_trips"),
        ("replace_partitions", "yellow_transformed"),
        ("write", "yellow_monthly_totals"),
    ],
)
def test_interrupted_reissue_completes_on_next_run(
    spark, warehouse, stop_at, method, table
):
    january_trip = trip("2024-01-10 10:00:00")
    late_trip = trip("2024-02-10 10:00:00", file_month=MARCH)
    duplicate_trip = {**january_trip, "file_month": MARCH}
    original_trips = [
        january_trip,
        duplicate_trip,
        late_trip,
        trip("2024-03-10 10:00:00"),
        trip(),
    ]
    outdated = trip(
        "2024-03-10 10:00:00", trip_distance=50.0, issued_at=datetime(2024, 6, 1)
    )
    latest = trip(
        "2024-03-10 10:00:00",
        trip_distance=10.0,
        issued_at=datetime(2024, 6, 1, 0, 0, 0, 1),
    )
    tables = FleetTables(warehouse, YELLOW, EMISSION_FACTORS)
    warehouse.write(tables.raw, make_dataframe(spark, original_trips), ["file_month"])
    tables.refresh()
    may_files = list(Path(warehouse.root).glob("*/*=2024-05-01/*.parquet"))

    with pytest.raises(stop_at(method, table)):
        tables.apply_reissues(
            make_dataframe(spark, [outdated, latest], "yellow_reissues")
        )
    for reissues in ([outdated, latest], [latest], [outdated]):
        tables.apply_reissues(make_dataframe(spark, reissues, "yellow_reissues"))
        assert sorted(warehouse.read(tables.totals).collect()) == [
            (1, 1, 0.76),
            (3, 1, 3.8),
            (5, 1, 0.76),
        ]
    assert [path.exists() for path in may_files] == [True, True, True]


def test_reissue_with_older_schema_matches_columns_by_name(spark, warehouse):
    tables = FleetTables(warehouse, GREEN, EMISSION_FACTORS)
    warehouse.write(
        tables.raw, make_dataframe(spark, [trip()], "green_trips"), ["file_month"]
    )
    corrected_df = make_dataframe(
        spark, [trip(trip_distance=10.0)], "green_archive"
    ).drop("ratecodeid")
    reissue_df = corrected_df.selectExpr("*", "TIMESTAMP_NTZ '2024-07-01' AS issued_at")
    with pytest.raises(ValueError, match="passenger_count double"):
        tables.apply_reissues(reissue_df)
    tables.apply_reissues(
        reissue_df.withColumn("passenger_count", reissue_df.passenger_count.cast("int"))
    )
    assert warehouse.read(tables.totals).collect() == [(5, 1, 3.5)]


def test_reissue_rejects_source_directory_as_output(spark, awkward):
    with pytest.raises(ValueError, match="folder other than"):
        replace_reissued_months(spark, awkward, out_dir=f"file:{awkward}/")


def test_revision_results_are_independent_of_order_and_batching(
    spark, awkward, warehouse, stop_at
):
    source = TripData(spark, awkward).tables
    revisions_df = source.read(REVISIONS_TABLE)
    warehouse.copy_from(source, EMISSION_FACTORS_TABLE)
    with pytest.raises(stop_at("declare", EMISSION_FACTORS_TABLE)):
        apply_revisions(warehouse, revisions_df.filter("revision_id >= 60"))
    for batch_filter in (
        "revision_id >= 60",
        "revision_id < 30",
        "revision_id BETWEEN 20 AND 70",
    ):
        lookup_df = apply_revisions(warehouse, revisions_df.filter(batch_filter))
    assert_same_rows(
        lookup_df, revise_lookup(source.read(EMISSION_FACTORS_TABLE), revisions_df)
    )
    assert_same_rows(warehouse.read(UNUSABLE), unusable(revisions_df))


@pytest.mark.parametrize("table", ["drafts/yellow_transformed", "yellow_transformed"])
def test_interrupted_restatement_recovers_without_data_loss(
    spark, awkward, warehouse, stop_at, table
):
    data = TripData(spark, awkward)
    revised_factors = {**EMISSION_FACTORS, "yellow_taxi": 100}
    store_transformed_from_raw(data, warehouse)
    green_files = warehouse.read("green_transformed").inputFiles()
    with pytest.raises(stop_at("declare", table)):
        restate(warehouse, revised_factors)
    for partial_file in Path(warehouse.path(table)).glob("*.parquet"):
        partial_file.write_bytes(b"")

    restate(warehouse, revised_factors)
    assert (
        restate(warehouse, revised_factors)
        .filter("abs(kg_before - kg_after) > 1e-9")
        .isEmpty()
    )
    expected = enrich(data.clean(), revised_factors)
    assert_same_rows(
        read_stage(warehouse, "transformed").select(expected.columns), expected
    )
    assert warehouse.read("green_transformed").inputFiles() == green_files
