"""Large monthly partitions are written without a full shuffle and match the full-shuffle result."""

from datetime import date, datetime, timedelta

import pytest

from fleetcarbon.dataset import TripData, read_stage
from fleetcarbon.fleets import FLEETS, YELLOW
from fleetcarbon.operators import cleaning
from fleetcarbon.plans.clean import clean_by_month
from fleetcarbon.plans.months import refresh_fleet
from fleetcarbon.plans.repair import audit_clean_tables, repair
from fleetcarbon.sources.trip_tables import by_pickup_month
from tests.compare import assert_same_rows
from tests.tables import trip, write_tables

MAY, JUNE = date(2024, 5, 1), date(2024, 6, 1)
N_VALID_TRIPS = 40_000


@pytest.fixture(scope="module")
def busy_may(tmp_path_factory) -> str:
    """Synthetic May trips, including one late-arriving trip and one with zero passengers.

    The first trip also appears as an exact duplicate, in the June file, and with a null total amount.
    """
    valid_rows = [
        trip(datetime(2024, 5, 1) + timedelta(minutes=minute))
        for minute in range(N_VALID_TRIPS)
    ]
    duplicate_candidates = [
        valid_rows[0],
        {**valid_rows[0], "file_month": JUNE},
        {**valid_rows[0], "total_amount": None},
    ]
    edge_cases = [trip("2024-05-02 10:00:30", file_month=JUNE), trip(passenger_count=0)]
    return write_tables(
        tmp_path_factory.mktemp("busy"),
        yellow_trips=valid_rows + duplicate_candidates + edge_cases,
        green_trips=[trip()],
    )


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the input row count of each full-row deduplication call."""
    original, counts = cleaning.drop_repeats, []

    def deduplicate_spy(df):
        counts.append(df.count())
        return original(df)

    monkeypatch.setattr(cleaning, "drop_repeats", deduplicate_spy)
    return counts


def write_raw_as_clean(data, warehouse):
    warehouse.write_all(
        {
            fleet.table("clean"): df.drop("file_month")
            for fleet, df in data.raw_tables.items()
        }
    )


def test_repair_shuffles_only_late_rows_and_duplicate_candidates(
    spark, busy_may, warehouse, compared
):
    data = TripData(spark, busy_may)
    write_raw_as_clean(data, warehouse)
    assert sorted(repair(warehouse, data.raw_tables).collect()) == [
        ("green_taxi", MAY, 1, 0, 0, 0, 0, 1),
        ("yellow_taxi", MAY, N_VALID_TRIPS + 5, 1, 2, 0, 0, N_VALID_TRIPS + 2),
    ]
    assert compared == [5]
    assert_same_rows(read_stage(warehouse, "clean"), data.clean())


def test_refresh_shuffles_only_late_rows_and_duplicate_candidates(
    spark, busy_may, warehouse, compared
):
    data = TripData(spark, busy_may)
    for fleet in FLEETS:
        refresh_fleet(data, warehouse, fleet, data.factors)
    assert compared == [5, 1]
    assert_same_rows(read_stage(warehouse, "clean"), data.clean())
    assert_same_rows(
        read_stage(warehouse, "transformed").select(data.enriched().columns),
        data.enriched(),
    )


def test_audit_reports_trips_as_stale_when_fleet_has_no_raw_table(
    spark, busy_may, warehouse
):
    data = TripData(spark, busy_may)
    write_raw_as_clean(data, warehouse)
    audit_df = audit_clean_tables(warehouse, {YELLOW: data.raw_tables[YELLOW]})
    assert audit_df.filter("stale > 0").collect() == [
        ("green_taxi", MAY, 1, 0, 0, 1, 0)
    ]


@pytest.mark.parametrize("fleet", FLEETS, ids=lambda fleet: fleet.name)
def test_partial_shuffle_matches_full_shuffle_on_edge_cases(
    spark, awkward, monkeypatch, fleet
):
    monkeypatch.setattr("fleetcarbon.plans.clean.MIN_ROWS_PER_FILE", 0)
    data = TripData.decade(spark, awkward)
    raw_df = data.raw_table(fleet)
    assert_same_rows(
        clean_by_month(raw_df, data.rules),
        by_pickup_month(cleaning.clean(raw_df, data.rules)),
    )
