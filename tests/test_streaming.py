"""Streaming jobs converge to the batch result regardless of micro-batch boundaries or restarts."""

from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fleetcarbon.crosscheck import get_reference_sql
from fleetcarbon.fleets import YELLOW
from fleetcarbon.operators.cleaning import clean
from fleetcarbon.operators.columns import unify
from fleetcarbon.plans.load import load_new_files
from fleetcarbon.sources.deliveries import Landing
from fleetcarbon.streaming import jobs
from fleetcarbon.streaming.daily_close import ADJUSTMENTS, CLOSED_DAYS, DailyClose
from fleetcarbon.streaming.feed import Feed
from fleetcarbon.streaming.trips import ENRICHED, follow_trips
from tests.compare import assert_same_rows, query_shared_relations, run_duckdb_sql
from tests.tables import (
    EMISSION_FACTORS,
    ZONES,
    make_arrow_table,
    write_landing_files,
    make_dataframe,
    trip,
    write_tables,
)

QUERY_BY_TABLE = {
    ENRICHED: jobs.stream_enriched_trips,
    jobs.MONTHLY_TOTALS: jobs.stream_monthly_totals,
    jobs.EXTREMES: jobs.stream_period_extremes,
    jobs.BOROUGH_WINDOWS: jobs.stream_borough_windows,
}

DAILY_SQL = """
    SELECT vehicle_type, pickup::DATE AS pickup_date,
           count(*) FILTER (NOT is_late) AS closed_trips, coalesce(sum(kg) FILTER (NOT is_late), 0) AS closed_kg,
           count(*) FILTER (is_late) AS late_trips, coalesce(sum(kg) FILTER (is_late), 0) AS late_kg
    FROM (SELECT *, first_file > date_trunc('month', pickup) AS is_late FROM trips)
    GROUP BY ALL"""


@pytest.fixture
def catch_up(spark, awkward, tmp_path, warehouse):
    """Return a function that writes monthly landing files and runs the stream until they are processed."""

    def run_stream(months, sinks, data_dir=awkward, **options):
        feed = Feed.of_landing(
            Landing(spark, write_landing_files(data_dir, tmp_path / "in", months)),
            **options,
        )
        follow_trips(feed, EMISSION_FACTORS, warehouse, sinks).awaitTermination()

    return run_stream


@pytest.fixture
def sinks(spark):
    borough_windows_sink = partial(
        jobs.refresh_borough_windows, zones=make_dataframe(spark, ZONES, "taxi_zones")
    )
    return [jobs.upsert_monthly_totals, jobs.refresh_extremes, borough_windows_sink]


def assert_tables_are_final(warehouse, data_dir):
    for table, query in QUERY_BY_TABLE.items():
        expected = run_duckdb_sql(data_dir, get_reference_sql(query))
        assert_same_rows(warehouse.read(table).select(expected.column_names), expected)


def delete_last_commit(warehouse, job_name):
    """Simulate a crash after the last batch was written but before it was committed to the checkpoint."""
    commits_dir = Path(warehouse.root, "progress", job_name, "commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    for path in (last_commit, commits_dir / f".{last_commit.name}.crc"):
        path.unlink()


def test_quality_monitor_processes_appends_to_raw_tables(
    spark, awkward, tmp_path, warehouse
):
    for months in (range(1, 4), range(4, 13)):
        load_new_files(
            Landing(spark, write_landing_files(awkward, tmp_path / "in", months)),
            warehouse,
        )
        counts_df = jobs.stream_quality_monitor(spark, warehouse.root, warehouse.root)
        delete_last_commit(warehouse, jobs.QUALITY)
    assert_same_rows(
        counts_df,
        run_duckdb_sql(awkward, get_reference_sql(jobs.stream_quality_monitor)),
    )


def test_closed_days_are_immutable(awkward, warehouse, catch_up, stop_at):
    def ingest_and_get_closed_days(months):
        catch_up(months, [daily_close.book])
        return set(warehouse.read(CLOSED_DAYS).collect())

    daily_close = DailyClose(warehouse)
    closed_through_january = ingest_and_get_closed_days([1])
    assert {day.pickup_date.month for day in closed_through_january} == {1}
    stop_at("mark", ADJUSTMENTS)
    with pytest.raises(StreamingQueryException):
        ingest_and_get_closed_days([2, 3])
    ingest_and_get_closed_days([])
    delete_last_commit(warehouse, ENRICHED)
    closed_through_june = ingest_and_get_closed_days([4, 5, 6])
    ingest_and_get_closed_days(range(7, 13))
    for _ in range(2):
        daily_close.close_year()
        assert (
            closed_through_january
            < closed_through_june
            < ingest_and_get_closed_days([])
        )
        assert (
            warehouse.read(CLOSED_DAYS)
            .groupBy("vehicle_type", "pickup_date")
            .count()
            .filter("count > 1")
            .isEmpty()
        )
        assert_same_rows(
            daily_close.statement(), query_shared_relations(awkward, DAILY_SQL)
        )
    assert warehouse.read(ADJUSTMENTS).filter("file_month <= pickup_date").isEmpty()


def test_late_arriving_file_is_recorded_as_adjustments(tmp_path, warehouse, catch_up):
    rows = [
        trip("2024-04-01 10:00:00"),
        trip(),
        trip(file_month=date(2024, 4, 1)),
        trip("2024-06-01 10:00:00"),
    ]
    data_dir = write_tables(tmp_path / "tables", yellow_trips=rows)
    daily_close = DailyClose(warehouse)
    for month in (5, 4):
        catch_up([month], [daily_close.book], data_dir)
    daily_close.close_year()
    catch_up([6], [daily_close.book], data_dir)
    daily_df = daily_close.statement().selectExpr(
        "month(pickup_date)", "closed_trips", "late_trips"
    )
    assert sorted(daily_df.collect()) == [(4, 0, 1), (5, 1, 0), (6, 0, 1)]


def test_streaming_mixed_schema_files_matches_batch_result(spark, tmp_path, warehouse):
    landing = Landing(
        spark,
        write_landing_files(write_tables(tmp_path / "tables"), tmp_path / "in", [5]),
    )
    batches = [
        {5: ("yellow_trips", [trip(airport_fee=1.0), trip(airport_fee=2.0), trip()])},
        {
            6: ("yellow_trips", [trip(airport_fee=3.0)]),
            7: ("yellow_archive", [trip(), trip(passenger_count=1.5)]),
        },
    ]
    for files in batches:
        for month, (schema_name, rows) in files.items():
            path = landing.path(YELLOW, date(2024, month, 1))
            pq.write_table(
                make_arrow_table(schema_name, rows).drop_columns("file_month"), path
            )
        follow_trips(
            Feed.of_landing(landing),
            EMISSION_FACTORS,
            warehouse,
            [DailyClose(warehouse).book],
        ).awaitTermination()
    expected = clean(
        unify({YELLOW: landing.read_months(YELLOW, landing.delivered(YELLOW))})
    )
    assert expected.count() == 5
    assert_same_rows(warehouse.read(ENRICHED).select(expected.columns), expected)
    assert sorted(
        row.passenger_count for row in warehouse.read(ADJUSTMENTS).collect()
    ) == [1, 1.5]
    jobs.monitor_quality(Feed.of_landing(landing), warehouse).awaitTermination()
    assert sorted(row.row_count for row in warehouse.read(jobs.QUALITY).collect()) == [
        1,
        2,
        3,
    ]


@pytest.mark.parametrize(
    "in_february", [[], [trip("2024-01-05 10:00:00"), trip(passenger_count=0)]]
)
def test_file_without_new_trips_still_closes_its_month(
    tmp_path, warehouse, catch_up, in_february
):
    rows = [
        trip("2024-01-05 10:00:00"),
        trip("2024-02-05 10:00:00", file_month=date(2024, 1, 1)),
    ]
    rows += [{**row, "file_month": date(2024, 2, 1)} for row in in_february]
    data_dir = write_tables(tmp_path / "tables", yellow_trips=rows)
    for month in (1, 2):
        catch_up([month], [DailyClose(warehouse).book], data_dir)
        assert max(
            day.pickup_date for day in warehouse.read(CLOSED_DAYS).collect()
        ) == date(2024, month, 5)
