"""Check cleaning, features and reports against hand-calculated results for an 18-row dataset."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from fleetcarbon.fleets import YELLOW
from fleetcarbon.functions.clock import (
    from_epoch_seconds,
    seconds_between,
    to_epoch_seconds,
)
from fleetcarbon.functions.periods import (
    iso_week_of,
    label_hour,
    label_month,
    label_weekday,
)
from fleetcarbon.operators.cleaning import CleaningRules, clean
from fleetcarbon.operators.columns import TripColumns, unify
from fleetcarbon.operators.enrichment import (
    FEATURE_COLUMNS,
    enrich,
    enrich_fleet,
    fleet_factors,
)
from fleetcarbon.operators.frames import local_frame
from fleetcarbon.plans.transform import transformed_model
from fleetcarbon.quality.checks import (
    DataTestError,
    audit_rows,
    co2_check,
    enforce,
    run_checks,
    week_check,
)
from fleetcarbon.quality.duplicates import exact_copies
from fleetcarbon.reports.daily import daily_totals, unusual_days
from fleetcarbon.reports.monthly import totals_by_month
from fleetcarbon.reports.periods import report, report_lines
from fleetcarbon.reports.scenarios import split_yearly_change
from fleetcarbon.session import temporary_settings
from tests.compare import assert_same_rows
from tests.tables import (
    EMISSION_FACTORS,
    EMISSIONS_LOOKUP,
    enriched,
    make_dataframe,
    trip,
)

VALID_TRIP_CASES = [
    (trip("2024-01-01 00:00:00", 1800, trip_distance=10.0), (3.8, 20.0, 0, 1, 0, 1)),
    (trip("2024-01-07 23:00:00", 7200, trip_distance=100.0), (38.0, 50.0, 23, 0, 0, 1)),
    (trip("2024-02-29 12:00:00", 86400, trip_distance=24.0), (9.12, 1.0, 12, 4, 8, 2)),
    (trip("2024-03-10 02:30:00", 2400, trip_distance=4.0), (1.52, 6.0, 2, 0, 9, 3)),
    (trip("2024-06-15 08:00:00", 0, trip_distance=1.0), (0.38, None, 8, 6, 23, 6)),
    (trip("2024-06-15 09:00:00", -60, trip_distance=2.0), (0.76, None, 9, 6, 23, 6)),
    (
        trip("2024-06-15 10:00:00.9", 0.2, trip_distance=0.01),
        (0.0038, 36.0, 10, 6, 23, 6),
    ),
    (trip("2024-12-31 23:45:00", 1800, trip_distance=5.0), (1.9, 10.0, 23, 2, 0, 12)),
]
DROPPED_TRIPS = [
    trip("2024-01-01 00:00:00", 1800, trip_distance=10.0, file_month=date(2024, 2, 1)),
    trip(passenger_count=0),
    trip(passenger_count=None),
    trip(trip_distance=0.0),
    trip(trip_distance=-1.0),
    trip(trip_distance=100.01),
    trip(seconds=86401),
    trip(seconds=None),
    trip("2023-12-31 23:59:59"),
    trip("2025-01-01 00:00:00"),
]
ROWS = [row for row, _ in VALID_TRIP_CASES] + DROPPED_TRIPS


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Australia/Lord_Howe"])
@pytest.mark.parametrize("layout", ["yellow_trips", "green_trips", "yellow_archive"])
def test_features_match_across_schemas_and_time_zones(spark, layout, zone):
    with temporary_settings(spark, {"spark.sql.session.timeZone": zone}):
        trips_df = enrich_fleet(
            clean(make_dataframe(spark, ROWS, layout)), YELLOW, EMISSION_FACTORS
        )
        features = (
            trips_df.orderBy(TripColumns.of(trips_df).pickup)
            .select(FEATURE_COLUMNS)
            .collect()
        )
    assert [tuple(row) for row in features] == [
        pytest.approx(expected) for _, expected in VALID_TRIP_CASES
    ]


def test_report_lines(spark):
    assert report_lines(report(enriched(spark, ROWS))) == [
        "yellow_taxi largest trip: 38.0000 kg CO2 over 100.00 miles",
        "yellow_taxi heaviest hour: 24 (19.9500 kg CO2 per trip, n = 2)",
        "yellow_taxi lightest hour: 11 (0.0038 kg CO2 per trip, n = 1)",
        "yellow_taxi heaviest weekday: Sun (19.7600 kg CO2 per trip, n = 2)",
        "yellow_taxi lightest weekday: Sat (0.3813 kg CO2 per trip, n = 3)",
        "yellow_taxi heaviest week: 0 (14.5667 kg CO2 per trip, n = 3)",
        "yellow_taxi lightest week: 23 (0.3813 kg CO2 per trip, n = 3)",
        "yellow_taxi heaviest month: Jan (20.9000 kg CO2 per trip, n = 2)",
        "yellow_taxi lightest month: Jun (0.3813 kg CO2 per trip, n = 3)",
    ]


def test_monthly_totals(spark):
    totals = dict(
        totals_by_month(enriched(spark, ROWS)).select("label", "total_co2_kg").collect()
    )
    assert totals == pytest.approx(
        {"Jan": 41.8, "Feb": 9.12, "Mar": 1.52, "Jun": 1.1438, "Dec": 1.9}
    )


def test_each_check_finds_one_violation_before_cleaning_and_none_after(spark):
    raw_df = unify({YELLOW: make_dataframe(spark, ROWS)})
    assert max(audit_rows(raw_df).collect()) == ("yellow_taxi", 18, 1, 1, 1, 1, 1)
    assert max(audit_rows(clean(raw_df)).collect()) == ("yellow_taxi", 8, 0, 0, 0, 0, 0)


def test_cleaning_is_idempotent(spark):
    clean_df = clean(make_dataframe(spark, ROWS))
    assert_same_rows(clean(clean_df), clean_df)


def test_deduplication_compares_all_columns(spark):
    rows = [trip(store_and_fwd_flag=flag) for flag in ("N", "n", "N ", "", None, None)]
    assert clean(make_dataframe(spark, rows)).count() == 5


def test_column_resolution_is_case_insensitive(spark):
    raw_df = make_dataframe(spark, ROWS)
    uppercase_df = raw_df.toDF(*[name.upper() for name in raw_df.columns])
    assert clean(uppercase_df).columns == uppercase_df.columns[:-1]
    assert enrich(
        clean(unify({YELLOW: uppercase_df})), EMISSION_FACTORS
    ).count() == len(VALID_TRIP_CASES)


def test_error_identifies_missing_column(spark):
    with pytest.raises(ValueError, match="missing: trip_distance"):
        clean(make_dataframe(spark, ROWS).drop("trip_distance"))


def test_ltz_timestamps_use_session_time_zone(spark):
    times_sql = "TIMESTAMP '2024-12-31 23:00:00' pickup, TIMESTAMP '2024-12-31 23:30:00' dropoff"
    trips_df = enrich_fleet(
        clean(spark.sql(f"SELECT {times_sql}, 1 passenger_count, 5D trip_distance")),
        YELLOW,
        EMISSION_FACTORS,
    )
    assert trips_df.select("avg_mph", "hour_of_day").collect() == [(10.0, 23)]


def test_pre_epoch_timestamps_are_floored_to_seconds(spark):
    trips_df = unify(
        {YELLOW: make_dataframe(spark, [trip("1969-12-31 23:59:58.5", 2)])}
    )
    row = trips_df.select(
        seconds_between(), from_epoch_seconds(to_epoch_seconds("pickup")).cast("string")
    ).first()
    assert tuple(row) == (2, "1969-12-31 23:59:58")


def test_unknown_periods_fall_back_to_numeric_labels(spark):
    period = F.col("id")
    labels_df = spark.range(-1, 14, 7).select(
        label_hour(period), label_weekday(period), label_month(period)
    )
    assert labels_df.collect() == [
        ("24", "-1", "-1"),
        ("7", "Sat", "Jun"),
        ("14", "13", "13"),
    ]


def test_min_and_max_ties_resolve_to_lowest_period(spark):
    morning_trips = [
        trip("2024-05-01 09:00:00", trip_distance=miles) for miles in (0.1, 0.2, 0.3)
    ]
    trips_df = enriched(
        spark,
        [
            *morning_trips,
            trip("2024-05-01 05:00:00", trip_distance=0.2),
            trip(trip_distance=0.2),
        ],
    )
    assert report(trips_df).filter("grain = 'hour'").select("period").collect() == [
        (5,),
        (5,),
    ]


def test_fleet_with_missing_emission_factor(spark):
    trips_df = clean(unify({YELLOW: make_dataframe(spark, ROWS)}))
    factors = fleet_factors(
        make_dataframe(spark, EMISSIONS_LOOKUP[1:], "vehicle_emissions")
    )
    assert enrich(trips_df, factors).filter("trip_co2_kgs IS NULL").count() == len(
        VALID_TRIP_CASES
    )
    assert report(enrich(trips_df, factors)).isEmpty()
    assert transformed_model(trips_df, factors).isEmpty()
    with pytest.raises(DataTestError, match="yellow_taxi fails co2_not_null in 8 rows"):
        enforce(enrich(trips_df, factors), [co2_check()])


def test_duplicate_fleet_in_lookup_is_rejected(spark):
    with pytest.raises(ValueError, match="green_taxi more than once"):
        fleet_factors(
            make_dataframe(
                spark, [*EMISSIONS_LOOKUP, EMISSIONS_LOOKUP[1]], "vehicle_emissions"
            )
        )


def test_iso_week_53_counts_as_one_violation(spark):
    raw_df = unify(
        {
            YELLOW: make_dataframe(
                spark,
                [trip("2020-12-31 10:00:00"), trip("2021-01-01 10:00:00"), trip()],
            )
        }
    )
    trips_df = enrich(
        clean(raw_df, CleaningRules(first_year=2020)), EMISSION_FACTORS, iso_week_of
    )
    assert run_checks(trips_df, [week_check()]).collect() == [
        ("yellow_taxi", "week_accepted", 1, 2, False)
    ]


def test_daily_anomaly_detection_ignores_floating_point_error(spark):
    start_date = date(2024, 1, 1)
    end_date = date(2024, 12, 31)
    mondays = [
        date.fromordinal(day)
        for day in range(start_date.toordinal(), end_date.toordinal(), 7)
    ]
    rows = [trip(f"{day} 10:00:00", trip_distance=0.3) for day in mondays[1:]]
    rows += [
        trip(f"{start_date} 10:00:00", trip_distance=miles) for miles in (0.1, 0.2)
    ]
    assert unusual_days(
        daily_totals(enriched(spark, rows), start_date, end_date)
    ).isEmpty()


@pytest.mark.parametrize("months", [1, 65, 192, 700])
def test_counts_source_files_of_duplicates_over_any_month_range(spark, months):
    df = spark.range(months * 2).selectExpr(
        "1 AS vendorid", "add_months(DATE '2009-03-01', id div 2) AS file_month"
    )
    assert exact_copies(df).select("copies", "files").collect() == [
        (2 * months, months)
    ]


def test_yearly_change_is_attributed_to_changed_component(spark):
    schema = {
        "vehicle_type": "string",
        "year": "bigint",
        "n": "bigint",
        "miles": "double",
        "dated_kg": "double",
    }
    yearly_rows = [
        (2015, 10, 100.0, 40.0),
        (2016, 20, 200.0, 80.0),
        (2017, 20, 200.0, 60.0),
        (2018, 20, 200.0, 60.0),
    ]
    df = local_frame(
        spark,
        [("green_taxi", *row) for row in [*yearly_rows, (2020, 1, 1.0, 1.0)]],
        schema,
    )
    actual = sorted(
        split_yearly_change(df).drop("vehicle_type", "total_co2_kg").collect()
    )
    assert actual == [
        pytest.approx(row)
        for row in [(2016, 40, 40, 0, 0), (2017, -20, 0, 0, -20), (2018, 0, 0, 0, 0)]
    ]
