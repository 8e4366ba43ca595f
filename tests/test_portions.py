"""Large tables are aggregated in bounded-size partitions, with the same results as small tables."""

from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from fleetcarbon.catalog import get_named_queries
from fleetcarbon.crosscheck import get_reference_sql
from fleetcarbon.dataset import TripData
from fleetcarbon.operators.cleaning import drop_repeats
from fleetcarbon.operators.portions import in_portions
from fleetcarbon.plans.repair import audit_clean_tables
from fleetcarbon.session import materialize
from tests.compare import assert_same_rows, run_duckdb_sql
from tests.tables import trip, write_tables

CHUNK_SIZE = 100
N_TRIPS = 3_000

# Number of times each query groups nearly the entire trip dataset.
GROUPINGS = {
    "dedupe_trips": 1,
    "late_trip_restatements": 1,
    "append_columns": 1,
    "approx_distinct_routes": 1,
    "avg_mph": 1,
    "day_of_week": 1,
    "duration_seconds": 1,
    "enrich_tagged_trips": 1,
    "factor_scalar_lookup": 1,
    "hour_label": 1,
    "hour_of_day": 1,
    "month_label": 1,
    "month_of_year": 1,
    "pickup_year": 1,
    "ride_pooling_savings": 2,
    "route_distance_outliers": 2,
    "select_alias": 1,
    "trip_co2_kgs": 1,
}

# Queries that group by all columns to find duplicates.
FULL_ROW_COMPARISON_QUERIES = [
    "dedupe_trips",
    "late_trip_restatements",
    "append_columns",
    "avg_mph",
    "day_of_week",
    "duration_seconds",
    "enrich_tagged_trips",
    "factor_scalar_lookup",
    "hour_label",
    "hour_of_day",
    "month_label",
    "month_of_year",
    "pickup_year",
    "select_alias",
    "trip_co2_kgs",
]


@pytest.fixture(autouse=True)
def small_portions(monkeypatch):
    monkeypatch.setattr("fleetcarbon.operators.portions.PARQUET_BYTES_PER_PARTITION", 0)
    monkeypatch.setattr("fleetcarbon.operators.portions.ROWS_PER_PORTION", CHUNK_SIZE)
    monkeypatch.setattr(
        "fleetcarbon.operators.portions.SAMPLES_PER_PORTION", CHUNK_SIZE
    )


@pytest.fixture(scope="module")
def crowded(tmp_path_factory) -> str:
    """Write distinct synthetic trips, duplicating the first many times in an earlier file and the second once."""
    start = datetime(2024, 5, 1)
    trips = [
        trip(start + timedelta(minutes=5 * n), trip_distance=1.001**n)
        for n in range(N_TRIPS)
    ]
    duplicates = [{**trips[0], "file_month": date(2024, 4, 1)}] * 5 * CHUNK_SIZE + [
        trips[1]
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded trips"),
        yellow_trips=trips + duplicates,
        green_trips=[trip()],
    )


@pytest.fixture(scope="module")
def lookalikes(tmp_path_factory) -> str:
    """Write synthetic trips differing only in total_amount, duplicating the first many times and the second once."""
    trips = [trip(total_amount=n / 4) for n in range(N_TRIPS)]
    duplicates = [trips[0]] * 5 * CHUNK_SIZE + [trips[1]]
    return write_tables(
        tmp_path_factory.mktemp("lookalikes"),
        yellow_trips=trips + duplicates,
        green_trips=[trip()],
    )


@pytest.fixture
def held(monkeypatch) -> list[int]:
    """Record the number of distinct rows each task aggregates, whether shuffled to it or read directly."""
    distinct_counts = []

    def in_portions_spy(rows, by, summarise, **options):
        def summarise_spy(df):
            distinct_rows = set(df.withColumn("task", F.spark_partition_id()).collect())
            distinct_counts.extend(Counter(row.task for row in distinct_rows).values())
            return summarise(df)

        return in_portions(rows, by, summarise_spy, **options)

    monkeypatch.setattr("fleetcarbon.operators.cleaning.in_portions", in_portions_spy)
    monkeypatch.setattr("fleetcarbon.plans.repair.in_portions", in_portions_spy)
    return distinct_counts


@pytest.fixture
def dealt(spark, monkeypatch) -> list[int]:
    """Record the row count of the largest partition after each repartition call."""
    dataframe_cls = type(spark.range(0))
    max_partition_sizes = []
    original_repartition = dataframe_cls.repartition

    def repartition_spy(df, *args):
        result = original_repartition(df, *args)
        partition_counts = (
            result.select(F.spark_partition_id().alias("task")).groupBy("task").count()
        )
        max_partition_sizes.append(partition_counts.agg(F.max("count")).first()[0])
        return result

    monkeypatch.setattr(dataframe_cls, "repartition", repartition_spy)
    return max_partition_sizes


@pytest.mark.parametrize("name", GROUPINGS)
def test_aggregation_partition_sizes_are_bounded(spark, crowded, dealt, name):
    query = get_named_queries()[name]
    result_df = query(spark, crowded)
    assert len(dealt) == GROUPINGS[name]
    assert max(dealt) < 2 * CHUNK_SIZE
    if reference_sql := get_reference_sql(query):
        assert_same_rows(result_df, run_duckdb_sql(crowded, reference_sql))


def test_route_counts_use_bounded_partitions_for_near_duplicates(
    spark, lookalikes, held
):
    monthly_df = get_named_queries()["approx_distinct_routes"](spark, lookalikes)
    assert max(held) < 2 * CHUNK_SIZE
    assert sorted(monthly_df.collect()) == [
        ("green_taxi", 5, 1, 1, 1),
        ("yellow_taxi", 5, N_TRIPS, 1, 1),
    ]


def test_hot_key_among_near_duplicates_does_not_skew_partitions(
    spark, lookalikes, dealt
):
    assert TripData(spark, lookalikes).clean().count() == N_TRIPS + 1
    assert max(dealt) < 2 * CHUNK_SIZE


@pytest.mark.parametrize("copies", [2, CHUNK_SIZE])
def test_deduplicates_signed_zero_nan_and_null_fares(spark, copies):
    fares = [0.0, -0.0, float("nan"), -float("nan"), None] * copies + [
        n + 0.5 for n in range(3 * CHUNK_SIZE)
    ]
    df = spark.createDataFrame(
        [(2.0, fare) for fare in fares], "trip_distance double, `fare.total` double"
    )
    assert drop_repeats(materialize(df)).count() == 3 + 3 * CHUNK_SIZE


def test_hot_keys_stay_in_input_partitions(spark):
    df = materialize(
        spark.range(0, 2_000, 1, 4).select(
            F.when(F.col("id") % 2 == 0, F.col("id")).alias("value")
        )
    )
    result_df = in_portions(
        df,
        ["value"],
        lambda chunk_df: chunk_df.withColumn("task", F.spark_partition_id()),
    )
    assert result_df.count() == 2_000
    assert (
        len({row.task for row in result_df.collect() if row.value is None})
        == df.rdd.getNumPartitions()
    )


@pytest.mark.parametrize("copies", [2, CHUNK_SIZE])
def test_deduplicates_signed_zero_nan_and_null_distances(spark, copies):
    values = [0.0, -0.0, float("nan"), -float("nan"), None] * copies + [
        n + 0.5 for n in range(3 * CHUNK_SIZE)
    ]
    df = materialize(
        spark.createDataFrame([(value,) for value in values], "trip_distance double")
    )
    assert drop_repeats(df).count() == 3 + 3 * CHUNK_SIZE


@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_removes_only_duplicates_from_edge_case_tables(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    query = get_named_queries()["dedupe_trips"]
    assert_same_rows(
        query(spark, data_dir), run_duckdb_sql(data_dir, get_reference_sql(query))
    )


def test_audit_compares_full_rows_in_bounded_partitions(
    spark, crowded, warehouse, dealt
):
    raw = TripData(spark, crowded).raw_tables
    corrupted_amount = F.when(F.col("trip_distance") != 1.001, F.col("total_amount"))
    corrupted = {
        fleet: df.drop("file_month").withColumn("total_amount", corrupted_amount)
        for fleet, df in raw.items()
    }
    warehouse.write_all({fleet.table("clean"): df for fleet, df in corrupted.items()})
    assert sorted(audit_clean_tables(warehouse, raw).collect()) == [
        ("green_taxi", date(2024, 5, 1), 1, 0, 0, 0, 0),
        (
            "yellow_taxi",
            date(2024, 5, 1),
            N_TRIPS + 5 * CHUNK_SIZE + 1,
            0,
            5 * CHUNK_SIZE + 1,
            1,
            1,
        ),
    ]
    assert len(dealt) == 1
    assert max(dealt) < 2 * CHUNK_SIZE


def test_audit_compares_near_duplicates_in_bounded_partitions(
    spark, lookalikes, warehouse, held
):
    raw = TripData(spark, lookalikes).raw_tables
    warehouse.write_all(
        {fleet.table("clean"): df.drop("file_month") for fleet, df in raw.items()}
    )
    assert sorted(audit_clean_tables(warehouse, raw).collect()) == [
        ("green_taxi", date(2024, 5, 1), 1, 0, 0, 0, 0),
        (
            "yellow_taxi",
            date(2024, 5, 1),
            N_TRIPS + 5 * CHUNK_SIZE + 1,
            0,
            5 * CHUNK_SIZE + 1,
            0,
            0,
        ),
    ]
    assert max(held) < 2 * CHUNK_SIZE
