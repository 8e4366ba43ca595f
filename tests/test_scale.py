"""Check physical plan properties and session settings that only matter on a large cluster."""

import inspect
import re
from types import SimpleNamespace

import pytest

from fleetcarbon.catalog import get_named_queries
from fleetcarbon.dataset import TripData
from fleetcarbon.geography.zones import top_routes_by_co2
from fleetcarbon.quality.deliveries import monthly_file_coverage
from fleetcarbon.reports.distributions import top_trips_by_month
from fleetcarbon.reports.estimates import stratified_trip_sample
from fleetcarbon.reports.periods import report
from fleetcarbon.session import (
    CHECKPOINT_SETTING,
    SHUFFLE_PARTITIONS,
    materialize,
    shared_folder,
)

READ_ONLY_QUERIES = [
    name
    for name, function in get_named_queries().items()
    if "out_dir" not in inspect.signature(function).parameters
    and not re.search("steps|network", function.__module__)
]


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode=mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_plan_avoids_cross_joins_single_partition_shuffles_and_row_udfs(
    spark, small_city, plan_of, name
):
    plan = plan_of(get_named_queries()[name](spark, small_city))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Exchange SinglePartition|BatchEvalPython", plan
    )


def test_filters_are_pushed_down_and_trips_are_shuffled_once(
    spark, small_city, plan_of
):
    trips_df = TripData(spark, small_city).enriched()
    assert plan_of(trips_df).count("Exchange") == 1
    pushed_filters = re.findall(r"PushedFilters: (.*)", plan_of(trips_df, "formatted"))
    assert len(pushed_filters) == 2
    for filters in pushed_filters:
        assert re.search(
            r"GreaterThanOrEqual\(.pep_pickup_datetime,2024-01-01", filters
        )
        assert "LessThanOrEqual(trip_distance,100.0)" in filters


def test_report_scans_each_fleet_once(spark, small_city, plan_of):
    assert (
        plan_of(report(TripData(spark, small_city).enriched())).count("FileScan") == 2
    )


def test_coverage_reads_two_columns(spark, small_city, plan_of):
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>",
        plan_of(monthly_file_coverage(spark, small_city), "formatted"),
    )
    assert [schema.count(":") for schema in schemas] == [2, 2, 2, 2]


@pytest.mark.parametrize(
    "query", [top_trips_by_month, top_routes_by_co2, stratified_trip_sample]
)
def test_top_n_limit_is_applied_before_shuffle(spark, small_city, plan_of, query):
    assert re.search("WindowGroupLimit .* Partial", plan_of(query(spark, small_city)))


def test_shuffle_partitions_grow_with_input_size_unless_overridden(
    unsized, small_city, city
):
    def get_partitions_after_load(data_dir):
        TripData(unsized, data_dir)
        return int(unsized.conf.get(SHUFFLE_PARTITIONS))

    assert (
        200
        < get_partitions_after_load(small_city)
        < get_partitions_after_load(city)
        == get_partitions_after_load(small_city)
    )
    unsized.conf.set(SHUFFLE_PARTITIONS, 5)
    assert get_partitions_after_load(city) == 5


def test_materialize_writes_to_shared_directory(spark):
    assert all(
        shared_folder(spark).removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_directory():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    assert [
        shared_folder(
            SimpleNamespace(
                sparkContext=context, conf={CHECKPOINT_SETTING: "hdfs:///shared"}
            )
        )
    ] == checkpoint_dirs
