"""Tests that sketches and samples stay within their stated error bounds."""

import numpy as np
import pytest

from fleetcarbon.dataset import TripData
from fleetcarbon.reports.estimates import (
    approx_distinct_routes,
    approx_trip_quantiles,
    sample_by_month,
    stratified_trip_sample,
)
from tests.compare import assert_same_rows, query_shared_relations
from tests.tables import trip, write_tables


@pytest.fixture(params=["city", "awkward", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    trips = query_shared_relations(
        folder,
        "SELECT vehicle_type, unnest([0, year(pickup)]) AS year, kg FROM decade_trips",
    )
    groups = {
        key: np.sort(group.kg)
        for key, group in trips.to_pandas().groupby(["vehicle_type", "year"])
    }
    rows = approx_trip_quantiles(spark, folder).collect()
    assert sorted(row[:3] for row in rows) == [
        (*key, pct) for key in sorted(groups) for pct in (50, 90, 99)
    ]
    for row in rows:
        values = groups[row.vehicle_type, row.year]
        ranks = np.flatnonzero(values == row.co2_kg) + 1
        assert row.n == len(values)
        assert np.abs(ranks - row.n * row.pct / 100).min() <= 0.002 * row.n + 1


def test_approx_distinct_route_counts_are_within_tolerance(spark, folder):
    trips = query_shared_relations(
        folder,
        "SELECT vehicle_type, month(pickup) AS month, pulocationid, dolocationid FROM trips",
    )
    trips = [tuple(row.values()) for row in trips.to_pylist()]
    rows = approx_distinct_routes(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == sorted({row[:2] for row in trips})
    for fleet, month, trip_count, *estimates in rows:
        assert trip_count == sum(row[:2] == (fleet, month) for row in trips)
        for estimate, start_month in zip(estimates, (month, 1)):
            exact = len(
                {
                    row[2:]
                    for row in trips
                    if row[0] == fleet
                    and start_month <= row[1] <= month
                    and None not in row
                }
            )
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_route_counts_exclude_null_locations(spark, tmp_path):
    rows = [
        trip("2024-01-05 10:00:00", pulocationid=None),
        trip("2024-02-05 10:00:00"),
        trip(dolocationid=None),
    ]
    monthly_df = approx_distinct_routes(
        spark, write_tables(tmp_path, yellow_trips=rows)
    ).drop("vehicle_type")
    assert sorted(monthly_df.collect()) == [(1, 1, 0, 0), (2, 1, 1, 1), (5, 1, 0, 1)]


def test_sample_is_representative_subset_of_each_stratum(spark, folder):
    sample = stratified_trip_sample(spark, folder).toArrow().to_pandas()
    trips = query_shared_relations(
        folder, "SELECT *, month(pickup) AS month FROM trips"
    ).to_pandas()
    assert sample.weight.sum() == pytest.approx(len(trips))
    for (fleet, month), stratum in trips.groupby(["vehicle_type", "month"]):
        stratum_sample = sample[
            (sample.vehicle_type == fleet) & (sample.month == month)
        ].rename(columns={"trip_co2_kgs": "kg"})
        assert len(stratum_sample) == min(200, len(stratum))
        assert set(stratum_sample.stratum_trips) == {len(stratum)}
        assert (
            abs(stratum_sample.kg.mean() - stratum.kg.mean())
            <= 0.5 * stratum.kg.std(ddof=0) + 1e-12
        )
        sample_counts, population_counts = (
            pdf.value_counts(["pickup", "dropoff", "kg"])
            for pdf in (stratum_sample, stratum)
        )
        assert (sample_counts <= population_counts[sample_counts.index]).all()


def test_sample_depends_on_seed_but_not_row_order(spark, small_city):
    trips_df = TripData(spark, small_city).enriched()
    reordered_df = trips_df.repartition(5).sortWithinPartitions("dropoff")
    assert_same_rows(sample_by_month(reordered_df, 20), sample_by_month(trips_df, 20))
    assert (
        not sample_by_month(trips_df, 20, seed=1)
        .exceptAll(sample_by_month(trips_df, 20))
        .isEmpty()
    )
