"""Compare the graph algorithms with reference solutions on small graphs."""

import heapq
import random
from collections import defaultdict

import numpy as np
import pytest

from fleetcarbon.geography.network import (
    lowest_co2_paths,
    zone_communities,
    zone_flow_rank,
)
from fleetcarbon.operators.communities import louvain
from fleetcarbon.operators.frames import local_frame
from fleetcarbon.operators.graph import page_rank, shortest_paths
from tests.compare import query_shared_relations

EDGE_SCHEMA = {"source": "bigint", "target": "bigint", "weight": "bigint"}
ROUTES_SQL = "FROM trips WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL GROUP BY ALL"


def query_rows(data_dir, sql):
    return [
        tuple(row.values()) for row in query_shared_relations(data_dir, sql).to_pylist()
    ]


def reference_pagerank(edges, damping=0.85):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    transitions = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        transitions[nodes.index(source), nodes.index(target)] += weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), 1 - damping) / len(nodes)
    return dict(
        zip(
            nodes,
            np.linalg.solve(np.eye(len(nodes)) - damping * transitions.T, teleport),
        )
    )


def dijkstra(edge_costs, origin):
    min_costs, frontier = {}, [(0.0, origin)]
    while frontier:
        cost, node = heapq.heappop(frontier)
        if node not in min_costs:
            min_costs[node] = cost
            for (source, target), edge_cost in edge_costs.items():
                if source == node:
                    heapq.heappush(frontier, (cost + edge_cost, target))
    return min_costs


@pytest.mark.parametrize("tables", ["small_city", "awkward", "empty"])
def test_zone_ranks_match_reference_pagerank(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    edges = query_rows(
        data_dir, f"SELECT pulocationid, dolocationid, count(*) {ROUTES_SQL}"
    )
    zones = zone_flow_rank(spark, data_dir).collect()
    assert {zone.locationid: zone.score for zone in zones} == pytest.approx(
        reference_pagerank(edges), abs=1e-10
    )
    for zone in zones:
        assert zone.departures == sum(
            n for source, _, n in edges if source == zone.locationid
        )
        assert zone.arrivals == sum(
            n for _, target, n in edges if target == zone.locationid
        )


@pytest.mark.parametrize(
    "edges", [[(1, 1, 5)], [(1, 2, 1), (2, 1, 9)], [(1, 2, 1), (2, 3, 1)]]
)
def test_pagerank_converges_on_trivial_graphs(spark, edges):
    scores = dict(page_rank(local_frame(spark, edges, EDGE_SCHEMA)).collect())
    assert scores == pytest.approx(reference_pagerank(edges), abs=1e-10)


def test_pagerank_converges_on_long_directed_cycle(spark):
    edges = [(node, (node + 1) % 40, 1) for node in range(40)] + [
        (100, 0, 1),
        (20, 200, 1),
    ]
    scores = dict(
        page_rank(local_frame(spark, edges, EDGE_SCHEMA), damping=0.6).collect()
    )
    assert scores == pytest.approx(reference_pagerank(edges, 0.6), abs=1e-10)


@pytest.mark.parametrize("tables", ["city", "awkward", "empty"])
def test_lowest_co2_paths_match_dijkstra(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    pickup_counts = defaultdict(lambda: defaultdict(int))
    edge_costs = defaultdict(dict)
    routes_sql = "SELECT vehicle_type, pulocationid, dolocationid, count(*), avg(kg) FROM trips GROUP BY ALL"
    for fleet, source, target, n, kg in query_rows(data_dir, routes_sql):
        if source is not None:
            pickup_counts[fleet][source] += n
            if target not in (None, source) and n >= 3:
                edge_costs[fleet][source, target] = kg
    expected = {}
    for fleet, counts in pickup_counts.items():
        origin = min(counts, key=lambda zone: (-counts[zone], zone))
        for zone, kg in dijkstra(edge_costs[fleet], origin).items():
            expected[fleet, zone, origin] = pytest.approx(
                (kg, edge_costs[fleet].get((origin, zone)))
            )
    assert {
        row[:3]: row[3:] for row in lowest_co2_paths(spark, data_dir).collect()
    } == expected


def test_shortest_paths_prefers_cheaper_multi_hop_path_to_direct_edge(spark):
    edges = [(node, node + 1, 1.0) for node in range(17)] + [
        (0, 17, 20.0),
        (5, 0, 0.0),
        (50, 0, 1.0),
    ]
    edges_df = local_frame(
        spark, edges, {"source": "bigint", "target": "bigint", "cost": "double"}
    )
    assert dict(shortest_paths(edges_df, spark.range(1).toDF("node")).collect()) == {
        node: node for node in range(18)
    }


def test_louvain_recovers_planted_communities(spark):
    rng = random.Random(3)
    nodes = rng.sample(range(1000), 60)
    groups = [nodes[start : start + 15] for start in range(0, 60, 15)]
    edges = [
        (node, rng.choice(group), rng.randrange(1, 6))
        for group in groups
        for node in group * 8
    ]
    edges += [(rng.choice(nodes), rng.choice(nodes), 1) for _ in range(100)]
    nodes_by_community = defaultdict(list)
    for node, community in louvain(local_frame(spark, edges, EDGE_SCHEMA)).collect():
        nodes_by_community[community].append(node)
    assert sorted(map(sorted, nodes_by_community.values())) == sorted(
        map(sorted, groups)
    )
    with pytest.raises(RuntimeError, match="did not settle"):
        louvain(local_frame(spark, edges, EDGE_SCHEMA), max_sweeps=1)


def test_most_trips_and_co2_are_intra_district(spark, city):
    zones = zone_communities(spark, city).collect()
    district_by_zone = {zone.locationid: zone.district for zone in zones}
    routes = query_rows(
        city, f"SELECT pulocationid, dolocationid, count(*), sum(kg) {ROUTES_SQL}"
    )
    assert len(zones) == len({zone for route in routes for zone in route[:2]})
    origin_totals = defaultdict(lambda: np.zeros(2))
    internal_totals = defaultdict(lambda: np.zeros(2))
    for source, target, *metrics in routes:
        origin_totals[district_by_zone[source]] += metrics
        internal_totals[district_by_zone[source]] += np.multiply(
            metrics, district_by_zone[source] == district_by_zone[target]
        )
    assert len(origin_totals) >= 3
    assert all(sum(internal_totals.values()) > 0.5 * sum(origin_totals.values()))
    for zone in zones:
        assert zone.district == min(
            member
            for member in district_by_zone
            if district_by_zone[member] == zone.district
        )
        shares = internal_totals[zone.district] / origin_totals[zone.district]
        assert [zone.inside_trip_share, zone.inside_co2_share] == pytest.approx(shares)
        assert zone.is_candidate == all(shares > 0.5)
        # The centre has most trips and the outskirts most zones; a district with both would be the whole city.
        assert (
            zone.district_zones < len(zones) / 2
            or zone.district_trips < sum(origin_totals.values())[0] / 2
        )
    assert len({zone.district for zone in zones if zone.is_candidate}) >= 2
    assert sum(zone.n for zone in zones if zone.is_candidate) > 0.9 * sum(
        zone.n for zone in zones
    )


@pytest.mark.parametrize("tables, zones", [("awkward", 7), ("empty", 0)])
def test_every_zone_with_a_route_is_assigned_a_district(spark, request, tables, zones):
    assert (
        zone_communities(spark, request.getfixturevalue(tables))
        .filter("district IS NOT NULL")
        .count()
        == zones
    )
