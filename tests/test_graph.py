"""Tests that compare the graph algorithms with a linear solver and Dijkstra's algorithm."""

import heapq
import random
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from skytally.operators.graph import connected_components, pagerank, shortest_paths
from skytally.queries.traffic import airport_pagerank, shortest_routes_from_hub
from tests.support import collect_sorted_rows, query_view


def create_edges_df(spark, edges, *extra_cols):
    return spark.createDataFrame(
        pd.DataFrame(edges, columns=["src", "dst", *extra_cols])
    )


def reference_pagerank(edges):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        weights[nodes.index(dst), nodes.index(src)] = weight
    weights[:, weights.sum(axis=0) == 0] = 1
    damped_transitions = 0.85 * weights / weights.sum(axis=0)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - damped_transitions,
                np.full(len(nodes), 0.15 / len(nodes)),
            ),
        )
    )


def dijkstra(edges, source):
    adjacency = defaultdict(list)
    for src, dst, length in edges:
        adjacency[src].append((dst, length))
    distances, queue = {}, [(0, source)]
    while queue:
        distance, node = heapq.heappop(queue)
        if node not in distances:
            distances[node] = distance
            for dst, length in adjacency[node]:
                heapq.heappush(queue, (distance + length, dst))
    return distances


def test_pagerank_handles_dangling_nodes_cycles_and_disconnected_components(spark):
    edges = [
        ("a", "b", 1),
        ("b", "a", 1),
        ("c", "a", 5),
        ("c", "end", 1),
        ("x", "y", 2),
        ("y", "z", 1),
        ("z", "x", 1),
    ]
    edges += [(f"spoke{i}", "a", 1) for i in range(20)]
    scores = dict(
        collect_sorted_rows(pagerank(create_edges_df(spark, edges, "weight")))
    )
    assert scores == pytest.approx(reference_pagerank(edges), rel=1e-3)


def test_airport_pagerank_matches_reference_within_tolerance(spark, data_dir):
    edges = query_view(data_dir, "flights_per_route")
    scores = dict(collect_sorted_rows(airport_pagerank(spark, data_dir)))
    assert scores == pytest.approx(reference_pagerank(edges), rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1, abs=1e-12)


def test_shortest_paths_minimize_distance_and_hops_independently(spark):
    edges = [(node, node + 1, 1) for node in range(14)] + [
        (0, 14, 100),
        (14, 15, 0),
        (15, 0, 1),
        (99, 0, 1),
    ]
    paths = collect_sorted_rows(
        shortest_paths(
            create_edges_df(spark, edges, "length"), spark.range(1).toDF("node")
        )
    )
    assert paths == [(node, node, node) for node in range(14)] + [
        (14, 14, 1),
        (15, 14, 2),
    ]


def test_shortest_routes_from_hub_match_dijkstra(spark, data_dir):
    legs = query_view(data_dir, "measured_legs")
    departures = defaultdict(set)
    for flight_id, src, _, _ in legs:
        departures[src].add(flight_id)
    hub = min(departures, key=lambda airport: (-len(departures[airport]), airport))
    distances_km = dijkstra([leg[1:] for leg in legs], hub)
    hops = dijkstra([(*leg[1:3], 1) for leg in legs], hub)
    expected = [
        (airport, hub, distances_km[airport], hops[airport])
        for airport in sorted(distances_km)
    ]
    assert collect_sorted_rows(shortest_routes_from_hub(spark, data_dir)) == expected


def test_connected_components_span_long_chains_regardless_of_edge_direction(spark):
    rng = random.Random(11)
    chain = rng.sample(range(100, 700), 600)
    edges = [tuple(rng.sample(pair, 2)) for pair in zip(chain, chain[1:])] + [
        (7, 7),
        (9, 8),
        (8, 9),
    ]
    expected = [(7, 7, 1), (8, 8, 2), (9, 8, 2)] + [
        (node, 100, 600) for node in range(100, 700)
    ]
    assert (
        collect_sorted_rows(connected_components(create_edges_df(spark, edges)))
        == expected
    )
