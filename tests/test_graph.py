"""Tests that compare connected components and nearest origins with a breadth-first search."""

import random
from collections import defaultdict
from unittest import mock

import pytest

from ledgerfold.operators import graph, graph_tasks
from ledgerfold.operators.graph import connected_components, nearest_origins
from tests.support import (
    FIXED_SHUFFLE_SETTINGS,
    make_df,
    collect_rows,
    session_settings,
    collect_sorted_rows,
)


def chain_edges(prefix, length):
    return [(f"{prefix}{n:04}", f"{prefix}{n + 1:04}") for n in range(length)]


def random_edges(num_edges, num_nodes):
    rng = random.Random(num_edges)
    return [
        (f"r{rng.randrange(num_nodes)}", f"r{rng.randrange(num_nodes)}")
        for _ in range(num_edges)
    ]


def search(edges, origins):
    """Map each reachable node to (distance, nearest origin), breaking ties by smallest origin."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    visited, frontier, distance = {}, origins, 0
    while frontier:
        for node, origin in sorted(frontier):
            visited.setdefault(node, (distance, origin))
        layer = {node for node, _ in frontier}
        frontier = [
            (b, visited[a][1]) for a in layer for b in neighbours[a] if b not in visited
        ]
        distance += 1
    return visited


def test_connected_components_on_chain_star_and_random_graphs(spark):
    edges = (
        chain_edges("c", 1500)
        + [("hub", f"s{n}") for n in range(800)]
        + random_edges(400, 700)
    )
    chunk_size_patch = mock.patch.object(graph_tasks, "EDGES_AT_ONCE", 200)

    with session_settings(spark, FIXED_SHUFFLE_SETTINGS), chunk_size_patch:
        labels = collect_rows(
            connected_components(make_df(spark, "a string, b string", *edges))
        )

    members = defaultdict(set)
    for node, component in labels:
        members[component].add(node)
    assert sorted(node for node, _ in labels) == sorted(
        {node for edge in edges for node in edge}
    )
    for component, nodes in members.items():
        assert nodes == search(edges, [(component, 0)]).keys()


def test_connected_components_with_numeric_ids_and_multiple_chunks_per_task(spark):
    edges = [(n, n + 2) for n in range(600)]
    arrow_settings = {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    chunk_size_patch = mock.patch.object(graph_tasks, "EDGES_AT_ONCE", 100)

    with session_settings(spark, arrow_settings), chunk_size_patch:
        labels = collect_rows(
            connected_components(make_df(spark, "a long, b long", *edges))
        )

    assert len(labels) == 602
    assert len({(node % 2, component) for node, component in labels}) == 2
    assert len({component for _, component in labels}) == 2


def assert_nearest_origins(spark, edges, origins):
    nearest_df = nearest_origins(
        make_df(spark, "a string, b string", *edges),
        make_df(spark, "node string, origin int", *origins),
    )
    expected = sorted((node, *route) for node, route in search(edges, origins).items())
    assert (
        collect_sorted_rows(nearest_df.select("node", "distance", "origin")) == expected
    )


@pytest.mark.parametrize("length", [2000, 9])
def test_nearest_origins(spark, length):
    chain_origins = [("c0000", 2), (f"c{length:04}", 1), ("c0000", 3)]
    origins = [*chain_origins, ("r1", 5), ("r2", 4), ("alone", 6)]
    edges = (
        chain_edges("c", length) + chain_edges("unreached", 3) + random_edges(40, 45)
    )

    assert_nearest_origins(spark, edges, origins)


def test_long_chain_converges_in_few_iterations(spark):
    origins = [("c0000", 2), ("c0400", 1)]

    with mock.patch.object(
        graph, "_bypass_thin_nodes", wraps=graph._bypass_thin_nodes
    ) as spy:
        assert_nearest_origins(spark, chain_edges("c", 400), origins)

    assert spy.call_count < 20


def test_node_contraction_preserves_distances_in_cyclic_graphs(spark):
    cross_edges = [(f"left{n:04}", f"right{n:04}") for n in range(12)]
    edges = (
        chain_edges("left", 12)
        + chain_edges("right", 12)
        + cross_edges
        + random_edges(500, 400)
    )
    origins = [("left0000", 3), ("r1", 6), ("r2", 5), ("r3", 4)]

    assert_nearest_origins(spark, edges, origins)
