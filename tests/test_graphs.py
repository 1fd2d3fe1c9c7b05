"""Test spanning forests and connected components against Kruskal's algorithm."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barwright.operators import graphs
from tests.brute_force import kruskal


def make_edge_case_graph():
    """Build a long path, a star, a clique with tied weights, an isolated edge and a self-loop."""
    rng = random.Random(3)
    edges = [(rng.random(), n, n + 1) for n in range(40)]
    edges += [(0.5, 100, n) for n in range(101, 140)]
    edges += [
        (float(rng.randrange(3)), a, b)
        for a in range(200, 215)
        for b in range(a + 1, 215)
    ]
    return [*edges, (1.0, 300, 301), (0.0, 400, 400)]


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 14), st.integers(0, 14)), max_size=40))
def test_local_spanning_forest_matches_kruskal(edges):
    u, v = np.array(edges, dtype=int).reshape(-1, 2).T
    edge_indices, component_ids = graphs.local_spanning_forest(u, v, 15)
    expected_indices, component_by_node = kruskal(edges)
    assert list(edge_indices) == expected_indices
    assert list(component_ids) == [
        min(component_by_node.get(node, {node})) for node in range(15)
    ]


@pytest.mark.parametrize("task_edges", [4, graphs.MAX_EDGES_PER_TASK])
def test_minimum_spanning_forest(spark, task_edges):
    edges = sorted(make_edge_case_graph())
    edges_df = spark.createDataFrame(edges[::-1], "length double, a long, b long")
    forest_df = graphs.minimum_spanning_forest(edges_df, "a", "b", "length", task_edges)
    assert sorted(forest_df.collect()) == [
        edges[n] for n in kruskal([e[1:] for e in edges])[0]
    ]


@pytest.mark.parametrize("task_edges", [0, graphs.MAX_EDGES_PER_TASK])
def test_connected_components(spark, task_edges):
    node_names = [f"n{number}" for number in random.Random(5).sample(range(1000), 401)]
    edges = [(node_names[a], node_names[b]) for _, a, b in make_edge_case_graph()] * 2
    edges_df = spark.createDataFrame(edges, "a string, b string")
    components_df = graphs.connected_components(edges_df, "a", "b", task_edges)
    expected = [
        (node, min(component), len(component))
        for node, component in kruskal(edges)[1].items()
    ]
    assert sorted(components_df.collect()) == sorted(expected)
