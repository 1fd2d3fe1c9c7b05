"""Minimum spanning forests and connected components of an edge table, using Boruvka's algorithm.

Each step selects every node's minimum-weight edge and merges the connected nodes. This at least
halves the node count, regardless of graph diameter. Once at most ``max_task_edges`` edges remain, a
single task processes them. Every step is materialised, so losing an executor costs at most one step.
"""

import functools
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.operators.joins import lookup_join, salted_join
from barwright.sources.scratch import materialise

MAX_EDGES_PER_TASK = 200_000


class ContractionStep(NamedTuple):
    """One contraction's result: each node's selected ``edge`` and the ``root`` it merged into."""

    taken: DataFrame
    roots: DataFrame


def minimum_spanning_forest(
    edges: DataFrame,
    src_col: str,
    dst_col: str,
    weight_col: str,
    max_task_edges: int = MAX_EDGES_PER_TASK,
) -> DataFrame:
    """Return the ``edges`` in the minimum spanning forest; break ties by source, then destination."""
    sort_cols = [weight_col, src_col, dst_col]
    edge_struct = F.struct(
        *sort_cols, *[name for name in edges.columns if name not in sort_cols]
    )
    graph = edges.select(
        F.col(src_col).alias("u"), F.col(dst_col).alias("v"), edge_struct.alias("edge")
    )
    steps, remaining = _contract_graph(graph, max_task_edges)

    def find_local_forest(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [(pc.field("edge", name), "ascending") for name in sort_cols]
        )
        nodes, u, v = _index_nodes(table)
        return table.select(["edge"]).take(local_spanning_forest(u, v, len(nodes))[0])

    local_edges = remaining.groupBy().applyInArrow(
        find_local_forest, remaining.select("edge").schema
    )
    step_edges = [step.taken.select("edge").distinct() for step in steps]
    return (
        functools.reduce(DataFrame.union, step_edges, local_edges)
        .select("edge.*")
        .select(edges.columns)
    )


def connected_components(
    edges: DataFrame,
    src_col: str,
    dst_col: str,
    max_task_edges: int = MAX_EDGES_PER_TASK,
) -> DataFrame:
    """Return each non-isolated ``node``, its ``component`` (minimum node) and component ``size``."""
    low = F.least(src_col, dst_col).alias("u")
    high = F.greatest(src_col, dst_col).alias("v")
    steps, remaining = _contract_graph(
        edges.select(low, high, F.struct(low, high).alias("edge")), max_task_edges
    )

    def find_local_components(table: pa.Table) -> pa.Table:
        nodes, u, v = _index_nodes(table)
        return pa.table(
            {
                "node": nodes,
                "root": nodes.take(local_spanning_forest(u, v, len(nodes))[1]),
            }
        )

    endpoints = remaining.select("u", "v")
    roots = endpoints.groupBy().applyInArrow(
        find_local_components, endpoints.toDF("node", "root").schema
    )
    for step in reversed(steps):
        roots = _compress_paths(step.roots, roots).drop("moved")
    roots = materialise(roots, "components")
    components = roots.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return salted_join(roots, components, ["root"], "node").drop("root")


def local_spanning_forest(
    u: np.ndarray, v: np.ndarray, num_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run Boruvka's algorithm in memory within a single task.

    Edges must be sorted best first, and node indices must be below ``num_nodes``. Returns the
    indices of the forest's edges and, for each node, the minimum node in its component.
    """
    nodes = np.arange(num_nodes)
    root = nodes
    active_edges = np.arange(len(u))
    in_forest = np.zeros(len(u), bool)
    while len(
        active_edges := active_edges[root[u[active_edges]] != root[v[active_edges]]]
    ):
        min_edge = np.full(num_nodes, len(u))
        np.minimum.at(min_edge, root[u[active_edges]], active_edges)
        np.minimum.at(min_edge, root[v[active_edges]], active_edges)
        active_roots = np.flatnonzero(min_edge < len(u))
        in_forest[min_edge[active_roots]] = True
        parent = nodes.copy()
        parent[active_roots] = (
            root[u[min_edge[active_roots]]]
            + root[v[min_edge[active_roots]]]
            - active_roots
        )
        parent = np.where(parent[parent] == nodes, np.minimum(parent, nodes), parent)
        while (parent != parent[parent]).any():
            parent = parent[parent]
        root = parent[root]
    min_node = nodes.copy()
    np.minimum.at(min_node, root, nodes)
    return np.flatnonzero(in_forest), min_node[root]


def _contract_graph(
    graph: DataFrame, max_task_edges: int
) -> tuple[list[ContractionStep], DataFrame]:
    """Contract a graph of ``u, v, edge`` rows until at most ``max_task_edges`` edges remain."""
    steps = []
    graph = materialise(graph.filter(F.col("u") != F.col("v")), "edges")
    while graph.count() > max_task_edges:
        adjacency = graph.select(
            F.expr("stack(2, u, v, v, u) AS (node, other)"), "edge"
        )
        min_edges = adjacency.groupBy("node").agg(
            F.min(F.struct("edge", "other")).alias("best")
        )
        selected_edges = materialise(min_edges.select("node", "best.*"), "taken-edges")
        roots = _find_tree_roots(selected_edges)
        steps.append(ContractionStep(selected_edges, roots))

        for endpoint, other_endpoint in (("u", "v"), ("v", "u")):
            graph = lookup_join(
                graph,
                roots.toDF(endpoint, f"{endpoint}_root"),
                [endpoint],
                other_endpoint,
            )
        grouped_edges = graph.filter(F.col("u_root") != F.col("v_root")).groupBy(
            F.least("u_root", "v_root").alias("u"),
            F.greatest("u_root", "v_root").alias("v"),
        )
        graph = materialise(grouped_edges.agg(F.min("edge").alias("edge")), "edges")
    return steps, graph


def _find_tree_roots(selected_edges: DataFrame) -> DataFrame:
    """Map each node to its tree's root: the smaller of the two nodes that selected the same edge."""
    node, neighbour = F.col("node"), F.col("other")
    is_root = (F.count("*").over(Window.partitionBy("edge")) == 2) & (node < neighbour)
    roots = selected_edges.select(
        node, F.when(is_root, node).otherwise(neighbour).alias("root")
    )
    while True:
        compressed = materialise(_compress_paths(roots, roots), "roots")
        roots = compressed.drop("moved")
        if compressed.filter("moved").isEmpty():
            return roots


def _compress_paths(roots: DataFrame, next_roots: DataFrame) -> DataFrame:
    """Replace each node's root with that root's parent in ``next_roots``, if it has one."""
    joined = salted_join(
        roots, next_roots.toDF("root", "next"), ["root"], "node", "left"
    )
    changed = F.col("next") != F.col("root")
    return joined.select(
        "node", F.coalesce("next", "root").alias("root"), changed.alias("moved")
    )


def _index_nodes(edges: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    nodes = pa.chunked_array(edges["u"].chunks + edges["v"].chunks).unique()
    return (
        nodes,
        pc.index_in(edges["u"], nodes).to_numpy(),
        pc.index_in(edges["v"], nodes).to_numpy(),
    )
