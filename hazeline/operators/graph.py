"""Graph algorithms that need only a few iterations, even for long paths."""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.operators.joins import lookup_join
from hazeline.operators.skew import max_group_rows
from hazeline.sources.workspace import materialize

# An edge is only two numbers, so this many edges count as one regular row toward a task's row limit.
_EDGES_PER_ROW = 10


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``a``-``b`` (bigints) with its ``component``, the smallest reachable node ID.

    Each task contracts its edges to one root per local component. Nodes that appear in several partitions link
    their roots, and those links form the next, much smaller graph. A node has at most one row per task, so
    neither high-degree nodes nor giant components cause skew. Each iteration counts the edges and repartitions
    them to keep every task within its limit.
    """
    edges_per_task = _EDGES_PER_ROW * max_group_rows(edges)
    contractions = []
    while True:
        edges = materialize(
            edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        )
        num_tasks = math.ceil(edges.count() / edges_per_task)
        if num_tasks <= 1:
            break
        repartitioned = edges.distinct().repartitionByRange(num_tasks, "a", "b")
        local_roots = materialize(
            repartitioned.mapInPandas(_find_local_components, "node long, root long")
        )
        roots = local_roots.groupBy("node").agg(
            F.min("root").alias("component"), F.collect_set("root").alias("roots")
        )
        contractions.append(roots.select("node", "component"))
        edges = roots.select(
            F.col("component").alias("a"), F.explode("roots").alias("b")
        ).where("a != b")

    labels = materialize(
        edges.coalesce(1)
        .mapInPandas(_find_local_components, "node long, root long")
        .toDF("node", "component")
    )
    for contraction in reversed(contractions):
        final_labels = labels.select(
            F.col("node").alias("component"), F.col("component").alias("final")
        )
        joined = contraction.join(final_labels, "component", "left")
        labels = materialize(
            joined.select("node", F.coalesce("final", "component").alias("component"))
        )
    return labels


def traverse_chains(start_nodes: DataFrame, pointers: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from ``start_nodes`` via ``pointers`` (``node``, ``next``).

    ``pointers`` must be acyclic. Uses pointer jumping: each iteration doubles both the visited part of each chain
    and the jump length. Jumps from nodes that are neither visited nor a jump target are unreachable and get pruned.
    """
    visited = materialize(start_nodes)
    jumps = materialize(pointers)
    while not (frontier := jumps.join(visited, "node").select("next")).isEmpty():
        visited = materialize(visited.union(frontier).distinct())
        active_jumps = jumps.join(
            visited.union(jumps.select("next")).distinct(), "node"
        ).toDF("origin", "node")
        doubled_jumps = lookup_join(active_jumps, jumps, ["node"], "origin", salts=2)
        jumps = materialize(doubled_jumps.select(F.col("origin").alias("node"), "next"))
    return visited


def _find_local_components(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield the smallest reachable node ID for every node in one partition's edges."""
    edge_arrays = [batch.to_numpy() for batch in batches]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(np.concatenate(edge_arrays), return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    root = np.arange(len(nodes))
    while len(endpoints):
        np.minimum.at(root, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    yield pd.DataFrame({"node": nodes, "root": nodes[root]})
