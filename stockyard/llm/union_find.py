"""Vectorized union-find over edge arrays, and distributed connected components over edge tables of any size."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.llm.batches import rebatch, map_batches, find_run_starts, splitmix64
from stockyard.operators.components import relabel_nodes
from stockyard.session import materialize, scratch_tables

EDGE_BATCH_SIZE = 1 << 20


class DisjointSets:
    """Disjoint sets over range(size), initialized as singletons. The root of a set is its smallest member."""

    def __init__(self, size: int):
        self._parent = np.arange(size)

    def find(self, members: np.ndarray) -> np.ndarray:
        """Return the root of each member, applying path compression."""
        roots = self._parent[members]
        while not np.array_equal(parents := self._parent[roots], roots):
            self._parent[members] = roots = parents
        return roots

    def union(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Merge the sets of each pair and return the indices of the pairs used, which form a spanning forest."""
        pending, forest_edges = np.arange(len(a)), []
        while True:
            a, b = self.find(a), self.find(b)
            unmerged = np.flatnonzero(a != b)
            if not len(unmerged):
                return np.concatenate([unmerged, *forest_edges])
            pending, a, b = (
                pending[unmerged],
                np.minimum(a, b)[unmerged],
                np.maximum(a, b)[unmerged],
            )
            order = np.lexsort((a, b))
            merge_idx = order[find_run_starts(b[order])]
            self._parent[b[merge_idx]] = a[merge_idx]
            self.find(b[merge_idx])
            forest_edges.append(pending[merge_idx])


def find_connected_components(
    edges: DataFrame, links_at_once: int = EDGE_BATCH_SIZE
) -> DataFrame:
    """Return each `node` and its `component` root, given a materialized edge table with integer columns `a` and `b`.

    Each task runs union-find on its own edges in batches of `links_at_once`. A node that is assigned several roots
    produces edges between those roots, and the process repeats on these until the remaining edges fit in one batch.
    """
    with scratch_tables(edges.sparkSession) as checkpoint:
        nodes, find_roots = None, partial(_find_roots, links_at_once=links_at_once)
        while True:
            n_partitions = max(-(-edges.count() // links_at_once), 1)
            local_roots = map_batches(
                edges.select("a", "b").coalesce(n_partitions),
                find_roots,
                "node long, component long",
            )
            if n_partitions == 1:
                return materialize(
                    local_roots
                    if nodes is None
                    else relabel_nodes(nodes, "component", checkpoint(local_roots))
                )
            local_roots = checkpoint(local_roots)
            min_roots = checkpoint(
                local_roots.groupBy("node").agg(F.min("component").alias("component"))
            )
            nodes = (
                min_roots
                if nodes is None
                else relabel_nodes(nodes, "component", min_roots)
            )
            conflicting_roots = (
                local_roots.toDF("node", "a")
                .join(min_roots.toDF("node", "b"), "node")
                .filter("a != b")
            )
            edges = checkpoint(conflicting_roots.select("a", "b").distinct())


def _find_roots(
    batches: Iterator[pa.RecordBatch], links_at_once: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the nodes of each edge batch together with their local roots.

    Nodes are indexed in hash order, so a constant fraction of any path becomes non-root however its ids are ordered.
    """
    for edges in rebatch(batches, links_at_once):
        endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
        _, first_idx, node_idx = np.unique(
            splitmix64(endpoints.view(np.uint64)),
            return_index=True,
            return_inverse=True,
        )
        sets = DisjointSets(len(first_idx))
        nodes = endpoints[first_idx]
        sets.union(*np.split(node_idx, 2))
        yield nodes, nodes[sets.find(np.arange(len(nodes)))]
