"""Connected components for graphs of any size, using only joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, min_by, when, xxhash64

from stockyard.session import materialize, scratch_tables


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` and its `component` ID, given edges between the integer columns `a` and `b`.

    A component's ID is one of its nodes. Each iteration merges every node into its lowest-ranked neighbour and
    contracts the graph. Nodes are ranked by hash, so a chain shrinks by a constant fraction per iteration and a
    dense cluster collapses in one or two. Self-loops and edges with a null endpoint are ignored.
    """
    with scratch_tables(edges.sparkSession) as save_scratch:
        edges = save_scratch(_orient_edges(edges))
        nodes = edges.select(explode(array("a", "b")).alias("node")).distinct()
        nodes = nodes.withColumn("component", col("node"))
        while not edges.isEmpty():
            min_neighbour = min_by("a", xxhash64("a")).alias("component")
            node_mapping = save_scratch(
                edges.groupBy(col("b").alias("node")).agg(min_neighbour)
            )
            edges = save_scratch(
                _orient_edges(
                    relabel_nodes(
                        relabel_nodes(edges, "a", node_mapping), "b", node_mapping
                    )
                )
            )
            nodes = relabel_nodes(nodes, "component", node_mapping)
        return materialize(nodes)


def relabel_nodes(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace the node IDs in `column` with their component IDs. Nodes missing from `components` keep their ID."""
    lookup = components.select(
        col("node").alias("_node"), col("component").alias("_component")
    )
    joined = df.join(lookup, col(column) == col("_node"), "left")
    return joined.withColumn(column, coalesce("_component", column)).drop(
        *lookup.columns
    )


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the lower hash to the higher, dropping duplicates and self-loops.

    Ties cannot occur because the hash is collision-free for 64-bit integers.
    """
    a = col("a").cast("long")
    b = col("b").cast("long")
    is_ascending = xxhash64(a) < xxhash64(b)
    src = when(is_ascending, a).otherwise(b)
    dst = when(is_ascending, b).otherwise(a)
    return edges.filter(a != b).select(src.alias("a"), dst.alias("b")).distinct()
