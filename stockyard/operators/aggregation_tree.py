"""Compute a tree of nested aggregations of any depth in a single scan.

Each node is a grouping set made up of its own key and its ancestors' keys. Each document is exploded into one row per
group it belongs to, and a single aggregation computes the statistics for all groups. Spark's built-in grouping sets
cannot do this, because exploding an array column such as tags would duplicate the document in the sets that do not
group by it. Selecting the top terms and filling in empty buckets then only requires the aggregated rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import count
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    inline,
    lit,
    struct,
    transform,
)

from stockyard.operators.joins import filter_by_matching_keys, union_by_name
from stockyard.operators.log_aggregations import (
    COUNT_FUNCTIONS,
    AGGREGATE_FUNCTIONS,
    Level,
    Ranges,
    parse_level,
)
from stockyard.session import materialize

# Maps each node name to a level spec accepted by `parse_level`, plus optional `children` and `statistics`.
AggregationSpec = Mapping[str, Mapping[str, Any]]
# Maps each output column to a (function, field) pair, such as ("avg", "processing_time_ms").
StatisticsSpec = Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class _Node:
    path: str
    levels: tuple[Level, ...]
    statistics: StatisticsSpec

    @property
    def keys(self) -> list[str]:
        return [level.name for level in self.levels]


def aggregate(
    documents: DataFrame,
    tree: AggregationSpec,
    statistics: StatisticsSpec | None = None,
) -> DataFrame:
    """Return one row per bucket with `node` (e.g. 'month/tags'), `parent_key`, `bucket_key`, `doc_count` and statistics.

    `parent_key` concatenates the ancestor bucket keys with '/'. Each node inherits `statistics` and its ancestors'
    statistics in addition to its own; other statistic columns are null. Counts are exact, and 0 for empty buckets.
    """
    nodes = [*_walk_nodes(tree, _Node("", (), statistics or {}), count())]
    if not nodes:
        raise ValueError("The tree has no node.")
    all_statistics = _collect_statistics(nodes)
    aggregates = materialize(_aggregate_grouping_sets(documents, nodes, all_statistics))
    bucket_keys = {}
    for node in nodes:
        node_aggregates = aggregates.filter(col("node") == node.path)
        bucket_keys[node.path] = _select_bucket_keys(
            node_aggregates, node, bucket_keys.get(node.path.rpartition("/")[0])
        )

    def build_node_result(node: _Node) -> DataFrame:
        *parent_labels, label = [level.text() for level in node.levels]
        label_columns = (lit(node.path), concat_ws("/", *parent_labels), label)
        count_columns = [
            "count",
            *[
                name
                for name, (function, _) in node.statistics.items()
                if function in COUNT_FUNCTIONS
            ],
        ]
        filled = (
            bucket_keys[node.path]
            .join(aggregates.filter(col("node") == node.path), node.keys, "left")
            .fillna(0, count_columns)
        )
        result = filled.select(*label_columns, "count", *node.statistics)
        return result.toDF(
            "node", "parent_key", "bucket_key", "doc_count", *node.statistics
        )

    return union_by_name(*map(build_node_result, nodes))


def _walk_nodes(
    tree: AggregationSpec, parent: _Node, key_ids: Iterator[int]
) -> Iterator[_Node]:
    """Yield the nodes in pre-order, with parents before their children."""
    for name, options in tree.items():
        if not name or "/" in name:
            raise ValueError(f"{name!r} cannot name a node.")
        level_options = {
            option: value
            for option, value in options.items()
            if option not in ("children", "statistics")
        }
        levels = (
            *parent.levels,
            parse_level({**level_options, "name": f"_key_{next(key_ids)}"}),
        )
        statistics = {**parent.statistics, **options.get("statistics", {})}
        yield (node := _Node(f"{parent.path}/{name}".lstrip("/"), levels, statistics))
        yield from _walk_nodes(options.get("children", {}), node, key_ids)


def _collect_statistics(nodes: Sequence[_Node]) -> StatisticsSpec:
    all_statistics = {}
    for name, definition in (
        item for node in nodes for item in node.statistics.items()
    ):
        if all_statistics.setdefault(name, tuple(definition)) != tuple(definition):
            raise ValueError(f"The statistic {name} has two meanings.")
    return all_statistics


def _aggregate_grouping_sets(
    documents: DataFrame, nodes: Sequence[_Node], all_statistics: StatisticsSpec
) -> DataFrame:
    """Aggregate all grouping sets in one scan. Rows have `node` and one column per key, null if not in the row's set."""
    value_columns = [
        col(field).alias(f"_of_{name}") for name, (_, field) in all_statistics.items()
    ]
    projected = documents.select(
        *[node.levels[-1].keys(documents).alias(node.keys[-1]) for node in nodes],
        *value_columns,
    )
    null_keys = {
        f.name: lit(None).cast(f.dataType.elementType).alias(f.name)
        for f in projected.schema[: len(nodes)]
    }

    def build_key_combinations(
        path: str, unbound_keys: Sequence[str], key_columns: Mapping[str, Column]
    ) -> Column:
        if not unbound_keys:
            return array(struct(lit(path).alias("node"), *key_columns.values()))
        name, *remaining = unbound_keys
        keys = array_compact(coalesce(name, array()))
        return flatten(
            transform(
                keys,
                lambda key: build_key_combinations(
                    path, remaining, {**key_columns, name: key.alias(name)}
                ),
            )
        )

    group_keys = inline(
        concat(
            *[build_key_combinations(node.path, node.keys, null_keys) for node in nodes]
        )
    )
    exploded = projected.select(group_keys, *projected.columns[len(nodes) :])
    agg_exprs = [
        AGGREGATE_FUNCTIONS[function](f"_of_{name}").alias(name)
        for name, (function, _) in all_statistics.items()
    ]
    return exploded.groupBy("node", *null_keys).agg(
        F.count("*").alias("count"), *agg_exprs
    )


def _select_bucket_keys(
    aggregates: DataFrame, node: _Node, parents: DataFrame | None
) -> DataFrame:
    """Return the keys of the node's retained and gap-filled buckets, restricted to its parent's buckets."""
    level = node.levels[-1]
    parent_keys = node.keys[:-1]
    if isinstance(level, Ranges):
        # Range buckets are emitted even when the parent bucket is empty.
        return level.within(
            aggregates.sparkSession.range(1).select() if parents is None else parents
        )
    counts = aggregates.select(*node.keys, "count")
    filtered_counts = (
        counts
        if parents is None
        else filter_by_matching_keys(counts, parents, parent_keys)
    )
    return level.buckets(filtered_counts, parent_keys).select(*node.keys)
