import random

from pyspark.sql.functions import collect_list

from stockyard.operators.components import connected_components
from stockyard.session import create_local_df, materialize, scratch_tables
from stockyard.sources import files


def groups(spark, edges):
    components = connected_components(create_local_df(spark, edges, "a long, b long"))
    rows = components.groupBy("component").agg(collect_list("node")).collect()
    assert all(component in nodes for component, nodes in rows)
    return sorted(sorted(nodes) for _, nodes in rows)


def test_finds_components_in_chain_star_and_cycle_graphs(spark):
    chain = [(node, node + 1) for node in range(300)]
    star = [(2000, leaf) for leaf in range(1000, 1200)]
    edges = [
        *chain,
        *star,
        *star,
        (-1, -2),
        (-2, -3),
        (-3, -1),
        (5000, 5000),
        (6000, None),
    ]
    random.Random(0).shuffle(edges)
    assert groups(spark, edges) == [
        [-3, -2, -1],
        [*range(301)],
        [*range(1000, 1200), 2000],
    ]


def test_empty_graph_has_no_components(spark):
    assert groups(spark, []) == []


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch_tables(spark) as materialize_scratch:
        scratch_df = materialize_scratch(spark.range(3))
        materialized_df = materialize(scratch_df)
    assert not any(files.exists(spark, file) for file in scratch_df.inputFiles())
    assert materialized_df.count() == 3
