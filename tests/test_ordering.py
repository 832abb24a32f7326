import random

import pytest
from pyspark.sql.functions import col, count, count_if, desc, expr, spark_partition_id

from stockyard.operators.ordering import (
    OrderedGroups,
    group_sum,
    last_before,
    max_before,
    min_before,
    with_row_number,
    sum_before,
    get_top_rows,
)
from stockyard.session import ROWS_PER_TASK, create_local_df
from tests.support import index_by

rng = random.Random(2)
ROWS = [
    (
        i,
        rng.choice(["hot"] * 8 + ["cold", None]),
        rng.choice([None] * 5 + [rng.randint(-9, 9)]),
    )
    for i in range(300)
]


@pytest.fixture
def rows(spark, small_tasks):
    return create_local_df(spark, ROWS, "id long, key string, value long").repartition(
        3
    )


@pytest.mark.parametrize(
    "arrange",
    [
        lambda df: OrderedGroups.of(df, ["key"], ["id"]),
        lambda df: OrderedGroups.in_spans(df, ["key"], col("id"), 7),
    ],
    ids=["ranges", "spans"],
)
def test_running_aggregates_are_independent_of_slicing_strategy(rows, arrange):
    value = col("value")
    aggregates = {
        "sum": sum_before,
        "max": max_before,
        "min": min_before,
        "last": last_before,
        "total": group_sum,
    }
    result = (
        arrange(rows)
        .with_running(**{name: agg_fn(value) for name, agg_fn in aggregates.items()})
        .rows
    )

    expected = {}
    for row_id, key, _ in ROWS:
        preceding = [v for i, k, v in ROWS if k == key and i < row_id and v is not None]
        total = sum(v or 0 for _, k, v in ROWS if k == key)
        expected[row_id] = (
            sum(preceding),
            max(preceding, default=None),
            min(preceding, default=None),
            [None, *preceding][-1],
            total,
        )
    assert result.columns == [*rows.columns, *aggregates]
    assert index_by(result, "id", *aggregates) == expected


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_rows_are_numbered_across_slices(rows, keys):
    expected = {
        row_id: sum(i >= row_id and (k == key or not keys) for i, k, _ in ROWS)
        for row_id, key, _ in ROWS
    }
    assert (
        index_by(with_row_number(rows, keys, [desc("id")], "number"), "id", "number")
        == expected
    )
    for limit in (5, 5000):
        top_df = get_top_rows(rows, [desc("id")], limit, keys)
        assert index_by(top_df, "id", "rank_no") == {
            i: n for i, n in expected.items() if n <= limit
        }


def test_row_numbering_bounds_partition_size_for_large_groups(spark, configure):
    configure({ROWS_PER_TASK: 5000})
    df = spark.range(200_000).withColumn("key", col("id") % 3)
    numbered_df = with_row_number(df, ["key"], ["id"], "number").withColumn(
        "task", spark_partition_id()
    )
    partition_stats = (
        numbered_df.groupBy("task")
        .agg(count("*"), count_if(expr("number != id div 3 + 1")))
        .collect()
    )
    assert (
        max(size for _, size, _ in partition_stats) < 50_000
        and sum(size for _, size, _ in partition_stats) == 200_000
    )
    assert not any(mismatch_count for _, _, mismatch_count in partition_stats)
