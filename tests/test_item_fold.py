"""Tests that the item fold reads events losslessly and scales task count, not task size, with history length."""

import pyarrow as pa
import pytest

from stockyard.operators import fulfilment, item_fold
from stockyard.plans import orders as jobs
from stockyard.session import ROWS_PER_TASK
from tests.builders import item, line, location, movement, order, make_request, stock
from tests.support import collect_rows, write_tables

N_ITEMS = 20


@pytest.mark.parametrize(
    "values",
    [
        [None, 2**62 + 1, -1, None, 0],
        [True, None, False],
        ["bolt", None, "", "écrou"],
        [
            None,
            {"status": "pending", "units": None},
            {"status": None, "units": 3},
            {"status": None, "units": None},
        ],
    ],
)
def test_arrow_conversion_preserves_values_types_and_nulls(values):
    for start in range(len(values) + 1):
        for end in range(start, len(values) + 1):
            assert repr(item_fold._to_python_list(pa.array(values)[start:end])) == repr(
                values[start:end]
            )


def test_task_count_scales_with_event_count(spark, tmp_path, configure, monkeypatch):
    item_ids = [f"item{n}" for n in range(N_ITEMS)]
    original_play = fulfilment._play
    task_counts = []
    input_dir = write_tables(
        tmp_path,
        item_catalog=[item(item_id) for item_id in item_ids],
        storage_locations=[location("A")],
        stock_levels=stock(*[(item_id, "A", 5) for item_id in item_ids]),
        customer_orders=[order("o1", "pending", order_lines=[line(item_ids[0], 1)])],
        order_requests=[
            make_request(1, kind="set_status", order_id="o1", new_status="confirmed")
        ],
        movement_requests=[
            movement(n, "stock_out", 2, item_id=item_id)
            for n, item_id in enumerate(item_ids)
        ],
    )
    configure({ROWS_PER_TASK: 2})
    monkeypatch.setattr(
        fulfilment,
        "_play",
        lambda df, n: task_counts.append(df.rdd.getNumPartitions())
        or original_play(df, n),
    )

    history = collect_rows(jobs.order_fulfilment_replay(spark, input_dir))
    assert [
        row["new_quantity"]
        for row in history
        if row["source_log"] == "movement_requests"
    ] == [3] * N_ITEMS
    assert task_counts == [N_ITEMS]
