"""Tests that the booking fold keeps running balances as state without buffering all postings."""

import pyarrow as pa
import pytest

from stockyard.operators import booking_fold

NUMERIC_COLUMNS = ("slice", "bulk", "stored", "opening", "change", "floor", "ceiling")
SCHEMA = pa.schema(
    [
        ("account", pa.string()),
        ("clamp", pa.bool_()),
        *[(name, pa.int64()) for name in NUMERIC_COLUMNS],
    ]
)


def make_posting(slice_no, bulk_id, account, delta):
    return {
        "slice": slice_no,
        "bulk": bulk_id,
        "account": account,
        "stored": 10,
        "change": delta,
        "floor": 0,
    }


def to_record_batches(rows, batch_size):
    return iter(pa.Table.from_pylist(rows, SCHEMA).to_batches(batch_size))


def test_yields_results_before_consuming_entire_slice():
    input_batches = to_record_batches(
        [make_posting(0, bulk_id, "a", 1) for bulk_id in range(100)], 10
    )
    first_batch = next(booking_fold.results(input_batches, ["bulk"]))
    assert (
        first_batch["balance_before"].to_pylist() == [*range(10, 19)]
        and len([*input_batches]) == 9
    )


@pytest.mark.parametrize("size", [1, 2, 3, 100])
def test_transactions_are_atomic_across_batches_and_balances_are_isolated_per_slice(
    size,
):
    rows = [
        make_posting(0, 1, "a", -4),
        make_posting(0, 1, "b", -1),
        make_posting(0, 1, "a", -7),
        make_posting(0, 2, "a", -10),
    ]
    rows += [
        {"slice": 1, "account": "a", "stored": 10, "opening": 3},
        make_posting(1, 2, "a", -4),
        make_posting(1, 3, "b", -4),
    ]
    results = pa.Table.from_batches(
        booking_fold.results(to_record_batches(rows, size), ["bulk"])
    ).to_pydict()
    assert results["balance_before"] == [None, None, None, 10, 3, None, 10]
    assert results["failed"] == [False, False, True, False, False, True, False]
    balances = pa.Table.from_batches(
        booking_fold.balances(to_record_batches(rows, size), ["bulk"])
    ).to_pylist()
    assert [(*row.values(),) for row in balances] == [
        (0, "a", 10, 10, 0, True),
        (0, "b", 10, 10, 10, False),
        (1, "a", 10, 3, 3, True),
        (1, "b", 10, 10, 6, False),
    ]
