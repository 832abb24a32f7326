import random

import pytest

from stockyard.operators import ledger
from stockyard.operators.booking import find_contested_accounts
from stockyard.plans import stock as jobs
from stockyard.session import ROWS_PER_TASK, create_local_df
from tests import loops
from tests.builders import item, location, movement, stock
from tests.support import (
    assert_same_rows,
    index_by,
    load_rows,
    collect_rows,
    stored,
    when,
    write_tables,
)


def warehouse(
    directory, requests, stock_levels=(("bolt", "A", 50),), locations=None, items=None
):
    return write_tables(
        directory,
        movement_requests=requests,
        stock_levels=stock(*stock_levels),
        item_catalog=items
        or [item("bolt"), item("nut"), item("retired", is_active=False)],
        storage_locations=locations
        or [
            location("A", current_utilization=100),
            location("B", current_utilization=200),
            location("shut", is_active=False),
        ],
    )


@pytest.fixture
def contested(spark, tmp_path):
    """Tables skewed to one item, with low stock and capacity so many outcomes depend on earlier rejections."""
    rng = random.Random(7)
    requests = [
        movement(
            i,
            rng.choice(["stock_in", "stock_out", "adjustment", "transfer"]),
            rng.choice([-1, 1]) * rng.randint(0, 40),
            item_id=rng.choice(["bolt"] * 6 + ["nut"]),
            location_id=rng.choice("ABC"),
            destination_id=rng.choice("ABCDD"),
            bulk_id=rng.choice([None, None, rng.randrange(40)]),
            requested_at=when(hours=rng.randrange(60)),
        )
        for i in range(260)
    ]
    locations = [
        location(name, capacity=150, current_utilization=utilization)
        for name, utilization in zip("ABCD", (0, -5, 170, 20), strict=True)
    ]
    return warehouse(
        tmp_path,
        requests,
        [("bolt", "A", 30), ("bolt", "B", -20), ("nut", "C", 0)],
        locations,
    )


def test_validation_reports_first_error_and_rejects_entire_bulk(spark, tmp_path):
    requests = [
        movement(1, None, 5),
        movement(2, "Stock_In", 0),
        movement(3, "stock_in", 0, item_id="retired"),
        movement(4, "transfer", 5),
        movement(5, "transfer", 5, destination_id="A"),
        movement(6, "stock_in", 5, item_id="retired", location_id="shut"),
        movement(7, "transfer", 5, destination_id="shut", bulk_id=9),
        movement(8, "stock_in", 5, bulk_id=9),
        movement(9, "stock_out", 5, destination_id="nowhere"),
        movement(10, "stock_in", -(2**31)),
        *[movement(100 + i, "adjustment", -1, bulk_id=1) for i in range(100)],
        *[movement(200 + i, "stock_in", 1, bulk_id=2) for i in range(101)],
    ]
    output = tmp_path / "out"
    result = jobs.movement_request_validation(
        spark, warehouse(tmp_path, requests), output=output
    )
    outcomes = index_by(result, "request_id", "reject_reason", "signed_quantity")
    assert [outcomes[i][0] for i in range(1, 9)] == [
        "missing_field",
        "invalid_action",
        "zero_quantity",
        "no_destination",
        "same_location",
        "unknown_item",
        "unknown_location",
        "bulk_failed",
    ]
    assert [outcomes[i] for i in (9, 10, 100, 200)] == [
        (None, -5),
        (None, 2**31),
        (None, -1),
        ("bulk_too_large", None),
    ]
    assert len(stored(spark, output, "quarantine")) == 8 + 101


def test_ledger_writes_movements_and_failures_idempotently(spark, tmp_path):
    requests = [
        movement(1, "transfer", 30, destination_id="B", notes="restock aisle"),
        movement(2, "stock_out", 21),
        movement(3, "adjustment", -20),
        movement(4, "recount", 1),
    ]
    input_dir = warehouse(tmp_path, requests)
    output = tmp_path / "out"
    for _ in range(2):
        jobs.stock_ledger_replay(spark, input_dir, output=output)
    movements = sorted(
        stored(spark, output, "movements"),
        key=lambda row: (row["request_id"], row["leg"]),
    )
    assert [
        (m["location_id"], m["previous_quantity"], m["new_quantity"]) for m in movements
    ] == [
        ("A", 50, 20),
        ("B", 0, 30),
        ("A", 20, 0),
    ]
    assert (movements[0]["user_name"], movements[0]["notes"]) == (
        "sam",
        "restock aisle",
    )
    failures = index_by(
        stored(spark, output, "failed_requests"), "request_id", "reject_reason"
    )
    assert failures == {2: "insufficient_stock", 4: "invalid_action"}


def test_strict_replay_checks_capacity_first_and_rolls_back_failed_bulk(
    spark, tmp_path
):
    requests = [
        movement(1, "transfer", 30, destination_id="B"),
        movement(2, "transfer", 771, destination_id="B"),
        movement(3, "stock_in", 5, bulk_id=1),
        movement(4, "stock_in", 100),
        movement(5, "stock_out", 26, bulk_id=1),
        movement(6, "stock_in", 5, item_id="nut", bulk_id=1),
    ]
    output = tmp_path / "out"
    result = jobs.stock_ledger_strict_replay(
        spark, warehouse(tmp_path, requests), output=output
    )
    assert index_by(result, "request_id", "outcome", "new_quantity") == {
        1: ("applied", 20),
        2: ("no_capacity", None),
        3: ("rolled_back", None),
        4: ("applied", 120),
        5: ("insufficient_stock", None),
        6: ("rolled_back", None),
    }
    utilization = index_by(
        stored(spark, output, "storage_locations"), "location_id", "current_utilization"
    )
    assert utilization == {"A": 170, "B": 230, "shut": 0}
    assert index_by(
        stored(spark, output, "stock_levels"), "location_id", "quantity"
    ) == {"A": 120, "B": 30}
    assert len(stored(spark, output, "failed_requests")) == 4


def test_ledger_matches_reference(spark, data_dir):
    assert_same_rows(
        jobs.stock_ledger_replay(spark, data_dir), loops.replay_ledger(data_dir)
    )


def test_strict_ledger_matches_reference(spark, data_dir):
    assert_same_rows(
        jobs.stock_ledger_strict_replay(spark, data_dir),
        loops.replay_strict_ledger(data_dir)[0],
    )


def test_utilization_matches_reference(spark, data_dir):
    assert_same_rows(
        jobs.location_utilization_replay(spark, data_dir),
        loops.replay_utilization(data_dir),
    )


def test_sliced_ledger_matches_reference_with_item_skew(spark, contested, configure):
    configure({ROWS_PER_TASK: 12})
    assert_same_rows(
        jobs.stock_ledger_replay(spark, contested), loops.replay_ledger(contested)
    )


def test_sliced_strict_ledger_matches_reference(spark, contested, configure, tmp_path):
    configure({ROWS_PER_TASK: 25})
    outcomes, balances, utilization = loops.replay_strict_ledger(contested)
    assert len({row["outcome"] for row in outcomes}) == 4
    assert_same_rows(
        jobs.stock_ledger_strict_replay(spark, contested, output=tmp_path / "out"),
        outcomes,
    )
    levels = stored(spark, tmp_path / "out", "stock_levels")
    assert {
        (row["item_id"], row["location_id"]): row["quantity"] for row in levels
    } == dict(balances)
    assert (
        index_by(
            stored(spark, tmp_path / "out", "storage_locations"),
            "location_id",
            "current_utilization",
        )
        == utilization
    )


def test_sliced_utilization_matches_reference_with_location_skew(
    spark, contested, small_tasks, configure
):
    configure({ROWS_PER_TASK: 50})
    assert_same_rows(
        jobs.location_utilization_replay(spark, contested),
        loops.replay_utilization(contested),
    )


def test_high_risk_movements_are_scored_filtered_and_sorted_newest_first(
    spark, data_dir
):
    items = {row["item_id"]: row for row in load_rows(data_dir, "item_catalog")}
    expected = []
    for leg in reversed(loops.replay_ledger(data_dir)):
        item_row = items[leg["item_id"]]
        score = (
            3 * item_row["is_high_value"]
            + 2 * (abs(leg["quantity"]) >= 100)
            + item_row["is_perishable"]
        )
        score += not leg["is_business_hours"]
        if (
            score >= 4
            and leg["action"] == "stock_in"
            and str(leg["requested_at"].date()) <= "2024-01-20"
        ):
            expected.append((leg["request_id"], score))
    actual = collect_rows(
        jobs.high_risk_movements(
            spark, data_dir, filters={"action": "stock_in"}, last_date="2024-01-20"
        )
    )
    assert expected
    assert [(row["request_id"], row["risk_score"]) for row in actual] == expected


def test_stock_reports_apply_filters(spark, tmp_path):
    items = [
        item("bolt", reorder_point=50),
        item("nut"),
        item("apple", category="Food", reorder_point=0),
    ]
    locations = [
        location("A", current_utilization=250),
        location("B", capacity=0, warehouse_zone="Y"),
    ]
    input_dir = warehouse(
        tmp_path,
        [],
        [("bolt", "A", 20), ("nut", "A", 50), ("ghost", "A", -1)],
        locations,
        items,
    )

    assert [
        row["item_id"] for row in collect_rows(jobs.low_stock_items(spark, input_dir))
    ] == ["apple", "bolt"]
    tools_df = jobs.low_stock_items(spark, input_dir, filters={"category": "Tools"})
    assert index_by(tools_df, "item_id", "total_stock") == {"bolt": 20}
    report = collect_rows(jobs.location_stock_report(spark, input_dir))
    assert [(row["location_id"], row["utilization_percentage"]) for row in report] == [
        ("B", 0.0),
        ("A", 25.0),
    ]
    assert [entry["item_name"] for entry in report[1]["stock"]] == ["Bolt", None, "Nut"]
    assert index_by(
        jobs.location_stock_report(spark, input_dir, zone="Y"), "location_id", "stock"
    ) == {"B": []}


def test_only_accounts_that_can_exceed_a_limit_are_contested(spark):
    postings = [
        *[("just enough", 5, change, 0, None, False) for change in (-2, 9, -3)],
        *[
            ("saved by a receipt at best", 5, change, 0, None, False)
            for change in (9, -6)
        ],
        *[("too full", 5, change, None, 10, True) for change in (-5, 6)],
        ("stops at zero", 5, -6, None, None, True),
        ("no limits", 5, -6, None, None, False),
    ]
    schema = "account string, stored long, change long, floor long, ceiling long, clamp boolean"
    contested = {
        row.account
        for row in find_contested_accounts(
            create_local_df(spark, postings, schema)
        ).collect()
    }
    assert contested == {"saved by a receipt at best", "too full", "stops at zero"}


def test_movement_history_pushes_down_filters_but_validates_entire_bulks(
    spark, tmp_path, monkeypatch
):
    requests = [
        movement(1, "stock_in", 100),
        movement(2, "stock_in", 5, bulk_id=1),
        movement(3, "stock_in", 0, bulk_id=1, item_id="nut", requested_at=when(days=5)),
        movement(4, "stock_in", 5, item_id="nut"),
        movement(5, "stock_out", 99, requested_at=when(hours=8)),
        movement(6, "stock_out", 1, requested_at=when(hours=14)),
    ]
    replay, row_counts = ledger.replay, []
    monkeypatch.setattr(
        ledger,
        "replay",
        lambda df, levels: row_counts.append(df.count()) or replay(df, levels),
    )
    options = {"filters": {"item_id": "bolt"}, "last_date": "2024-01-15"}
    actual = collect_rows(
        jobs.movement_history(spark, warehouse(tmp_path, requests), **options)
    )
    assert [
        (row["request_id"], row["quantity"], row["risk_score"]) for row in actual
    ] == [(5, -99, 1), (1, 100, 2)]
    assert row_counts == [2]
