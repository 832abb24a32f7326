import random
from decimal import Decimal
from operator import itemgetter

import pytest

from stockyard.operators import fulfilment
from stockyard.operators.order_status import MAX_LIST_LENGTH, STATUS_SEQUENCE
from stockyard.plans import orders as jobs
from stockyard.plans import orders_sql
from tests import loops
from tests.builders import (
    item,
    line,
    location,
    movement,
    order,
    make_request,
    stock,
    task,
)
from tests.support import (
    assert_same_rows,
    index_by,
    collect_rows,
    run_sql,
    stored,
    when,
    write_tables,
)


def create(request_id, lines, **overrides):
    request_lines = lines and [
        entry
        and {"item_id": entry[0], "quantity": entry[1], "unit_price": Decimal("2.50")}
        for entry in lines
    ]
    return (
        make_request(
            request_id, kind="create", customer_id="acme", request_lines=request_lines
        )
        | overrides
    )


@pytest.fixture
def busy_floor(spark, tmp_path):
    """Tables with few tasks, low stock and many invalid requests. Some task IDs are shared by two orders."""
    rng, workers = random.Random(3), ["sam", "kim"]
    orders = [
        order(
            f"o{i:02d}",
            rng.choice(["picking", "picking", "processing"]),
            order_lines=[line("bolt", rng.randint(0, 3))],
            picking_tasks=[
                task(
                    f"t{i % 26}",
                    rng.randint(2, 6),
                    status=rng.choice(
                        ["pending", "pending", "assigned", "in_progress", "cancelled"]
                    ),
                    assigned_to=rng.choice(workers),
                    location_id=rng.choice("AAAAB"),
                )
            ],
        )
        for i in range(30)
    ]
    requests = [
        make_request(
            i,
            requested_at=when(minutes=rng.randrange(200)),
            kind=rng.choice(
                [
                    "assign",
                    "start",
                    "start",
                    "complete",
                    "complete",
                    "complete",
                    "set_status",
                ]
            ),
            task_id=rng.choice([None, *[f"t{n}" for n in range(27)]]),
            user_name=rng.choice(workers),
            assigned_to=rng.choice([None, "", *workers]),
            quantity_picked=rng.choice([None, *range(-1, 8)]),
            order_id=f"o{rng.randrange(31):02d}",
            new_status=rng.choice([None, "cancelled", *STATUS_SEQUENCE[3:7]]),
        )
        for i in range(900)
    ]
    confirm_fields = {
        "kind": "set_status",
        "order_id": "ORD-20240115-00000400",
        "new_status": "confirmed",
    }
    requests += [
        make_request(1023, **confirm_fields),
        create(1024, [("bolt", 1)]),
        make_request(1025, **confirm_fields),
    ]
    movements = [
        movement(
            i,
            rng.choice(["stock_in", "stock_out"]),
            4,
            requested_at=when(minutes=5 * i),
        )
        for i in range(40)
    ]
    return write_tables(
        tmp_path,
        customer_orders=orders,
        order_requests=requests,
        movement_requests=movements,
        stock_levels=stock(("bolt", "A", 6)),
        item_catalog=[item("bolt")],
        storage_locations=[location("A"), location("B", is_active=False)],
    )


def test_intake_reports_first_reject_reason_and_is_idempotent(spark, tmp_path):
    requests = [
        create(1, [("bolt", 2), ("nut", 3)]),
        create(2, None, priority="asap"),
        create(3, []),
        create(4, [("bolt", 1), None], customer_id=None),
        create(5, [("bolt", 0)]),
        create(6, [("ghost", 1)], customer_id="gone"),
        create(7, [("ghost", 1), ("ghost", 1)]),
        create(8, [("bolt", 1), ("bolt", 2)]),
    ]
    existing_orders = [
        order("o1", "pending"),
        order("o2", "pending", customer_id="gone", customer_active=False),
    ]
    input_dir = write_tables(
        tmp_path,
        order_requests=requests,
        customer_orders=existing_orders,
        item_catalog=[item("bolt"), item("nut")],
    )
    output = tmp_path / "out"
    jobs.order_intake(spark, input_dir, output=output)
    reasons = index_by(
        jobs.order_intake(spark, input_dir, output=output),
        "request_id",
        "reject_reason",
    )

    assert [reasons[i] for i in range(1, 9)] == [
        None,
        "invalid_priority",
        "no_lines",
        "invalid_line",
        "invalid_line",
        "unknown_customer",
        "unknown_item",
        "repeated_item",
    ]
    created_orders = index_by(
        stored(spark, output, "orders"), "order_id", "priority", "total_value"
    )
    assert created_orders == {"ORD-20240115-00000001": ("normal", Decimal("12.50"))}
    assert index_by(stored(spark, output, "order_lines"), "item_id", "total_price") == {
        "bolt": 5,
        "nut": Decimal("7.50"),
    }
    assert index_by(
        stored(spark, output, "status_history"), "from_status", "to_status"
    ) == {"": "pending"}
    assert len(stored(spark, output, "rejected_requests")) == 7


def test_status_replay_handles_request_count_above_max_list_length(spark, tmp_path):
    rng = random.Random(5)
    status = "pending"
    expected = {}
    new_statuses = rng.choices(
        ["pending", *STATUS_SEQUENCE[1:]],
        weights=[600] + [1] * 7,
        k=4 * MAX_LIST_LENGTH,
    )
    for request_id, new_status in enumerate(new_statuses):
        previous_status = status
        status = (
            new_status
            if new_status in loops.ALLOWED_TRANSITIONS.get(status, ())
            else status
        )
        expected[request_id] = (previous_status, status)
    requests = [
        make_request(i, kind="set_status", order_id="hot", new_status=new_status)
        for i, new_status in enumerate(new_statuses)
    ]
    input_dir = write_tables(
        tmp_path, order_requests=requests, customer_orders=[order("hot", "pending")]
    )

    result = jobs.order_status_replay(spark, input_dir, output=tmp_path / "out")
    assert status == "returned"
    assert index_by(result, "request_id", "status_before", "status_after") == expected
    (updated,) = stored(spark, tmp_path / "out", "customer_orders")
    assert [entry["from_status"] for entry in updated["status_history"]] + [
        updated["status"]
    ] == list(STATUS_SEQUENCE)
    assert updated["shipped_date"] == updated["status_history"][4]["changed_at"]


def test_allocation_prefers_highest_stock_locations_and_rejects_orders_with_shortages(
    spark, tmp_path
):
    orders = [
        order("fits", "processing", order_lines=[line("bolt", 17), line("nut", 0)]),
        order("exact", "processing", order_lines=[line("bolt", 8)]),
        order("short", "processing", order_lines=[line("bolt", 1), line("nut", 1)]),
        order("waits", "confirmed", order_lines=[line("bolt", 1)]),
    ]
    stock_levels = stock(
        ("bolt", "C", 8),
        ("bolt", "B", 8),
        ("bolt", "A", 3),
        ("bolt", "D", -9),
        ("nut", "A", 0),
    )
    input_dir = write_tables(
        tmp_path, customer_orders=orders, stock_levels=stock_levels
    )
    output = tmp_path / "out"
    picks = collect_rows(jobs.picking_allocation(spark, input_dir, output=output))

    assert sorted(
        (p["order_id"], p["pick_no"], p["location_id"], p["quantity_to_pick"])
        for p in picks
    ) == [
        ("exact", 1, "B", 8),
        ("fits", 1, "B", 8),
        ("fits", 2, "C", 8),
        ("fits", 3, "A", 1),
    ]
    order_states = {
        o["order_id"]: (o["status"], len(o["picking_tasks"]), len(o["status_history"]))
        for o in stored(spark, output, "customer_orders")
    }
    assert order_states == {
        "fits": ("picking", 3, 1),
        "exact": ("picking", 1, 1),
        "short": ("processing", 0, 0),
        "waits": ("confirmed", 0, 0),
    }
    assert index_by(stored(spark, output, "refused_orders"), "order_id", "item_id") == {
        "short": "nut"
    }


def test_task_replay_writes_picks_stock_outs_and_rejections(spark, tmp_path):
    steps = [
        {"kind": "start"},
        {"kind": "assign", "assigned_to": ""},
        {"kind": "assign", "assigned_to": "sam"},
        {"kind": "start", "user_name": "kim"},
        {"kind": "start"},
        {"kind": "complete", "quantity_picked": 6},
        {"kind": "complete", "quantity_picked": 4},
        {"kind": "complete", "quantity_picked": 1},
        {"kind": "start", "task_id": "lost"},
    ]
    requests = [make_request(i, task_id="t") | step for i, step in enumerate(steps)]
    orders = [
        order(
            "o",
            "picking",
            order_lines=[line("bolt", 9, picked_quantity=2)],
            picking_tasks=[task("t", 5)],
        )
    ]
    input_dir = write_tables(tmp_path, order_requests=requests, customer_orders=orders)
    output = tmp_path / "out"

    result = jobs.picking_task_replay(spark, input_dir, output=output)
    assert index_by(
        result, "task_id", "status", "quantity_picked", "refused_count"
    ) == {"t": ("completed", 4, 5)}
    assert index_by(
        stored(spark, output, "refused_requests"), "request_id", "outcome"
    ) == {
        0: "wrong_status",
        1: "no_worker",
        3: "wrong_worker",
        5: "invalid_quantity",
        7: "wrong_status",
        8: "unknown_task",
    }
    (updated,) = stored(spark, output, "customer_orders")
    assert (
        updated["order_lines"][0]["picked_quantity"],
        updated["picking_tasks"][0]["assigned_to"],
    ) == (6, "sam")
    assert index_by(
        stored(spark, output, "stock_out_requests"), "request_id", "action", "quantity"
    ) == {6: ("stock_out", 4)}


def test_task_replay_handles_duplicate_task_ids_and_repeated_attempts(
    spark, busy_floor
):
    assert_same_rows(
        jobs.picking_task_replay(spark, busy_floor),
        run_sql(busy_floor, orders_sql.PICKING_TASK_REPLAY),
    )


@pytest.fixture
def contended_floor(tmp_path):
    """Orders of several scarce items that ask again and again, and are often cancelled before their last pick."""
    rng = random.Random(4)
    item_ids = ["bolt", "nut", "pin", "rod", "cog", "axle"]
    steps = []
    orders = [order(f"o{i}", "processing") for i in range(60)]
    for order_idx, order_row in enumerate(orders):
        lines = [
            line(item_id, rng.randint(0, 6))
            for item_id in rng.sample(item_ids, rng.randrange(4))
        ]
        order_row["order_lines"] = [
            entry | {"picked_quantity": rng.choice([0, 9, 9])} for entry in lines
        ]
        order_steps = [
            {"kind": rng.choice(["allocate"] * 9 + ["create"])} for _ in range(3)
        ]
        for pick_key in [
            {"item_id": entry["item_id"], "pick_no": pick_no}
            for entry in lines
            for pick_no in (1, 2)
        ]:
            order_steps += [
                {"kind": kind, "assigned_to": "sam", **pick_key}
                for kind in ("assign", "start")
            ]
            order_steps += [
                {"kind": "complete", "quantity_picked": quantity, **pick_key}
                for quantity in (4, 2, 0)
            ]
        order_steps.insert(
            rng.randrange(2 * len(order_steps)),
            {"kind": "set_status", "new_status": "cancelled"},
        )
        for step_idx, step in enumerate(order_steps):
            steps.append(
                {
                    "order_id": order_row["order_id"],
                    "requested_at": when(minutes=9 * order_idx + 2 * step_idx),
                    **step,
                }
            )
    restock_fields = {"action": "stock_in", "quantity": 3}
    return write_tables(
        tmp_path,
        customer_orders=orders,
        order_requests=[make_request(0, kind="allocate", order_id="o9")],
        order_followups=[make_request(i - 50, **step) for i, step in enumerate(steps)],
        movement_requests=[
            movement(400 * i, **restock_fields, item_id=rng.choice(item_ids))
            for i in range(0, 80, 3)
        ],
        stock_levels=stock(
            *[
                (item_id, location_id, rng.randint(-1, 2))
                for item_id in item_ids
                for location_id in "ABC"
            ]
        ),
        item_catalog=[
            item(item_id, is_active=item_id != "axle") for item_id in item_ids
        ],
        storage_locations=[
            location(location_id, is_active=location_id != "C") for location_id in "ABC"
        ],
    )


@pytest.mark.parametrize("tables", ["busy_floor", "contended_floor", "data_dir"])
def test_fulfilment_matches_sequential_reference(
    spark, tmp_path, request, monkeypatch, tables
):
    input_dir = request.getfixturevalue(tables)
    output = tmp_path / "out"
    original_play = fulfilment._play
    row_counts = []
    monkeypatch.setattr(
        fulfilment,
        "_play",
        lambda df, pass_no: row_counts.append(df.count()) or original_play(df, pass_no),
    )
    expected = loops.Warehouse(input_dir)
    result = collect_rows(jobs.order_fulfilment_replay(spark, input_dir, output=output))

    assert len(result) == len(expected.history)
    assert tables != "data_dir" or sum(row_counts) < 3 * row_counts[0]
    assert {(*row.values(),)[:2]: (*row.values(),)[2:] for row in result} == {
        key: (outcome == "applied", *effects)
        for key, (outcome, *effects) in expected.history.items()
    }
    reasons = {
        (r["source_log"], r["request_id"]): r["outcome"]
        for r in stored(spark, output, "refused_requests")
    }
    assert reasons == {
        key: outcome
        for key, (outcome, *_) in expected.history.items()
        if outcome != "applied"
    }
    assert {"insufficient_stock", "order_not_in_picking"} <= {*reasons.values()}
    get_transition = itemgetter("source_log", "request_id", "order_id", "to_status")
    assert sorted(
        map(get_transition, stored(spark, output, "status_history"))
    ) == sorted(expected.steps)
    legs = stored(spark, output, "movements")
    assert {
        (r["source_log"], r["request_id"]): r["new_quantity"]
        for r in legs
        if r["leg"] == 1
    } == {
        key: balance
        for key, (_, _, balance, _) in expected.history.items()
        if balance is not None
    }
    assert all(
        r["reference_id"] in expected.orders
        for r in legs
        if r["source_log"] != "movement_requests"
    )
    assert len(stored(spark, output, "picking_tasks")) == sum(
        len(o["picking_tasks"]) for o in expected.orders.values()
    )
    levels = {
        (row["item_id"], row["location_id"]): row["quantity"]
        for row in stored(spark, output, "stock_levels")
    }
    assert levels == dict(expected.balances)
    final_orders = stored(spark, output, "customer_orders")
    assert len(final_orders) == len(expected.orders)
    for final_order in final_orders:
        for column in ("status", "order_lines", "picking_tasks"):
            assert (
                final_order[column] == expected.orders[final_order["order_id"]][column]
            )


def test_fulfilment_packs_new_order_and_rejects_final_pick_after_cancellation(
    spark, tmp_path
):
    def make_pick_steps(pick_no, quantity):
        pick_fields = {
            "item_id": "bolt",
            "pick_no": pick_no,
            "assigned_to": "sam",
            "quantity_picked": quantity,
        }
        return [
            {"kind": kind, **pick_fields} for kind in ("assign", "start", "complete")
        ]

    def make_status_steps(*statuses):
        return [{"kind": "set_status", "new_status": status} for status in statuses]

    allocation_steps = [
        *make_status_steps("confirmed", "processing"),
        {"kind": "allocate"},
    ]
    steps = {
        1: [
            *allocation_steps,
            *make_pick_steps(2, 1),
            *make_status_steps("cancelled"),
            *make_pick_steps(1, 5),
        ],
        2: [
            *make_pick_steps(1, 5)[:1],
            *allocation_steps,
            *make_pick_steps(1, 5),
            *make_pick_steps(2, 2),
            *make_status_steps("shipped"),
        ],
        3: allocation_steps,
    }
    input_dir = write_tables(
        tmp_path,
        customer_orders=[order("known customer", "delivered")],
        order_requests=[
            create(1, [("bolt", 6)]),
            create(2, [("bolt", 7)]),
            create(3, [("bolt", 10)]),
        ],
        order_followups=[
            make_request(
                100 * create_request_id + i, create_request_id=create_request_id, **step
            )
            for create_request_id, order_steps in steps.items()
            for i, step in enumerate(order_steps)
        ],
        movement_requests=[],
        stock_levels=stock(("bolt", "A", 5), ("bolt", "B", 4)),
        item_catalog=[item("bolt")],
        storage_locations=[location("A"), location("B")],
    )
    history = collect_rows(
        jobs.order_fulfilment_replay(spark, input_dir, output=tmp_path / "out")
    )
    reasons = index_by(
        stored(spark, tmp_path / "out", "refused_requests"), "request_id", "outcome"
    )
    assert reasons == {
        109: "order_not_in_picking",
        200: "unknown_task",
        302: "insufficient_stock",
    }
    assert [
        row["request_id"] for row in history if row["status_after"] == "packed"
    ] == [209]
    assert index_by(
        stored(spark, tmp_path / "out", "stock_levels"), "location_id", "quantity"
    ) == {"A": 0, "B": 1}


def test_allocation_accounts_for_prior_movements_and_picks(spark, tmp_path):
    def make_allocation_request(request_id, order_id):
        return make_request(request_id, kind="allocate", order_id=order_id)

    pick_fields = {
        "order_id": "first",
        "item_id": "bolt",
        "pick_no": 1,
        "assigned_to": "sam",
        "quantity_picked": 8,
    }
    pick_requests = [
        make_request(30 + i, kind=kind, **pick_fields)
        for i, kind in enumerate(("assign", "start", "complete"))
    ]
    quantities = {"first": 8, "second": 6, "third": 3}
    input_dir = write_tables(
        tmp_path,
        customer_orders=[
            order(order_id, "processing", order_lines=[line("bolt", quantity)])
            for order_id, quantity in quantities.items()
        ],
        order_requests=[],
        order_followups=[
            *map(
                make_allocation_request,
                (10, 20, 40, 60),
                ("first", "first", "second", "third"),
            ),
            *pick_requests,
        ],
        movement_requests=[
            movement(20, "stock_in", 10, location_id="B"),
            movement(50, "stock_out", 5),
        ],
        stock_levels=stock(("bolt", "A", 5)),
        item_catalog=[item("bolt")],
        storage_locations=[location("A"), location("B")],
    )
    jobs.order_fulfilment_replay(spark, input_dir, output=tmp_path / "out")
    history = stored(spark, tmp_path / "out", "history")
    outcomes = index_by(
        [row for row in history if row["kind"] == "allocate"], "request_id", "outcome"
    )
    assert outcomes == {
        10: "insufficient_stock",
        20: "applied",
        40: "applied",
        60: "insufficient_stock",
    }
    tasks = {
        final_order["order_id"]: {
            task["location_id"]: task["quantity_to_pick"]
            for task in final_order["picking_tasks"]
        }
        for final_order in stored(spark, tmp_path / "out", "customer_orders")
    }
    assert tasks == {"first": {"B": 8}, "second": {"A": 5, "B": 1}, "third": {}}


def test_audit_and_documents_sort_status_history_by_timestamp_then_array_index(
    spark, tmp_path
):
    transitions = [
        ("confirmed", "packed", 5),
        ("", "pending", 0),
        ("pending", "confirmed", 0),
        ("picking", "cancelled", 9),
    ]
    history = [
        {
            "from_status": from_status,
            "to_status": to_status,
            "changed_by": "sam",
            "changed_at": when(hours=hours),
        }
        for from_status, to_status, hours in transitions
    ]
    orders = [
        order("odd", "cancelled", status_history=history),
        order("bare", "pending"),
    ]
    input_dir = write_tables(tmp_path, customer_orders=orders, item_catalog=[])
    violations = index_by(
        jobs.order_rule_violations(spark, input_dir), "rule_name", "violations"
    )
    assert violations == {"illegal_step": 1, "history_gap": 1}
    documents = index_by(
        jobs.customer_order_documents(spark, input_dir),
        "order_id",
        "recency_no",
        "line_details",
        "status_trail",
    )
    assert documents == {
        "bare": (1, [], []),
        "odd": (2, [], ["cancelled", "packed", "confirmed", "pending"]),
    }


def test_search_matches_literal_terms_across_fields(spark, tmp_path):
    orders = [
        order("a", "pending", notes="100% FRAGILE", customer_name="Müller Trading"),
        order("b", "pending", notes="100 x fragile", customer_name="Müller Trading"),
        order("c", "pending", notes="100% fragile", customer_name="Muller Trading"),
        order("d", "shipped", notes="100% für müller", total_value=Decimal(99)),
    ]
    input_dir = write_tables(tmp_path, customer_orders=orders)
    assert index_by(
        jobs.order_search(spark, input_dir, search="100% MÜLLER"), "order_id", "rank_no"
    ) == {"d": 1, "a": 2}
    shipped_df = jobs.order_search(
        spark, input_dir, search="", filters={"status": ["shipped"]}
    )
    assert index_by(shipped_df, "order_id", "rank_no") == {"d": 1}


def test_worker_sees_only_own_and_pending_worklists(spark, busy_floor):
    workers = {
        row["worker"]
        for row in collect_rows(
            jobs.picking_worklists(spark, busy_floor, visible_to="kim")
        )
    }
    assert workers == {"", "kim"}
