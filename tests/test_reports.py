"""Tests for report and listing jobs, using a small dataset with hand-calculated expected values."""

import json
from datetime import date
from decimal import Decimal

import pytest

from stockyard.catalog import JOBS
from tests.builders import (
    make_alert_action,
    make_document,
    make_event,
    make_inventory_payload,
    item,
    line,
    location,
    message,
    order,
    make_metric_point,
    make_shipment,
    stock,
    task,
)
from tests.support import MONDAY, index_by, collect_rows, when, write_tables


def moved(offset_no, action, quantity, raw_data, **overrides):
    defaults = {
        "warehouse_zone": "Z",
        "item_category": "Tools",
        "raw_data": json.dumps(raw_data),
    }
    return make_event(
        offset_no, action=action, quantity=quantity, **defaults | overrides
    )


def make_order_event(offset_no, order_id, status, value):
    order_fields = {
        "order_id": order_id,
        "order_status": status,
        "order_value": Decimal(value),
    }
    return make_event(
        offset_no,
        topic="orders",
        event_type="order",
        warehouse_zone="Z",
        **order_fields
    )


RECEIPT = moved(
    1,
    "stock_in",
    10,
    {"anomaly_score": 0.7, "processing_time_ms": 5},
    correlation_id="c",
)
EVENTS = [
    RECEIPT,
    RECEIPT,
    moved(
        2,
        "stock_out",
        -4,
        {"anomaly_score": 0.71, "processing_time_ms": 5.1},
        correlation_id="c",
    ),
    moved(
        3, "picked", 10, {"status": "error"}, event_time=when(hours=1), location_id="B"
    ),
    moved(
        4,
        "transfer",
        1,
        {},
        event_time=when(days=-1),
        item_id="nut",
        warehouse_zone="Y",
        item_category="Food",
    ),
    make_order_event(1, "late", "pending", 10),
    make_order_event(2, "late", "delivered", 30),
    make_order_event(3, "back", "cancelled", 20),
]
STATUS_HISTORY = [
    {
        "from_status": old,
        "to_status": new,
        "changed_by": "sam",
        "changed_at": when(hours=hours),
    }
    for old, new, hours in [("pending", "confirmed", 1), ("", "pending", 0)]
]
ORDERS = [
    order(
        "late",
        "picking",
        required_date=when(hours=-47),
        order_lines=[
            line("bolt", 5, picked_quantity=5),
            line("ghost", 2, picked_quantity=1),
        ],
        picking_tasks=[
            task("t1", 5, status="completed"),
            task("t2", 2, item_id="ghost"),
        ],
        status_history=STATUS_HISTORY,
    ),
    order(
        "due now",
        "pending",
        required_date=MONDAY,
        priority="urgent",
        order_lines=[line("bolt", 28)],
    ),
    order(
        "back",
        "returned",
        required_date=when(days=-3),
        customer_id="zed",
        customer_name="Zed",
    ),
    order(
        "done",
        "delivered",
        required_date=when(days=-3),
        total_value=Decimal(31),
        created_at=MONDAY,
    ),
]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    alert_fields = {"alert_type": "leak", "severity": "error"}
    input_dir = write_tables(
        tmp_path_factory.mktemp("business"),
        raw_events=EVENTS,
        customer_orders=ORDERS,
        shipments=[
            make_shipment(
                "s1",
                created_at=MONDAY,
                status="delivered",
                actual_delivery_date=when(hours=71),
            ),
            make_shipment("s2", created_at=MONDAY),
        ],
        item_catalog=[
            item("bolt", reorder_point=28),
            item("nut", reorder_point=2),
            item("old", is_active=False),
        ],
        storage_locations=[location("A"), location("B")],
        stock_levels=stock(("bolt", "B", 8), ("bolt", "A", 20), ("nut", "nowhere", 3)),
        topic_messages=[
            message(1, make_inventory_payload(action="stock_out", quantity=39)),
            message(2, make_inventory_payload(action="count")),
            message(
                1,
                {
                    "data_type": "Aggregated",
                    "total_transactions": "7.9",
                    "success_rate": 0.5,
                },
                topic="metrics",
            ),
            message(
                2,
                {"event_type": "metric", "name": "lag", "source": "dock", "value": "3"},
                topic="metrics",
            ),
        ],
        log_documents=[
            make_document(1, level="ERROR", correlation_id="c", tags=["a", "a", "b"]),
            make_document(2, level="info", logged_at=when(hours=2), tags=["b"]),
        ],
        metric_points=[
            make_metric_point(
                value,
                measurement="request_duration",
                field_name="value",
                point_time=when(days=-1, seconds=offset_seconds),
            )
            for value, offset_seconds in [(100, -1), (2, 0), (2, 0), (4, 1)]
        ],
        alert_actions=[
            make_alert_action(
                1,
                "raise",
                alert_id="a",
                anomaly_score=Decimal(80),
                is_confirmed=True,
                **alert_fields
            ),
            make_alert_action(
                2, "raise", alert_id="b", anomaly_score=Decimal("79.99"), **alert_fields
            ),
            make_alert_action(3, "resolve", alert_id="b"),
        ],
    )
    return lambda job, **options: JOBS[job](spark, input_dir, **options)


def values(df):
    return sorted(tuple(row.values()) for row in collect_rows(df))


def test_daily_kpis_count_each_order_once_with_its_latest_status(run):
    assert values(run("daily_zone_kpis")) == [
        (date(2024, 1, 14), "Y", 0, 0, 0, 0, 0, 0, 0, 1, 1, 1, 1 / 24, 0, 0),
        (date(2024, 1, 15), "Z", 2, 1, 1, 0, 50, 25, 30, 3, 24, 1, 1, 100 / 6, 14 / 28),
    ]


def test_weeks_start_on_monday_and_anomaly_threshold_is_exclusive(run):
    assert values(
        run("period_performance_reports").filter("report_type = 'weekly'")
    ) == [
        ("weekly", date(2024, 1, 8), 1, 0, 0, 0, 1, 0, 3, 0, 0, 10, 0, 0, 0, 0, 0),
        ("weekly", date(2024, 1, 15), 3, 1, 1, 0, 0, 1, 1, 1, 0, 31, 2, 1, 2, 100, 50),
    ]


def test_panels_include_duplicates_and_daily_summary_weights_hours_equally(run):
    assert values(run("daily_inventory_summary"))[1] == (
        date(2024, 1, 15),
        "Z",
        "Tools",
        4,
        20,
        14,
        0.5,
        1,
    )
    assert values(run("hourly_zone_movement", start=MONDAY)) == [
        (MONDAY, "Z", 24),
        (when(hours=1), "Z", 10),
    ]
    assert values(run("hourly_action_counts", start=MONDAY, end=MONDAY))[0] == (
        MONDAY,
        "stock_in",
        2,
    )
    assert values(run("zone_category_heatmap")) == [("Y", "Food", 1), ("Z", "Tools", 4)]
    assert values(run("category_quantity_totals")) == [
        ("Food", 1, 1, 1, 1),
        ("Tools", 4, 34, 8.5, 10),
    ]
    assert values(run("inventory_zones")) == [("Y",), ("Z",)]


def test_activity_reports_deduplicate_redelivered_events(run):
    assert values(run("item_usual_locations")) == [
        ("bolt", 1, "A", 2),
        ("bolt", 2, "B", 1),
        ("nut", 1, "A", 1),
    ]
    distributions_df = run("activity_distributions").filter("dimension != 'action'")
    assert values(distributions_df) == [
        ("location", "A", 3, 75),
        ("location", "B", 1, 25),
        ("supplier", "1", 4, 100),
    ]
    latencies = index_by(
        run("processing_latency_histogram"), "upper_ms", "sample_count"
    )
    assert (latencies["5"], latencies["inf"]) == (1, 2)


def test_loads_and_counters_parse_loosely_typed_messages(run):
    aggregate_columns = ("total_transactions", "inbound_quantity", "success_rate")
    assert index_by(
        run("aggregated_records_load"), "warehouse_zone", *aggregate_columns
    ) == {"": (7, 0, 0.5)}
    metric_columns = ("metric_type", "service_name", "metric_value", "sample_count")
    assert index_by(
        run("performance_metrics_load"), "metric_name", *metric_columns
    ) == {"lag": ("gauge", "dock", 3, 1)}
    counters = index_by(run("consumer_counters"), "label", "total")
    assert counters == {"accepted": 1, "invalid_action": 1, "negative_stock_risk": 1}


def test_overdue_cutoff_is_exclusive_and_returned_orders_are_listed_as_not_open(run):
    status_counts = (1, 0, 0, 1, 0, 0, 1, 0, 1)
    priority_counts = (0, 3, 0, 1)
    assert values(run("order_statistics", as_of=MONDAY)) == [
        (4, *status_counts, *priority_counts, 25, 15.25, 1, 1)
    ]
    overdue = index_by(
        run("overdue_orders", as_of=MONDAY), "order_id", "days_overdue", "still_open"
    )
    assert overdue == {"late": (1, True), "back": (3, False)}
    assert index_by(
        run("order_search", search="acme", overdue_only=True, as_of=MONDAY),
        "order_id",
        "rank_no",
    ) == {"late": 1}


def test_order_lines_are_ranked_filtered_and_checked_against_stock(run):
    assert values(run("order_line_listing")) == [
        ("due now", "bolt", 1, "Bolt", 28, 2, 56, 0, 0, False, False),
        ("late", "bolt", 2, "Bolt", 5, 2, 10, 5, 0, True, False),
        ("late", "ghost", 3, None, 2, 2, 4, 1, 0, False, False),
    ]
    assert index_by(
        run("order_line_listing", item_id="bolt", sort=["quantity"]),
        "rank_no",
        "quantity",
    ) == {1: 5, 2: 28}
    assert index_by(
        run("order_line_listing", order_id="late"), "rank_no", "item_id"
    ) == {1: "bolt", 2: "ghost"}
    availability_df = (
        run("order_stock_availability")
        .select("order_id", "order_fully_available")
        .distinct()
    )
    assert values(availability_df) == [("due now", True), ("late", False)]
    assert index_by(run("order_packing_readiness"), "order_id", "ready_to_pack") == {
        "late": False
    }


def test_tasks_customers_and_status_changes_are_listed(run):
    assert index_by(
        run("picking_task_search", search="LATE bol"), "task_id", "status"
    ) == {"t1": "completed"}
    assert index_by(run("customer_directory"), "customer_id", "order_count") == {
        "acme": 3,
        "zed": 1,
    }
    assert index_by(run("order_status_history"), "recency_no", "to_status") == {
        1: "confirmed",
        2: "pending",
    }


def test_reorder_point_is_inclusive(run):
    stock_by_item = index_by(
        run("active_item_stock"), "item_id", "total_stock", "needs_reorder"
    )
    assert stock_by_item == {"bolt": (28, True), "nut": (3, False)}
    assert index_by(
        run("zone_stock_listing"), "line_no", "location_id", "quantity"
    ) == {1: ("A", 20), 2: ("B", 8)}
    assert values(run("active_supplier_directory", country="LAND")) == [
        (1, 1, "Supplier", "Inland", 2)
    ]


def test_log_counts_zero_fill_empty_hours_and_count_each_document_once_per_term(run):
    assert [row[-1] for row in values(run("log_hourly_histogram"))] == [1, 0, 1]
    assert index_by(
        run("log_field_top_terms", fields=["tags"]), "term", "doc_count"
    ) == {"b": 2, "a": 1}
    assert index_by(
        run("error_event_trace"), "doc_id", "event_count", "total_volume"
    ) == {"1": (2, 14)}


def test_trend_lookback_is_exactly_one_day(run):
    assert values(run("service_performance_trends", as_of=MONDAY)) == [
        (when(days=-1), "", 3, 4, 2, 2)
    ]
