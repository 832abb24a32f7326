"""Builders for input table rows, with defaults so that each test sets only the relevant columns."""

import json
from decimal import Decimal

from tests.support import MONDAY, when

_EVENT_STRING_COLUMNS = """event_id source correlation_id user_id session_id warehouse_zone item_category order_id order_status
    customer_id shipment_id carrier tracking_number destination_country""".split()


def message(offset_no, payload, **columns):
    serialized_payload = json.dumps(payload) if isinstance(payload, dict) else payload
    return {
        "topic": "inventory",
        "partition_no": 0,
        "offset_no": offset_no,
        "broker_time": MONDAY,
        "payload": serialized_payload,
    } | columns


def make_inventory_payload(**fields):
    return {
        "item_id": "bolt",
        "action": "stock_in",
        "quantity": 5,
        "timestamp": MONDAY.isoformat(),
    } | fields


def make_event(offset_no, **columns):
    return {
        **dict.fromkeys(_EVENT_STRING_COLUMNS, ""),
        "event_time": MONDAY,
        "event_type": "inventory",
        "topic": "inventory",
        "partition_no": 0,
        "offset_no": offset_no,
        "item_id": "bolt",
        "action": "stock_in",
        "quantity": 1,
        "location_id": "A",
        "order_value": Decimal(0),
        "raw_data": "{}",
    } | columns


def item(item_id, **columns):
    return {
        "item_id": item_id,
        "item_name": item_id.title(),
        "category": "Tools",
        "supplier_id": 1,
        "supplier_name": "Supplier",
        "supplier_country": "Inland",
        "supplier_active": True,
        "unit_cost": Decimal(1),
        "weight": Decimal(1),
        "dimensions": "",
        "is_perishable": False,
        "is_high_value": False,
        "reorder_point": 10,
        "max_stock_level": 500,
        "is_active": True,
    } | columns


def location(location_id, **columns):
    return {
        "location_id": location_id,
        "warehouse_zone": "Z",
        "location_type": "storage",
        "capacity": 1000,
        "current_utilization": 0,
        "temperature_controlled": False,
        "automated": False,
        "is_active": True,
    } | columns


def stock(*stock_levels):
    """Build stock rows from (item_id, location_id, quantity) tuples."""
    return [
        {
            "stock_id": i,
            "item_id": item_id,
            "location_id": location_id,
            "quantity": quantity,
            "last_updated": when(days=-9),
        }
        for i, (item_id, location_id, quantity) in enumerate(stock_levels)
    ]


def make_request(request_id, **columns):
    return {
        "request_id": request_id,
        "requested_at": when(seconds=request_id),
        "user_name": "sam",
    } | columns


def movement(request_id, action, quantity, **columns):
    return (
        make_request(
            request_id,
            action=action,
            quantity=quantity,
            item_id="bolt",
            location_id="A",
        )
        | columns
    )


def order(order_id, status, **columns):
    return {
        "order_id": order_id,
        "customer_id": "acme",
        "customer_name": "Acme",
        "customer_country": "Inland",
        "customer_active": True,
        "status": status,
        "priority": "normal",
        "created_at": when(days=-1),
        "total_value": Decimal(10),
        "currency": "USD",
        "notes": "",
        "order_lines": [],
        "picking_tasks": [],
        "status_history": [],
    } | columns


def line(item_id, quantity, **columns):
    return {
        "item_id": item_id,
        "quantity": quantity,
        "unit_price": Decimal(2),
        "picked_quantity": 0,
        "packed_quantity": 0,
    } | columns


def task(task_id, quantity_to_pick, **columns):
    return {
        "task_id": task_id,
        "item_id": "bolt",
        "location_id": "A",
        "quantity_to_pick": quantity_to_pick,
        "quantity_picked": 0,
        "status": "pending",
        "assigned_to": "",
        "created_at": when(days=-1),
    } | columns


def make_alert_action(action_id, action, **columns):
    return {
        "action_id": action_id,
        "acted_at": when(minutes=action_id),
        "alert_id": "leak",
        "action": action,
    } | columns


def make_document(doc_id, **columns):
    return {"doc_id": str(doc_id), "index_name": "logs", "logged_at": MONDAY} | columns


def make_shipment(shipment_id, **columns):
    return {
        "shipment_id": shipment_id,
        "order_id": "o",
        "carrier_code": "FAST",
        "priority": "standard",
        "status": "in_transit",
        "tracking_url_template": "",
        "tracking_number": shipment_id,
        "shipping_cost": Decimal(4),
        "shipped_date": MONDAY,
        "delivery_attempts": [],
    } | columns


def make_metric_point(field_value, **columns):
    series = {
        "bucket_name": "metrics",
        "measurement": "inventory_throughput",
        "field_name": "total_transactions",
    }
    return series | {"point_time": MONDAY, "field_value": field_value} | columns
