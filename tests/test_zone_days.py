from datetime import UTC, datetime, time, timedelta
from decimal import Decimal

from stockyard.plans.warehouse import daily_zone_stock_and_costs
from tests import loops
from tests.builders import make_event, item, location, movement, make_shipment, stock
from tests.support import (
    assert_same_rows,
    load_rows,
    collect_rows,
    stored,
    when,
    write_tables,
)


def reference_daily_stock(data_dir):
    """Replay the ledger to yield opening, closing and time-weighted average stock and turnover per zone and day."""
    zone_by_location = {
        row["location_id"]: row["warehouse_zone"]
        for row in load_rows(data_dir, "storage_locations")
    }
    dates = [
        row["requested_at"].date() for row in load_rows(data_dir, "movement_requests")
    ]
    initial_stock = load_rows(data_dir, "stock_levels")
    entries = loops.replay_ledger(data_dir)
    one_day = timedelta(days=1)
    for zone in set(zone_by_location.values()):
        level = sum(
            row["quantity"]
            for row in initial_stock
            if zone_by_location.get(row["location_id"]) == zone
        )
        zone_entries = [
            entry for entry in entries if zone_by_location[entry["location_id"]] == zone
        ]
        for day in (
            min(dates) + day_offset * one_day
            for day_offset in range((max(dates) - min(dates)).days + 1)
        ):
            opening_stock = level
            avg_stock = 0
            stock_out_qty = 0
            interval_start = datetime.combine(day, time(), UTC)
            for entry in (
                entry for entry in zone_entries if entry["requested_at"].date() == day
            ):
                avg_stock += level * (
                    (entry["requested_at"] - interval_start) / one_day
                )
                stock_out_qty -= entry["quantity"] * (entry["action"] == "stock_out")
                level = level + entry["quantity"]
                interval_start = entry["requested_at"]
            avg_stock += level * (
                (datetime.combine(day + one_day, time(), UTC) - interval_start)
                / one_day
            )
            row = {
                "kpi_date": day,
                "warehouse_zone": zone,
                "opening_stock": opening_stock,
                "closing_stock": level,
            }
            yield row | {
                "avg_stock_level": avg_stock,
                "stock_turnover_rate": (
                    stock_out_qty / avg_stock if avg_stock > 0 else None
                ),
            }


def test_daily_stock_levels_match_reference(spark, data_dir):
    result_df = daily_zone_stock_and_costs(spark, data_dir).drop(
        "avg_processing_time_minutes", "shipping_costs"
    )
    assert_same_rows(result_df, reference_daily_stock(data_dir))


def test_forward_fills_stock_and_attributes_shipment_to_first_seen_zone(
    spark, tmp_path
):
    slow_event = make_event(
        1, warehouse_zone="Z", shipment_id="s", raw_data='{"processing_time_ms": 90000}'
    )
    input_dir = write_tables(
        tmp_path,
        movement_requests=[
            movement(1, "stock_out", 8, requested_at=when(hours=8)),
            movement(2, "stock_out", 99, requested_at=when(days=2)),
        ],
        stock_levels=stock(
            ("bolt", "A", 10), ("bolt", "B", -3), ("bolt", "nowhere", 7)
        ),
        item_catalog=[item("bolt")],
        storage_locations=[
            location("A"),
            location("B", warehouse_zone="Y", is_active=False),
        ],
        raw_events=[
            *(
                slow_event,
                slow_event,
                make_event(
                    2, warehouse_zone="Z", raw_data='{"processing_time_ms": 30000}'
                ),
            ),
            make_event(
                3,
                warehouse_zone="Y",
                shipment_id="s",
                raw_data='{"processing_time_ms": "5"}',
            ),
        ],
        shipments=[make_shipment("s"), make_shipment("")],
    )
    rows = collect_rows(
        daily_zone_stock_and_costs(spark, input_dir, output=tmp_path / "out")
    )
    actual = {
        (row["kpi_date"].day, row["warehouse_zone"]): (*row.values(),)[2:]
        for row in rows
    }
    assert actual == {
        (15, "Z"): (10, 2, 8.0, 1.0, 1.0, Decimal(4)),
        **{(day, "Z"): (2, 2, 2.0, 0.0, None, 0) for day in (16, 17)},
        **{(day, "Y"): (-3, -3, -3.0, None, None, 0) for day in (15, 16, 17)},
    }
    assert [
        row["year_month"]
        for row in stored(spark, tmp_path / "out", "daily_stock_and_costs")
    ] == [202401] * 6
