"""Track the current state of each order from the order and shipment topics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from stockyard.operators.activity import EVENT_ORDER
from stockyard.operators.joins import union_by_name
from stockyard.sources.outputs import Output
from stockyard.streaming.aggregates import upsert_aggregate
from stockyard.streaming.tables import hash_partitioned_table

_ORDER_DETAILS = ("order_status", "customer_id", "order_value")
_SHIPMENT_DETAILS = ("carrier", "tracking_number")


def track_orders(
    source_df: DataFrame, output: Output, interval: str | None = None
) -> DataFrame:
    """Maintain one row per order using a stateful aggregate of constant size per order.

    Duplicate events do not affect the min and max aggregates.
    """
    is_order = col("topic") == "orders"
    is_shipment = col("topic") == "shipments"
    events_df = source_df.filter((is_order | is_shipment) & (col("order_id") != ""))
    shipments_df = (
        events_df.filter(is_shipment & (col("shipment_id") != ""))
        .select("order_id", "shipment_id")
        .distinct()
    )

    def get_latest_event(condition: Column, detail_cols: tuple[str, ...]) -> Column:
        return F.max(when(condition, struct(*EVENT_ORDER, *detail_cols)))

    latest_order = get_latest_event(is_order, _ORDER_DETAILS)
    latest_shipment = get_latest_event(is_shipment, _SHIPMENT_DETAILS)
    tracking_df = (
        union_by_name(
            events_df.select(
                "order_id", "topic", *EVENT_ORDER, *_ORDER_DETAILS, *_SHIPMENT_DETAILS
            ),
            shipments_df,
        )
        .groupBy("order_id")
        .agg(
            *[latest_order[name].alias(name) for name in _ORDER_DETAILS],
            latest_order.event_time.alias("status_time"),
            F.min(when(is_order, col("event_time"))).alias("first_order_time"),
            F.min(when(is_shipment, col("event_time"))).alias("first_shipment_time"),
            count("shipment_id").alias("shipment_count"),
            *[latest_shipment[name].alias(name) for name in _SHIPMENT_DETAILS],
        )
    )
    return upsert_aggregate(
        tracking_df,
        hash_partitioned_table(output, "order_tracking", "order_id", key=["order_id"]),
        interval,
    )
