"""Shipment tracking status and carrier performance metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_remove,
    avg,
    col,
    count,
    count_if,
    lit,
    replace,
    size,
    struct,
    transform,
)

from stockyard.functions import clock, stats
from stockyard.functions.text import null_if_empty

IN_TRANSIT_STATUSES = ("picked_up", "in_transit", "out_for_delivery")


def delivery_days() -> Column:
    return clock.whole_days_between("shipped_date", "actual_delivery_date")


def get_tracking_status(shipments: DataFrame) -> DataFrame:
    attempts = transform(
        "delivery_attempts",
        lambda attempt, i: struct(
            attempt.attempt_number, i, attempt.outcome.alias("outcome")
        ),
    )
    tracking_url = replace(
        null_if_empty("tracking_url_template"),
        lit("{tracking_number}"),
        null_if_empty("tracking_number"),
    )
    return shipments.select(
        "shipment_id",
        (col("status") == "delivered").alias("is_delivered"),
        col("status").isin(*IN_TRANSIT_STATUSES).alias("is_in_transit"),
        delivery_days().alias("delivery_days"),
        tracking_url.alias("tracking_url"),
        size("delivery_attempts").alias("attempt_count"),
        array_max(attempts).outcome.alias("last_outcome"),
    )


def compute_carrier_performance(shipments: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute success rate, delivery time, late deliveries and cost per carrier and service level."""
    delivered_count = count_if(col("status") == "delivered")
    failed_attempts = size(array_remove("delivery_attempts.outcome", "successful"))
    return (
        shipments.join(orders.select("order_id", "required_date"), "order_id", "left")
        .groupBy("carrier_code", "priority")
        .agg(
            count("*").alias("shipment_count"),
            delivered_count.alias("delivered_count"),
            stats.percent(delivered_count, count("*")).alias("success_rate"),
            avg(delivery_days()).alias("avg_delivery_days"),
            F.sum(failed_attempts).alias("failed_attempts"),
            count_if(col("actual_delivery_date") > col("required_date")).alias(
                "late_count"
            ),
            stats.to_money(F.sum("shipping_cost")).alias("shipping_cost"),
        )
    )
