"""Aggregations over the event table for dashboard panels.

Unless stated otherwise, each function takes the output of `events.filter_inventory_event_type`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    struct,
)

from stockyard.functions import clock, stats
from stockyard.functions.payload import field
from stockyard.functions.text import null_if_empty
from stockyard.operators.events import deduplicate_messages, parse_raw_data, size

LATENCY_BOUNDS_MS = (
    5,
    10,
    25,
    50,
    75,
    100,
    250,
    500,
    750,
    1000,
    2500,
    5000,
    7500,
    10000,
)


def sum_quantity_per_zone(events: DataFrame) -> DataFrame:
    return events.groupBy("warehouse_zone").agg(F.sum("quantity").alias("total_items"))


def hourly_zone_movement(events: DataFrame) -> DataFrame:
    return events.groupBy(_hour_start(), "warehouse_zone").agg(
        F.sum(size()).alias("total_quantity")
    )


def hourly_action_counts(events: DataFrame) -> DataFrame:
    return events.groupBy(_hour_start(), "action").agg(count("*").alias("event_count"))


def count_by_zone_and_category(events: DataFrame) -> DataFrame:
    return events.groupBy("warehouse_zone", "item_category").agg(
        count("*").alias("transaction_count")
    )


def zones(events: DataFrame) -> DataFrame:
    return events.select("warehouse_zone").distinct()


def compute_category_totals(events: DataFrame) -> DataFrame:
    return events.groupBy("item_category").agg(
        count("*").alias("transactions"),
        F.sum(size()).alias("total_quantity"),
        avg(size()).alias("avg_quantity"),
        F.max(size()).alias("max_quantity"),
    )


def approx_size_percentiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate size percentiles per zone and category using a mergeable sketch.

    The relative rank error is at most 1 / `accuracy`.
    """
    aggregated = events.groupBy("warehouse_zone", "item_category").agg(
        count("*").alias("event_count"),
        percentile_approx(size(), list(stats.PERCENTILES.values()), accuracy).alias(
            "estimates"
        ),
    )
    percentile_columns = {
        name: col("estimates")[i] for i, name in enumerate(stats.PERCENTILES)
    }
    return aggregated.withColumns(percentile_columns).drop("estimates")


def approx_daily_activity(events: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate distinct items, locations and users per day and zone, with a default standard error below 1%.

    HyperLogLog sketches have a fixed size and ignore duplicates, so a streaming query does not need to keep IDs
    in state or deduplicate its input.
    """
    id_columns = {
        "approx_items": "item_id",
        "approx_locations": "location_id",
        "approx_users": "user_id",
    }
    return events.groupBy(
        clock.utc_date("event_time").alias("event_date"), "warehouse_zone"
    ).agg(
        *[
            hll_sketch_estimate(
                hll_sketch_agg(null_if_empty(column), sketch_bits)
            ).alias(name)
            for name, column in id_columns.items()
        ],
        F.max("event_time").alias("last_time"),
    )


def build_latency_histogram(
    raw_events: DataFrame, bounds: Sequence[float] = LATENCY_BOUNDS_MS
) -> DataFrame:
    """Build a cumulative histogram of processing latency per topic from raw events, counting each message once."""
    parsed = parse_raw_data(raw_events, "processing_time_ms")
    samples = deduplicate_messages(
        parsed, field("processing_time_ms").number.alias("latency")
    )
    buckets = [
        struct(
            lit(str(bound)).alias("upper_ms"),
            count_if(col("latency") <= bound).alias("sample_count"),
        )
        for bound in (*bounds, float("inf"))
    ]
    histograms = samples.groupBy("topic").agg(
        count("latency").alias("samples"), array(*buckets).alias("buckets")
    )
    return histograms.filter("samples > 0").select("topic", inline("buckets"))


def _hour_start() -> Column:
    return clock.floor_time("event_time", clock.HOUR).alias("hour_start")
