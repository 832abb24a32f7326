"""Transform raw inventory messages into typed, enriched events. Every step supports batch and streaming input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from stockyard.functions import classify, clock
from stockyard.functions.evaluation import evaluate_once
from stockyard.functions.payload import (
    RECORD_COLUMN,
    field,
    is_valid_record,
    parse_records,
)
from stockyard.functions.text import all_of
from stockyard.operators.events import filter_inventory_topic

REQUIRED_KEYS = ("item_id", "action", "quantity", "timestamp")
TRACE_KEYS = ("event_id", "user_id", "correlation_id", "source")
NORMALIZED_ACTIONS = {"stock_in": "inbound", "stock_out": "outbound"}

ITEM_DETAIL_COLUMNS = (
    "item_name",
    "category",
    "supplier_id",
    "supplier_name",
    "unit_cost",
    "weight",
    "is_perishable",
    "is_high_value",
    "reorder_point",
    "max_stock_level",
)
LOCATION_DETAIL_COLUMNS = (
    "warehouse_zone",
    "location_type",
    "capacity",
    "temperature_controlled",
    "automated",
)


def validate_messages(messages: DataFrame, *extra_keys: str) -> DataFrame:
    """Parse the inventory topic and add `reject_reason`: the first failed check, or null for a valid message."""
    keys = (*REQUIRED_KEYS, "location_id", "unit_price", *TRACE_KEYS, *extra_keys)
    action = field("action")
    quantity = field("quantity")
    price = field("unit_price")
    reject_conditions = {
        "malformed": ~is_valid_record(),
        "missing_field": ~all_of(field(key).exists for key in REQUIRED_KEYS),
        "invalid_action": ~action.text.isin(*classify.STOCK_ACTIONS).eqNullSafe(True),
        "invalid_quantity": quantity.numeric.isNull(),
        "negative_stock_in": (action.text == "stock_in") & (quantity.numeric < 0),
        "invalid_price": price.exists & price.numeric.isNull(),
    }
    parsed = parse_records(filter_inventory_topic(messages), "payload", keys)
    return parsed.withColumn(
        "reject_reason", evaluate_once(classify.first_matching_label(reject_conditions))
    )


def accepted(validated: DataFrame) -> DataFrame:
    return validated.filter(col("reject_reason").isNull())


def rejected(validated: DataFrame) -> DataFrame:
    """Return the records to quarantine: each invalid message in its raw form, with its `reject_reason`."""
    return validated.filter(col("reject_reason").isNotNull()).select(
        "topic",
        "partition_no",
        "offset_no",
        "broker_time",
        "message_key",
        "payload",
        "reject_reason",
    )


def normalize(validated: DataFrame) -> DataFrame:
    """Replace the parsed record with typed columns.

    The action determines the sign of the quantity, regardless of the sign the producer sent. An unparseable
    timestamp falls back to the broker time, which, unlike processing time, is deterministic across replays.
    """
    action = col("action")
    abs_quantity = col("quantity_abs")
    parsed_time = col("event_time")
    is_withdrawal = action == "stock_out"
    typed = validated.withColumns(
        {
            **{
                key: field(key).text
                for key in ("item_id", "location_id", "action", *TRACE_KEYS)
            },
            "quantity_abs": F.abs(field("quantity").numeric),
            "unit_price": field("unit_price").numeric,
            "event_time": field("timestamp").lenient_time,
        }
    )
    return typed.drop(RECORD_COLUMN).withColumns(
        {
            "normalized_action": coalesce(
                classify.translate(action, NORMALIZED_ACTIONS), action
            ),
            "quantity_normalized": when(is_withdrawal, 0 - abs_quantity).otherwise(
                abs_quantity
            ),
            "quantity_direction": when(is_withdrawal, "negative").otherwise("positive"),
            "total_value": abs_quantity * col("unit_price"),
            "time_parsed": parsed_time.isNotNull(),
            "event_time": coalesce(parsed_time, col("broker_time")),
        }
    )


def with_business_context(events: DataFrame) -> DataFrame:
    return events.withColumns(
        {
            "hour_of_day": clock.utc_hour("event_time"),
            "day_of_week": clock.utc_weekday("event_time"),
            "is_weekend": clock.is_weekend("event_time"),
            "is_business_hours": clock.is_business_hours_event("event_time"),
            "shift": clock.shift("event_time"),
        }
    )


def with_item_details(events: DataFrame, items: DataFrame) -> DataFrame:
    """Left join item details onto events. Events with an unknown item get nulls."""
    return events.join(items.select("item_id", *ITEM_DETAIL_COLUMNS), "item_id", "left")


def with_location_details(events: DataFrame, locations: DataFrame) -> DataFrame:
    return events.join(
        locations.select("location_id", *LOCATION_DETAIL_COLUMNS), "location_id", "left"
    )


def with_classification(events: DataFrame) -> DataFrame:
    """Classify events by volume, value and urgency. Requires the item detail columns."""
    return events.withColumns(
        {
            "event_class": col("normalized_action"),
            "volume_category": classify.volume_category(col("quantity_abs")),
            "value_category": classify.value_category(col("total_value")),
            "urgency": classify.urgency(
                col("action"), col("is_perishable"), col("is_high_value")
            ),
        }
    )


def with_risk(events: DataFrame) -> DataFrame:
    """Add the risk score, level and factors, plus seasonal context. Requires the item detail columns."""
    factors = classify.risk_factors(
        col("is_high_value"),
        col("quantity_abs") >= classify.BULK_QUANTITY_THRESHOLD,
        clock.is_business_hours_event("event_time"),
        col("is_perishable"),
    )
    scored = events.withColumns(
        {
            "risk_factors": classify.all_matching_labels(factors),
            "risk_score": classify.risk_score(factors),
            "season": clock.season("event_time"),
        }
    )
    return scored.withColumns(
        {
            "risk_level": classify.event_risk_level(col("risk_score")),
            "seasonal_demand": classify.seasonal_demand(col("season"), col("category")),
        }
    )


def compute_counters(validated: DataFrame, scored: DataFrame) -> DataFrame:
    """Count deduplicated messages by validation outcome and their anomalies by type."""
    outcomes = validated.select(
        lit("messages_processed"), coalesce("reject_reason", lit("accepted"))
    )
    anomalies = scored.filter("anomaly_detected").select(
        lit("anomalies_detected"), "anomaly_type"
    )
    increments = outcomes.union(anomalies).toDF("counter_name", "label")
    return increments.groupBy(*increments.columns).agg(count("*").alias("total"))
