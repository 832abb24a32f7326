"""Processed event records: the producer's full payload plus the fields derived by the consumer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    current_timestamp,
    isnotnull,
    json_object_keys,
    sort_array,
    to_json,
    variant_get,
    when,
)

from stockyard.functions.payload import (
    JsonField,
    field,
    parse_records,
    merge_json_objects,
)
from stockyard.operators import inventory_messages as messages
from stockyard.operators.events import TOPIC_POSITION_COLUMNS

_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def enrich(events: DataFrame, items: DataFrame, locations: DataFrame) -> DataFrame:
    """Enrich normalized events with business context, item and location details, classification and risk."""
    return (
        messages.with_business_context(events)
        .transform(messages.with_item_details, items)
        .transform(messages.with_location_details, locations)
        .transform(messages.with_classification)
        .transform(messages.with_risk)
    )


def to_messages(enriched_events: DataFrame, *extra_columns: str) -> DataFrame:
    """Serialize enriched events as messages with their topic position, the item ID as `key` and a JSON `value`.

    `value` merges the original payload with the derived fields and `extra_columns`. A derived field overwrites a
    payload field of the same name. `total_value` is omitted when there is no price, and item or location details are
    omitted when the lookup has no match. A payload field of the same name is then preserved, so `processing` records
    which lookups matched.
    """
    source_columns = ("topic", *TOPIC_POSITION_COLUMNS, "broker_time", "message_key")
    lookup_flags = (
        isnotnull("item_name").alias("item_found"),
        isnotnull("warehouse_zone").alias("location_found"),
    )
    required_fields = F.struct(
        F.struct(
            *source_columns, current_timestamp().alias("processed_at"), *lookup_flags
        ).alias("processing"),
        *(
            "normalized_action",
            "quantity_abs",
            "quantity_direction",
            "quantity_normalized",
        ),
        col("event_time").alias("timestamp_parsed"),
        F.struct(
            "hour_of_day", "day_of_week", "is_business_hours", "is_weekend", "shift"
        ).alias("business_context"),
        F.struct("event_class", "volume_category", "value_category", "urgency").alias(
            "classification"
        ),
        F.struct("risk_score", "risk_level", "risk_factors").alias("risk_assessment"),
        F.struct("season", "seasonal_demand").alias("seasonal_context"),
        *extra_columns,
    )
    optional_fields = F.struct(
        "total_value",
        when(isnotnull("item_name"), F.struct(*messages.ITEM_DETAIL_COLUMNS)).alias(
            "item_details"
        ),
        when(
            isnotnull("warehouse_zone"), F.struct(*messages.LOCATION_DETAIL_COLUMNS)
        ).alias("location_details"),
    )
    record = merge_json_objects(
        col("payload"),
        serialize_json(required_fields),
        serialize_json(optional_fields, with_nulls=False),
    )
    return enriched_events.select(
        *TOPIC_POSITION_COLUMNS, col("item_id").alias("key"), record.alias("value")
    )


def serialize_json(struct: Column, with_nulls: bool = True) -> Column:
    return to_json(struct, {**_JSON_OPTIONS, "ignoreNullFields": str(not with_nulls)})


def describe_messages(published_messages: DataFrame) -> DataFrame:
    """Parse published messages as a subscriber would, returning the raw record, its JSON keys and selected fields."""

    def get_nested_field(parent_key: str, key: str) -> Column:
        return JsonField(
            variant_get(field(parent_key).value, f"$.{key}", "variant")
        ).text.alias(key)

    def get_lookup_field(table: str, key: str) -> Column:
        return when(
            get_nested_field("processing", f"{table}_found") == "true",
            get_nested_field(f"{table}_details", key),
        ).alias(key)

    keys = (
        "user_id",
        "correlation_id",
        "processing",
        "item_details",
        "location_details",
        "risk_assessment",
    )
    return parse_records(published_messages, "value", keys).select(
        *TOPIC_POSITION_COLUMNS,
        col("key").alias("message_key"),
        col("value").alias("record"),
        sort_array(array_distinct(json_object_keys("value"))).alias("record_keys"),
        *[field(key).text.alias(key) for key in ("user_id", "correlation_id")],
        get_lookup_field("item", "item_name"),
        get_lookup_field("location", "warehouse_zone"),
        get_nested_field("risk_assessment", "risk_level"),
    )
