"""Content-based routing of records to stores, regardless of their source topic."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from stockyard.functions.classify import first_matching_label
from stockyard.functions.evaluation import evaluate_once
from stockyard.functions.payload import field, is_valid_record, parse_records
from stockyard.operators.events import POSITION_COLUMNS

# The record types that each store accepts.
RECORD_TYPES_BY_STORE = {
    "timeseries": ("metrics", "performance"),
    "search": ("logs", "alerts"),
    "warehouse": ("alerts", "events", "aggregated", "performance"),
}

_ROUTING_KEYS = (
    "metric_name",
    "measurement",
    "event_type",
    "severity",
    "data_type",
    "source",
    "level",
    "message",
    "alert",
)


def route(messages: DataFrame, extra_keys: Iterable[str] = ()) -> DataFrame:
    """Parse messages, including any `extra_keys` needed downstream, and add `record_type` and one column per store.

    Each store column holds the record's target in that store, or null if it is not routed there. All of these columns
    are null for a malformed payload.
    """
    record_type = col("record_type")
    targets = {
        "timeseries": lit("points"),
        "search": _search_index(),
        "warehouse": _warehouse_table(record_type),
    }
    return (
        parse_records(messages, "payload", (*_ROUTING_KEYS, *extra_keys))
        .withColumn(
            "record_type", evaluate_once(when(is_valid_record(), _record_type()))
        )
        .withColumns(
            {
                store: when(record_type.isin(*types), targets[store])
                for store, types in RECORD_TYPES_BY_STORE.items()
            }
        )
    )


def deliveries(routed_records: DataFrame) -> DataFrame:
    """Unpivot routed records into one row per record and destination store."""
    return routed_records.unpivot(
        [*POSITION_COLUMNS, "record_type"], [*RECORD_TYPES_BY_STORE], "store", "target"
    ).filter("target IS NOT NULL")


def _field_contains(key: str, substring: str) -> Column:
    return field(key).text.rlike(f"(?i){substring}")


def _field_is_in(key: str, *values: str) -> Column:
    return field(key).text.rlike(rf"(?i)\A(?:{'|'.join(values)})\z")


def _record_type() -> Column:
    type_rules = {
        "metrics": field("metric_name").is_present | field("measurement").is_present,
        "alerts": _field_contains("event_type", "alert") | field("severity").is_set,
        "aggregated": _field_contains("data_type", "aggregated"),
        "performance": _field_contains("source", "performance"),
        "logs": field("level").is_set | field("message").is_set,
    }
    return first_matching_label(type_rules, "events")


def _search_index() -> Column:
    is_error = _field_is_in("level", "error", "critical")
    index_rules = {
        "alerts": _field_is_in("event_type", "alert")
        | is_error
        | field("alert").is_present,
        "audit": _field_is_in("event_type", "audit")
        | _field_contains("source", "audit"),
    }
    return first_matching_label(index_rules, "logs")


def _warehouse_table(record_type: Column) -> Column:
    table_rules = {
        "alert_events": record_type == "alerts",
        "performance_metrics": _field_contains("event_type", "metric"),
        "inventory_metrics": record_type == "aggregated",
    }
    return first_matching_label(table_rules, "raw_events")
