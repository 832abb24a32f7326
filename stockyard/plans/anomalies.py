"""Anomaly detection jobs over the stored event history: all rules at once, or a single rule with its details."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from stockyard.functions import stats
from stockyard.operators import anomalies
from stockyard.operators.events import (
    TOPIC_POSITION_COLUMNS,
    get_distinct_inventory_events,
    size,
    value,
)
from stockyard.sources.inputs import read_table, read_tables
from stockyard.sources.outputs import Output


def anomaly_detection_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    min_confidence: float | None = None,
) -> DataFrame:
    """Evaluate all eight rules on every stored event, and write its highest-confidence finding with the details."""
    items, stock_levels = read_tables(spark, data_dir, "item_catalog", "stock_levels")
    events = _events(
        spark,
        data_dir,
        "item_id",
        "location_id",
        "action",
        "event_time",
        size(),
        _total_value(),
    )
    scored = anomalies.detect_anomalies(
        anomalies.with_item_attributes(events, items, stock_levels),
        min_confidence=min_confidence,
    )
    findings_table = Output(spark, output).table("findings")
    return findings_table.replace(
        scored.select(*TOPIC_POSITION_COLUMNS, "item_id", *anomalies.DETECTION_COLUMNS)
    ).drop("details")


def volume_anomalies(
    spark: SparkSession, data_dir: str, *, threshold: float = anomalies.Z_THRESHOLD
) -> DataFrame:
    """Detect quantities that are z-score outliers relative to recent events of the same item and action."""
    events = _events(spark, data_dir, "item_id", "action", size())
    return anomalies.apply_rule(
        events, partial(anomalies.volume_rule, threshold=threshold), "item_id", "action"
    )


def after_hours_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect after-hours events whose action has rarely occurred outside business hours in recent history."""
    return anomalies.apply_rule(
        _events(spark, data_dir, "action", "event_time"),
        anomalies.after_hours_rule,
        "action",
    )


def frequency_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of the same item and action within an hour, relative to a fixed expected rate."""
    events = _events(spark, data_dir, "item_id", "action", "event_time")
    return anomalies.apply_rule(events, anomalies.frequency_rule, "item_id", "action")


def negative_stock_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect withdrawals that would take an item's estimated stock well below zero."""
    events = _events(spark, data_dir, "item_id", "action", size())
    events = anomalies.with_item_attributes(
        events, stock_levels=read_table(spark, data_dir, "stock_levels")
    )
    return anomalies.apply_rule(events, anomalies.negative_stock_rule, "item_id")


def rapid_depletion_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect withdrawals where the trailing hour's outflow is a large fraction of the item's estimated stock."""
    events = _events(spark, data_dir, "item_id", "action", "event_time", size())
    events = anomalies.with_item_attributes(
        events, stock_levels=read_table(spark, data_dir, "stock_levels")
    )
    return anomalies.apply_rule(events, anomalies.rapid_depletion_rule, "item_id")


def unusual_location_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect events at a location that is rare for the item, and list the item's three most frequent locations."""
    events = _events(spark, data_dir, "item_id", "location_id")
    return anomalies.apply_rule(
        events, anomalies.unusual_location_rule, "item_id", "location_id"
    )


def high_value_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bulk movements of high-value items outside business hours."""
    events = _events(spark, data_dir, "item_id", "event_time", size(), _total_value())
    events = anomalies.with_item_attributes(
        events, read_table(spark, data_dir, "item_catalog")
    )
    return anomalies.apply_rule(events, anomalies.high_value_rule, "item_id")


def supplier_weekend_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect weekend deliveries from suppliers that have recently delivered only on weekdays."""
    deliveries = _events(spark, data_dir, "item_id", "action", "event_time").filter(
        "action = 'stock_in'"
    )
    deliveries = anomalies.with_item_attributes(
        deliveries, read_table(spark, data_dir, "item_catalog")
    )
    return anomalies.apply_rule(deliveries, anomalies.supplier_weekend_rule, "item_id")


def quantity_iqr_outliers(
    spark: SparkSession, data_dir: str, *, fence: float = 1.5
) -> DataFrame:
    """Detect quantities outside the interquartile range (IQR) fences of recent events of the same item and action."""
    return anomalies.find_iqr_outliers(
        _events(spark, data_dir, "item_id", "action", size()), fence
    )


def frequency_baseline_anomalies(
    spark: SparkSession, data_dir: str, *, baseline_hours: int = 100
) -> DataFrame:
    """Detect hours in which an item's event count deviates from its historical hourly baseline."""
    return anomalies.find_hourly_outliers(
        _events(spark, data_dir, "item_id", "action", "event_time"), baseline_hours
    )


def _events(spark: SparkSession, data_dir: str, *columns: Column | str) -> DataFrame:
    return get_distinct_inventory_events(
        read_table(spark, data_dir, "raw_events"), *columns
    )


def _total_value() -> Column:
    return stats.to_money(value()).alias("total_value")
