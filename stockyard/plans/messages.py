"""Jobs that validate, normalize, enrich and score messages from the inventory topic."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from stockyard.operators import anomalies, processed_events, security
from stockyard.operators import inventory_messages as messages
from stockyard.operators.alert_rules import RulePack
from stockyard.operators.events import TOPIC_POSITION_COLUMNS
from stockyard.session import checkpoint
from stockyard.sources.inputs import (
    FILES_PER_BATCH,
    estimate_batch_rows,
    read_table,
    read_tables,
    stream_table,
)
from stockyard.sources.outputs import Output
from stockyard.streaming.batches import size_state_partitions
from stockyard.streaming.consumer import InventoryConsumer, publish_processed
from stockyard.streaming.health import HealthMonitor


def inventory_consumer_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Consume inventory messages: quarantine invalid ones, enrich, score and publish valid ones, and emit alerts."""
    consumer = InventoryConsumer(
        Output(spark, output), partial(read_table, spark, data_dir)
    )
    return _run_consumer(spark, data_dir, files_per_batch, consumer.run).select(
        *TOPIC_POSITION_COLUMNS,
        "item_id",
        "action",
        "event_time",
        "quantity_normalized",
        "total_value",
        "warehouse_zone",
        "volume_category",
        "urgency",
        "risk_level",
        "anomaly_detected",
        "anomaly_type",
        "confidence",
        "severity",
    )


def consumer_health_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Run the consumer, record micro-batch counts and timings, and return outcomes and delay per partition and hour."""
    sink = Output(spark, output)
    monitor = HealthMonitor(sink)
    consumer = InventoryConsumer(
        sink, partial(read_table, spark, data_dir), monitor=monitor
    )
    _run_consumer(spark, data_dir, files_per_batch, consumer.run)
    return monitor.hourly()


def anomaly_alert_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Publish alerts only: one keyed message with anomaly details for each anomalous inventory message."""
    consumer = InventoryConsumer(
        Output(spark, output), partial(read_table, spark, data_dir), alerts_only=True
    )
    events = _run_consumer(spark, data_dir, files_per_batch, consumer.run)
    return anomalies.to_alerts(events.filter("anomaly_detected"))


def processed_event_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Publish each accepted message once with all its fields, derived values and current item and location details."""
    publish = partial(
        publish_processed,
        tables=partial(read_table, spark, data_dir),
        output=Output(spark, output),
    )
    return processed_events.describe_messages(
        _run_consumer(spark, data_dir, files_per_batch, publish)
    )


def inventory_message_validation(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Validate each inventory message and quarantine rejected messages with their rejection reason."""
    is_rejected = col("reject_reason").isNotNull()
    validated = messages.validate_messages(
        read_table(spark, data_dir, "topic_messages")
    ).select(
        "topic",
        *TOPIC_POSITION_COLUMNS,
        "reject_reason",
        *[
            when(is_rejected, col(name)).alias(name)
            for name in ("broker_time", "message_key", "payload")
        ],
    )
    validated = checkpoint(validated.distinct())
    Output(spark, output).table(
        "quarantine", key=TOPIC_POSITION_COLUMNS
    ).insert_missing(messages.rejected(validated))
    return validated.select(
        *TOPIC_POSITION_COLUMNS, (~is_rejected).alias("accepted"), "reject_reason"
    )


def inventory_event_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize accepted messages into typed events with signed quantity, value, event time and business context."""
    events = _events(
        spark,
        data_dir,
        "location_id",
        "action",
        "normalized_action",
        "quantity_abs",
        "quantity_normalized",
        "quantity_direction",
        "total_value",
        "event_time",
        "time_parsed",
    )
    return messages.with_business_context(events)


def inventory_event_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each event with item and location details, and classify it by volume, value and urgency."""
    items, locations = read_tables(spark, data_dir, "item_catalog", "storage_locations")
    events = _events(
        spark,
        data_dir,
        "location_id",
        "action",
        "normalized_action",
        "quantity_abs",
        "total_value",
    )
    enriched = messages.with_location_details(
        messages.with_item_details(events, items), locations
    )
    return messages.with_classification(enriched).select(
        *TOPIC_POSITION_COLUMNS,
        "item_name",
        "category",
        "supplier_id",
        "unit_cost",
        "warehouse_zone",
        "location_type",
        "event_class",
        "volume_category",
        "value_category",
        "urgency",
    )


def inventory_risk_assessment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the risk score, risk factors and seasonal context for each event."""
    events = _events(spark, data_dir, "quantity_abs", "event_time")
    assessed = messages.with_risk(
        messages.with_item_details(events, read_table(spark, data_dir, "item_catalog"))
    )
    return assessed.select(
        *TOPIC_POSITION_COLUMNS,
        "risk_factors",
        "risk_score",
        "risk_level",
        "season",
        "seasonal_demand",
    )


def consumer_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monitoring counters for messages by outcome and anomalies by type."""
    raw_messages = read_table(spark, data_dir, "topic_messages")
    items, stock_levels = read_tables(spark, data_dir, "item_catalog", "stock_levels")
    columns = (
        "reject_reason",
        "item_id",
        "location_id",
        "action",
        "event_time",
        "quantity_abs",
        "total_value",
    )
    validated = checkpoint(
        messages.normalize(messages.validate_messages(raw_messages))
        .select(*TOPIC_POSITION_COLUMNS, *columns)
        .distinct()
    )
    return messages.compute_counters(
        validated,
        anomalies.detect_message_anomalies(
            messages.accepted(validated), items, stock_levels
        ),
    )


def user_security_report(
    spark: SparkSession,
    data_dir: str,
    *,
    rule_file: str | None = None,
    rule_name: str = "suspicious_user_activity",
) -> DataFrame:
    """Count total and after-hours stock operations, invalid messages, and audit and suspicious events per user and day."""
    suspicious_activity_rule = RulePack.load(spark, rule_file).named(rule_name)
    return security.build_daily_user_report(
        read_table(spark, data_dir, "topic_messages"), suspicious_activity_rule
    )


def _run_consumer(
    spark: SparkSession,
    data_dir: str,
    files_per_batch: int,
    run: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run a consumer on the message stream.

    The state partition count scales with the backlog to keep deduplication tasks from growing in size.
    """
    with size_state_partitions(
        spark, estimate_batch_rows(spark, data_dir, "topic_messages", files_per_batch)
    ):
        return run(stream_table(spark, data_dir, "topic_messages", files_per_batch))


def _events(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return accepted messages, normalized and deduplicated. Parsing runs first to avoid shuffling raw payloads."""
    valid_messages = messages.accepted(
        messages.validate_messages(read_table(spark, data_dir, "topic_messages"))
    )
    return (
        messages.normalize(valid_messages)
        .select(*TOPIC_POSITION_COLUMNS, "item_id", *columns)
        .distinct()
    )
