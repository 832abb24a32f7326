"""The two base views of the event history used by most reports: by topic and by event type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from stockyard.functions.payload import may_contain_any, parse_records
from stockyard.operators.redeliveries import deduplicate_stream

# A message's position in the log. Rows with the same position are duplicates of one message.
POSITION_COLUMNS = ("topic", "partition_no", "offset_no")
TOPIC_POSITION_COLUMNS = ("partition_no", "offset_no")


def deduplicate_messages(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per message, with its log position and the given columns.

    Selecting columns first keeps the shuffle small, and `distinct` drops duplicates map-side before shuffling.
    """
    return df.select(*POSITION_COLUMNS, *columns).distinct()


def filter_inventory_topic(df: DataFrame) -> DataFrame:
    """Return the rows from the inventory topic, including redeliveries."""
    return df.filter(col("topic") == "inventory")


def get_distinct_inventory_events(
    raw_events: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return the deduplicated messages from the inventory topic (the stream processor's view)."""
    events = filter_inventory_topic(raw_events).select(
        *TOPIC_POSITION_COLUMNS, *columns
    )
    return (
        deduplicate_stream(events, TOPIC_POSITION_COLUMNS)
        if events.isStreaming
        else events.distinct()
    )


def filter_inventory_event_type(raw_events: DataFrame) -> DataFrame:
    """Return all stored rows whose producer set `event_type` to "inventory" (the warehouse's view)."""
    return raw_events.filter(col("event_type") == "inventory")


def parse_raw_data(
    raw_events: DataFrame, *keys: str, only_with: str | None = None
) -> DataFrame:
    """Parse the given producer-defined fields from `raw_data`.

    If `only_with` is set, parse only the rows whose payload may contain that string.
    """
    if only_with:
        raw_events = raw_events.withColumn(
            "raw_data", when(may_contain_any("raw_data", only_with), col("raw_data"))
        )
    return parse_records(raw_events, "raw_data", keys)


def size() -> Column:
    """Return the absolute quantity moved."""
    return F.abs(col("quantity").cast("long")).alias("size")


def value() -> Column:
    """Return the absolute quantity times the unit price, or 0 if either is null."""
    abs_quantity = F.abs(col("quantity").cast("decimal(10,0)"))
    return coalesce(abs_quantity * col("unit_price"), lit(0)).alias("value")
