"""Event-time window aggregation that uses a watermark to keep state bounded in a long-running stream.

Unlike the other streams, this one evicts old state. The watermark is the maximum event time minus the allowed
lateness. Older events are dropped. When the watermark passes a window, it is emitted once and evicted from the state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit

from stockyard.functions import clock, stats
from stockyard.functions.classify import INBOUND_ACTIONS, OUTBOUND_ACTIONS
from stockyard.operators.activity import ALLOWED_LATENESS_MINUTES, WINDOW_MINUTES
from stockyard.operators.events import (
    TOPIC_POSITION_COLUMNS,
    filter_inventory_topic,
    size,
    value,
)
from stockyard.sources import files
from stockyard.sources.outputs import Output
from stockyard.streaming.batches import as_event_time, progress_logged, run_query


def run_final_window_totals(
    source: DataFrame,
    output: Output,
    window_minutes: Sequence[int] = WINDOW_MINUTES,
    allowed_minutes: int = ALLOWED_LATENESS_MINUTES,
    interval: str | None = None,
) -> DataFrame:
    """Append windows of the given durations to `window_totals` as they are finalized, and return all finalized windows.

    `batch_progress` records each batch's number of dropped rows, including late duplicates, and remaining state rows.
    """
    events = filter_inventory_topic(source).select(
        *TOPIC_POSITION_COLUMNS, "event_time", "action", size(), value()
    )
    # Duplicates share an event time. Including it in the key lets the watermark evict the deduplication state too.
    events = events.withWatermark("event_time", f"{allowed_minutes} minutes")
    deduplicated = events.dropDuplicates([*TOPIC_POSITION_COLUMNS, "event_time"])

    # Spark's `window` takes one duration. Using the window end as event time lets all durations share one aggregation.
    window_seconds = col("window_minutes") * clock.MINUTE
    window_end = clock.add_seconds(
        clock.floor_time("event_time", window_seconds), window_seconds
    )
    totals = (
        deduplicated.withColumn("window_minutes", explode(lit([*window_minutes])))
        .select(
            "window_minutes",
            as_event_time(window_end, "window_end", events, "event_time"),
            "action",
            "size",
            "value",
        )
        .groupBy("window_minutes", "window_end")
        .agg(
            count("*").alias("transaction_count"),
            count_if(col("action").isin(*INBOUND_ACTIONS)).alias("inbound_count"),
            count_if(col("action").isin(*OUTBOUND_ACTIONS)).alias("outbound_count"),
            F.sum("size").alias("total_volume"),
            F.max("size").alias("max_volume"),
            stats.to_money(F.sum("value")).alias("total_value"),
        )
    )
    window_start = clock.add_seconds("window_end", -window_seconds).alias(
        "window_start"
    )
    totals = totals.select("window_minutes", window_start, *totals.columns[2:])
    table_path = f"{output.path}/window_totals"
    files.make_dir(output.spark, table_path)
    with progress_logged(output):
        run_query(
            totals.writeStream.outputMode("append")
            .format("parquet")
            .option("path", table_path),
            output,
            interval,
        )
    return output.spark.read.schema(totals.schema).parquet(table_path)
