"""Batch and streaming jobs that measure inventory activity over time: totals, distributions and window statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from stockyard.operators import activity, forecast, window_stats
from stockyard.operators.activity import ALLOWED_LATENESS_MINUTES, STATISTICS_MINUTES
from stockyard.operators.events import get_distinct_inventory_events, size, value
from stockyard.session import checkpoint
from stockyard.sources.inputs import (
    FILES_PER_BATCH,
    read_table,
    read_tables,
    stream_table,
)
from stockyard.sources.outputs import Output
from stockyard.streaming import aggregates, watermarked
from stockyard.streaming.closed_windows import ClosedWindowCounts


def aggregator_snapshot_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain snapshots of the trailing 1, 5, 15 and 60 minutes for each active minute."""
    source = stream_table(spark, data_dir, "raw_events", files_per_batch)
    return aggregates.run_minute_snapshots(source, Output(spark, output))


def tumbling_window_summary_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain summaries of 1, 5, 15 and 60 minute tumbling windows, updating them when late events arrive."""
    source = stream_table(spark, data_dir, "raw_events", files_per_batch)
    return aggregates.run_tumbling_summaries(source, Output(spark, output))


def sliding_throughput_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    length_minutes: int = 5,
    slide_minutes: int = 1,
) -> DataFrame:
    """Maintain transaction counts, volumes and rates over sliding windows."""
    source = stream_table(spark, data_dir, "raw_events", files_per_batch)
    return aggregates.sliding_throughput(
        source, Output(spark, output), length_minutes, slide_minutes
    )


def approx_distinct_activity_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain approximate distinct counts of items, locations and workers per zone and day, without storing IDs."""
    source = stream_table(spark, data_dir, "raw_events", files_per_batch)
    return aggregates.run_approx_daily_activity(source, Output(spark, output))


def closed_window_counts_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    input_ends: bool | None = None,
) -> DataFrame:
    """Emit each five-minute count once, after ten minutes of allowed lateness, and store later events separately.

    With an `output` directory the job is resumable, so the last windows stay open until a run sets `input_ends`.
    """
    window_counts = ClosedWindowCounts(Output(spark, output))
    window_counts.run(stream_table(spark, data_dir, "raw_events", files_per_batch))
    if input_ends or (input_ends is None and output is None):
        window_counts.close_all()
    return window_counts.counts()


def watermarked_window_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    allowed_minutes: int = ALLOWED_LATENESS_MINUTES,
) -> DataFrame:
    """Write each 1, 5, 15 and 60 minute window's totals once, when the watermark closes it, using bounded state."""
    source = stream_table(spark, data_dir, "raw_events", files_per_batch)
    return watermarked.run_final_window_totals(
        source, Output(spark, output), allowed_minutes=allowed_minutes
    )


def late_event_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    allowed_minutes: int = ALLOWED_LATENESS_MINUTES,
) -> DataFrame:
    """Return the events a stream would drop at this allowed lateness, and write late and on-time counts per partition."""
    late_events = checkpoint(
        activity.late_events(
            _events(spark, data_dir, "item_id", "event_time"), allowed_minutes
        )
    )
    Output(spark, output).table("lateness").replace(
        activity.summarize_lateness_per_partition(_events(spark, data_dir), late_events)
    )
    return late_events


def trailing_window_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with the site-wide count and volume over the trailing 1, 5, 15 and 60 minutes."""
    throughput = activity.with_trailing_throughput(
        _events(spark, data_dir, "event_time", size())
    )
    return throughput.drop("size").withColumn("volume_per_minute", col("volume_5m") / 5)


def running_inventory_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with cumulative totals and distinct counts since the start of the history."""
    events = _events(
        spark, data_dir, "event_time", "item_id", "location_id", size(), value()
    )
    return activity.with_running_totals(
        events, read_table(spark, data_dir, "item_catalog")
    )


def top_items_by_transactions(
    spark: SparkSession, data_dir: str, *, limit: int = 10
) -> DataFrame:
    """Return the items with the most inventory transactions."""
    return activity.get_top_items(_events(spark, data_dir, "item_id"), limit)


def item_usual_locations(
    spark: SparkSession, data_dir: str, *, limit: int = 3
) -> DataFrame:
    """Return the most frequent locations for each item."""
    return activity.get_top_locations_per_item(
        _events(spark, data_dir, "item_id", "location_id"), limit
    )


def activity_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of transactions by location, action and supplier."""
    events = _events(spark, data_dir, "item_id", "location_id", "action")
    return activity.compute_distributions(
        events, read_table(spark, data_dir, "item_catalog")
    )


def volume_window_statistics(
    spark: SparkSession, data_dir: str, *, minutes: int = STATISTICS_MINUTES
) -> DataFrame:
    """Compute the dispersion, percentiles and trend of transaction sizes per window, overall and by action."""
    return window_stats.compute_volume_statistics(
        read_table(spark, data_dir, "raw_events"), minutes
    )


def value_window_statistics(
    spark: SparkSession, data_dir: str, *, minutes: int = STATISTICS_MINUTES
) -> DataFrame:
    """Compute the dispersion, percentiles, trend and high-outlier count of transaction values per window."""
    return window_stats.compute_value_statistics(
        read_table(spark, data_dir, "raw_events"), minutes
    )


def quality_window_scores(
    spark: SparkSession, data_dir: str, *, minutes: int = STATISTICS_MINUTES
) -> DataFrame:
    """Compute event completeness and validity scores per window."""
    return window_stats.compute_quality_scores(
        read_table(spark, data_dir, "raw_events"), minutes
    )


def throughput_rate_of_change(
    spark: SparkSession, data_dir: str, *, minutes: int = STATISTICS_MINUTES
) -> DataFrame:
    """Compute the rate of change in transaction count between consecutive non-empty windows."""
    return activity.compute_rate_of_change(
        _events(spark, data_dir, "event_time"), minutes
    )


def item_demand_trend_forecast(
    spark: SparkSession, data_dir: str, *, horizon_days: int = 7
) -> DataFrame:
    """Return each item's demand trend, demand forecast and stock on hand."""
    return forecast.forecast_demand(
        *read_tables(spark, data_dir, "raw_events", "stock_levels"), horizon_days
    )


def _events(spark: SparkSession, data_dir: str, *columns: Column | str) -> DataFrame:
    return get_distinct_inventory_events(
        read_table(spark, data_dir, "raw_events"), *columns
    )
