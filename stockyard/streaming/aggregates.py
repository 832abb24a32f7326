"""Streaming jobs that incrementally maintain aggregate tables over the event history.

Exact distinct counts and percentiles cannot be merged across micro-batches. For tables that contain them, each
micro-batch reruns the batch operator over only the affected windows and upserts the results.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from stockyard.functions import clock
from stockyard.operators import activity, dashboards, window_summaries
from stockyard.operators.events import (
    get_distinct_inventory_events,
    filter_inventory_topic,
    size,
    value,
)
from stockyard.operators.joins import filter_by_matching_keys
from stockyard.session import checkpoint, run_concurrently
from stockyard.sources.outputs import Output, Table
from stockyard.streaming.batches import run_batches
from stockyard.streaming.tables import (
    MergeOnReadTable,
    read_by_sort_key,
    time_partitioned_table,
)


def run_tumbling_summaries(
    source_df: DataFrame,
    output: Output,
    window_minutes: Sequence[int] = activity.WINDOW_MINUTES,
    interval: str | None = None,
) -> DataFrame:
    history = time_partitioned_table(output, "events", "period")
    key_columns = ["window_minutes", "window_start"]
    summaries = MergeOnReadTable(
        time_partitioned_table(
            output, "aggregated_metrics", "window_start", key=key_columns
        )
    )
    # The period is the LCM of the window lengths, so no window crosses a period boundary.
    period = clock.floor_time(
        "event_time", math.lcm(*window_minutes) * clock.MINUTE
    ).alias("period")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        updates_df = window_summaries.compute_tumbling_summaries(
            get_affected_group_rows(batch_df, history, ["period"]), window_minutes
        )
        run_concurrently(
            output.spark,
            lambda: history.append(batch_df),
            lambda: summaries.update(updates_df),
        )

    run_batches(_events(source_df, "action", period), process_batch, output, interval)
    return summaries.read()


def run_minute_snapshots(
    source_df: DataFrame,
    output: Output,
    window_minutes: Sequence[int] = activity.WINDOW_MINUTES,
    interval: str | None = None,
) -> DataFrame:
    """Maintain per-minute snapshots, recomputing only those whose windows may contain a new event.

    The table stores `arrivals` per minute. The running count is computed from them on read, because a late
    event would otherwise change every subsequent row.
    """
    history = time_partitioned_table(output, "events", "hour_start")
    snapshots = MergeOnReadTable(
        time_partitioned_table(
            output, "snapshots", "minute_start", key=["minute_start", "window_minutes"]
        )
    )
    max_window_minutes = max(window_minutes)
    join_keys = ["minute_start"]
    hour_start = clock.floor_time("minute_start", clock.HOUR)

    def recompute_snapshots(batch_df: DataFrame) -> DataFrame:
        if not history.exists():
            return window_summaries.compute_minute_snapshots(batch_df, window_minutes)
        minute_offsets = explode(
            sequence(lit(-max_window_minutes), lit(max_window_minutes))
        )
        minutes_df = checkpoint(
            batch_df.select(*join_keys)
            .distinct()
            .withColumn("step", minute_offsets)
            .groupBy(
                clock.add_seconds("minute_start", col("step") * clock.MINUTE).alias(
                    "minute_start"
                )
            )
            .agg((F.max("step") >= 0).alias("is_affected"))
        )
        history_df = read_by_sort_key(
            history, minutes_df.select(hour_start.alias("hour_start")), "hour_start"
        )
        events_df = batch_df.unionByName(
            filter_by_matching_keys(history_df, minutes_df, join_keys)
        )
        snapshots_df = window_summaries.compute_minute_snapshots(
            events_df, window_minutes
        )
        return filter_by_matching_keys(
            snapshots_df, minutes_df.filter("is_affected"), join_keys
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        run_concurrently(
            output.spark,
            lambda: history.append(batch_df),
            lambda: snapshots.update(recompute_snapshots(batch_df)),
        )

    events_df = _events(
        source_df, clock.floor_time("event_time", clock.MINUTE).alias("minute_start")
    )
    run_batches(
        events_df.withColumn("hour_start", hour_start), process_batch, output, interval
    )
    return window_summaries.with_running_transactions(snapshots.read())


def sliding_throughput(
    source_df: DataFrame,
    output: Output,
    length_minutes: int,
    slide_minutes: int,
    interval: str | None = None,
) -> DataFrame:
    """Maintain sliding-window throughput as a stateful aggregation. Counts and sums are additive, so no history is kept."""
    windows = time_partitioned_table(
        output, "sliding_throughput", "window_start", key=["window_start"]
    )
    events_df = get_distinct_inventory_events(source_df, "event_time", size())
    totals_df = activity.with_rates(
        activity.compute_sliding_totals(events_df, length_minutes, slide_minutes),
        length_minutes,
    )
    return upsert_aggregate(totals_df, windows, interval)


def run_approx_daily_activity(
    source_df: DataFrame, output: Output, interval: str | None = None
) -> DataFrame:
    """Maintain approximate daily activity. State is three sketches per day and zone, regardless of event volume."""
    month_partition = {"year_month": clock.year_month("event_date")}
    estimates = output.table(
        "daily_activity",
        key=["event_date", "warehouse_zone"],
        derived=month_partition,
        rebalance=True,
    )
    return upsert_aggregate(
        dashboards.approx_daily_activity(filter_inventory_topic(source_df)),
        estimates,
        interval,
    )


def upsert_aggregate(
    aggregate_df: DataFrame, table: Table, interval: str | None
) -> DataFrame:
    """Run a streaming aggregation in update mode and upsert the changed rows into `table`."""
    target_table = MergeOnReadTable(table)
    run_batches(
        aggregate_df,
        lambda updates_df, _: target_table.update(updates_df),
        table.output,
        interval,
        "update",
    )
    return target_table.read()


def get_affected_group_rows(
    batch_df: DataFrame,
    history: Table,
    period_keys: Sequence[str],
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Union the batch with the historical rows of the same groups. `history` must be sorted by `period_keys`."""
    history_df = read_by_sort_key(history, batch_df, *period_keys)
    return (
        batch_df
        if history_df is None
        else batch_df.unionByName(
            filter_by_matching_keys(history_df, batch_df, [*period_keys, *extra_keys])
        )
    )


def _events(source_df: DataFrame, *columns: Column | str) -> DataFrame:
    return get_distinct_inventory_events(
        source_df, "event_time", "item_id", "location_id", size(), value(), *columns
    )
