"""Streaming jobs that incrementally update the warehouse's hourly metrics from stored events or raw messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    isnull,
    lit,
    timestamp_seconds,
    unix_date,
)

from stockyard.functions import clock
from stockyard.operators import routing, shaping, warehouse
from stockyard.operators.events import POSITION_COLUMNS
from stockyard.operators.joins import union_by_name
from stockyard.operators.redeliveries import deduplicate_stream
from stockyard.operators.warehouse import HOURLY_KEY
from stockyard.session import checkpoint, run_concurrently
from stockyard.sources.outputs import Output, Table
from stockyard.streaming.aggregates import get_affected_group_rows
from stockyard.streaming.batches import run_batches
from stockyard.streaming.tables import MergeOnReadTable, time_partitioned_table

# The `origin` of metrics computed by the warehouse. Rows pre-aggregated by a producer use their message position.
COMPUTED_SOURCE = "events"


def hourly_metrics(
    source: DataFrame, output: Output, interval: str | None = None
) -> DataFrame:
    history = _get_hourly_table(output, "transactions")
    metrics = MergeOnReadTable(
        _get_hourly_table(output, "hourly_metrics", key=HOURLY_KEY)
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        run_concurrently(
            output.spark,
            lambda: history.append(batch),
            lambda: metrics.update(_recompute_affected_metrics(batch, history)),
        )

    transactions = deduplicate_stream(
        warehouse.transactions(source, *POSITION_COLUMNS), POSITION_COLUMNS
    ).drop(*POSITION_COLUMNS)
    run_batches(transactions, process_batch, output, interval)
    return metrics.read()


def ingest(
    source: DataFrame,
    stored_events: DataFrame,
    output: Output,
    interval: str | None = None,
) -> DataFrame:
    """Load a stream of messages into a copy of the event table, and return the current hourly metrics.

    Metrics pre-aggregated by producers are stored as separate rows and are not merged with the computed metrics.
    """
    events = output.monthly_table(
        "raw_events", sort_by=shaping.RAW_EVENTS.sort_by, rebalance=True
    )
    history = _get_hourly_table(output, "transactions")
    metrics = MergeOnReadTable(
        _get_hourly_table(output, "hourly_metrics", key=[*HOURLY_KEY, "origin"])
    )

    def update_tables(new_events: DataFrame, *preaggregated: DataFrame) -> None:
        new_transactions = checkpoint(warehouse.transactions(new_events))
        run_concurrently(
            output.spark,
            lambda: events.append(
                new_events.select(*stored_events.columns, "year_month")
            ),
            lambda: history.append(new_transactions),
            lambda: metrics.update(
                union_by_name(
                    _recompute_affected_metrics(new_transactions, history).withColumn(
                        "origin", lit(COMPUTED_SOURCE)
                    ),
                    *preaggregated,
                )
            ),
        )

    def process_batch(batch: DataFrame, _: int) -> None:
        routed = checkpoint(
            routing.route(
                batch, [*shaping.RAW_EVENTS.keys, *shaping.INVENTORY_METRICS.keys]
            )
        )
        output.table("quarantine").append(
            routed.filter(isnull("record_type")).select(*batch.columns)
        )
        preaggregated = shaping.aggregate_rows(
            routed.filter(shaping.INVENTORY_METRICS.takes())
        )
        update_tables(
            checkpoint(shaping.event_rows(routed.filter(shaping.RAW_EVENTS.takes()))),
            _to_hourly_metrics(preaggregated),
        )

    if not events.exists():
        with output.together():
            update_tables(checkpoint(warehouse.build_monthly_archive(stored_events)))
    run_batches(
        deduplicate_stream(source, POSITION_COLUMNS), process_batch, output, interval
    )
    return metrics.read()


def _recompute_affected_metrics(
    new_transactions: DataFrame, history: Table
) -> DataFrame:
    return warehouse.hourly_metrics(
        get_affected_group_rows(
            new_transactions, history, HOURLY_KEY[:2], HOURLY_KEY[2:]
        )
    )


def _to_hourly_metrics(preaggregated: DataFrame) -> DataFrame:
    return preaggregated.select(
        clock.utc_date("event_time").alias("event_date"),
        clock.utc_hour("event_time").alias("hour_of_day"),
        concat_ws("/", *POSITION_COLUMNS).alias("origin"),
        *preaggregated.drop(
            *POSITION_COLUMNS, "event_time", "raw_data", "year_month"
        ).columns,
    )


def _get_hourly_table(output: Output, name: str, **table_options) -> Table:
    hour_start = timestamp_seconds(
        (unix_date("event_date").cast("long") * 24 + col("hour_of_day")) * clock.HOUR
    )
    return time_partitioned_table(
        output, name, hour_start, sort_by=HOURLY_KEY, **table_options
    )
