"""Jobs that build the warehouse's derived tables, compute dashboard data and run ad hoc SQL.

Dashboard jobs take optional, inclusive `start` and `end` bounds.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from stockyard.functions import clock
from stockyard.functions.clock import TimestampLike
from stockyard.operators import dashboards, ledger, warehouse, zone_days
from stockyard.operators.events import filter_inventory_event_type
from stockyard.plans import DEFAULT_AS_OF
from stockyard.session import checkpoint
from stockyard.sources.inputs import (
    FILES_PER_BATCH,
    read_table,
    read_tables,
    run_select,
    stream_table,
)
from stockyard.sources.outputs import Output
from stockyard.streaming import warehouse as streams

MONTHLY_USER_ACTIVITY = """
SELECT user_id,
       trunc(date_from_unix_date(int(floor(unix_seconds(event_time) / 86400))), 'month') AS month_start,
       count(*) AS event_count,
       count(DISTINCT nullif(session_id, '')) AS session_count,
       max(event_time) AS last_seen
FROM raw_events
GROUP BY ALL
"""


def hourly_inventory_metrics(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Build the table of inventory metrics per hour, zone, category and location."""
    metrics_df = warehouse.hourly_metrics(
        warehouse.transactions(read_table(spark, data_dir, "raw_events"))
    )
    return _overwrite_month_partitions(
        Output(spark, output), "hourly_metrics", metrics_df, warehouse.HOURLY_KEY
    )


def hourly_inventory_metrics_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update the hourly metrics as events arrive, deduplicating redelivered events."""
    events_df = stream_table(spark, data_dir, "raw_events", files_per_batch)
    return streams.hourly_metrics(events_df, Output(spark, output))


def warehouse_ingest_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream messages into a copy of the event history, update its hourly metrics and return a daily rollup."""
    messages_df = stream_table(spark, data_dir, "topic_messages", files_per_batch)
    metrics_df = streams.ingest(
        messages_df, read_table(spark, data_dir, "raw_events"), Output(spark, output)
    )
    return warehouse.build_daily_summary(metrics_df)


def daily_inventory_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    first_date: date | str | None = None,
    last_date: date | str | None = None,
) -> DataFrame:
    """Roll up the hourly metrics by day, zone and category."""
    events_df = read_table(spark, data_dir, "raw_events").filter(
        clock.in_date_range("event_time", first_date, last_date)
    )
    return warehouse.build_daily_summary(
        warehouse.compute_hourly_totals(warehouse.transactions(events_df))
    ).drop("metric_rows")


def daily_zone_kpis(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Build the table of order, stock, throughput and revenue KPIs per day and zone."""
    kpis_df = warehouse.compute_zone_kpis(
        *read_tables(spark, data_dir, "raw_events", "stock_levels", "storage_locations")
    )
    return _overwrite_month_partitions(
        Output(spark, output), "daily_kpis", kpis_df, ("event_date", "warehouse_zone")
    )


def daily_zone_stock_and_costs(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Build the table of time-weighted stock, turnover, processing time and shipping costs for every day and zone."""
    table_names = (
        "movement_requests",
        "item_catalog",
        "storage_locations",
        "stock_levels",
    )
    requests_df, items_df, locations_df, stock_levels_df = read_tables(
        spark, data_dir, *table_names
    )
    accepted_df = ledger.accepted(
        ledger.validate_requests(
            requests_df.drop("user_name", "reference_id", "notes"),
            items_df,
            locations_df,
        )
    )
    dates_df = requests_df.select(clock.utc_date("requested_at").alias("kpi_date"))
    daily_stock_df = zone_days.compute_daily_stock(
        ledger.replay(accepted_df, stock_levels_df).filter("booked"),
        stock_levels_df,
        locations_df,
        dates_df,
    )
    kpis_df = zone_days.with_processing_time_and_costs(
        daily_stock_df, *read_tables(spark, data_dir, "raw_events", "shipments")
    )
    return _overwrite_month_partitions(
        Output(spark, output), "daily_stock_and_costs", kpis_df, zone_days.ZONE_DAY_KEY
    )


def period_performance_reports(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert the daily, weekly, monthly and quarterly reports on movements, orders and shipments."""
    reports_table = Output(spark, output).table(
        "performance_reports", key=["report_type", "period_start"]
    )
    orders_df, shipments_df = read_tables(
        spark, data_dir, "customer_orders", "shipments"
    )
    reports_table.upsert(
        warehouse.build_period_reports(
            read_table(spark, data_dir, "raw_events"), orders_df, shipments_df
        )
    )
    return reports_table.read()


def adhoc_sql_json_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    statement: str = MONTHLY_USER_ACTIVITY,
    tables: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run an ad hoc SELECT statement against the input tables and write the result as JSON Lines.

    `tables` maps additional table names to directories, so the statement can also query other jobs' output.
    """
    result_df = checkpoint(run_select(spark, data_dir, statement, tables or {}))
    Output(spark, output).table("result", file_format="json").overwrite(result_df)
    return result_df


def zone_quantity_last_day(
    spark: SparkSession, data_dir: str, *, as_of: TimestampLike = DEFAULT_AS_OF
) -> DataFrame:
    """Sum the signed quantity per zone, starting 24 hours before `as_of`."""
    return dashboards.sum_quantity_per_zone(
        _rows(spark, data_dir, clock.instant(as_of) - timedelta(days=1), None)
    )


def hourly_zone_movement(
    spark: SparkSession,
    data_dir: str,
    *,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
) -> DataFrame:
    """Sum the absolute quantity moved per hour and zone."""
    return dashboards.hourly_zone_movement(_rows(spark, data_dir, start, end))


def zone_category_heatmap(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
) -> DataFrame:
    """Count transactions per zone and item category, and write the zone list for the dashboard's selector."""
    Output(spark, output).table("zones").replace(inventory_zones(spark, data_dir))
    return dashboards.count_by_zone_and_category(_rows(spark, data_dir, start, end))


def inventory_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct zones across all inventory events."""
    return dashboards.zones(_rows(spark, data_dir, None, None))


def category_quantity_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
) -> DataFrame:
    """Compute the transaction count and absolute quantity statistics per item category."""
    return dashboards.compute_category_totals(_rows(spark, data_dir, start, end))


def hourly_action_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
) -> DataFrame:
    """Count transactions per hour and action, without normalizing action names."""
    return dashboards.hourly_action_counts(_rows(spark, data_dir, start, end))


def approx_quantity_percentiles(
    spark: SparkSession,
    data_dir: str,
    *,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
) -> DataFrame:
    """Compute the approximate median and tail percentiles of transaction size per zone and category."""
    return dashboards.approx_size_percentiles(_rows(spark, data_dir, start, end))


def processing_latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cumulative histogram of message processing times per topic."""
    return dashboards.build_latency_histogram(read_table(spark, data_dir, "raw_events"))


def _rows(
    spark: SparkSession,
    data_dir: str,
    start: TimestampLike | None,
    end: TimestampLike | None,
) -> DataFrame:
    return filter_inventory_event_type(
        read_table(spark, data_dir, "raw_events")
    ).filter(clock.in_time_range("event_time", start, end))


def _overwrite_month_partitions(
    output: Output, name: str, rows: DataFrame, sort_by: tuple[str, ...]
) -> DataFrame:
    """Overwrite a table's monthly partitions with `rows`. The first column of `sort_by` must be the date column."""
    table = output.monthly_table(name, sort_by=sort_by)
    return table.replace_partitions(
        rows.withColumn("year_month", clock.year_month(sort_by[0]))
    ).drop("year_month")
