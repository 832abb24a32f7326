"""Derived warehouse tables: hourly metrics, daily summaries, zone KPIs and period reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    create_map,
    explode,
    lit,
    sqrt,
    struct,
    trunc,
    try_divide,
    when,
)

from stockyard.functions import clock, stats
from stockyard.functions.classify import (
    INBOUND_ACTIONS,
    OUTBOUND_ACTIONS,
    STOCK_ACTIONS,
)
from stockyard.functions.payload import field
from stockyard.functions.text import any_of, null_if_empty
from stockyard.operators.events import (
    POSITION_COLUMNS,
    filter_inventory_event_type,
    deduplicate_messages,
    parse_raw_data,
    size,
)
from stockyard.operators.joins import union_by_name
from stockyard.operators.ordering import OrderedGroups, group_sum, sum_before
from stockyard.operators.shipments import delivery_days

HOURLY_KEY = (
    "event_date",
    "hour_of_day",
    "warehouse_zone",
    "item_category",
    "location_id",
)
ANOMALY_SCORE_THRESHOLD = 0.7

_ZONE_DAY_KEY = ("event_date", "warehouse_zone")


def transactions(raw_events: DataFrame, *columns: str) -> DataFrame:
    """Return inventory rows with the producer's metrics parsed from `raw_data`; missing metrics default to 0."""
    payload_keys = (
        "processing_time_ms",
        "status",
        "transaction_value",
        "anomaly_score",
    )
    transaction_value = field("transaction_value").cents("decimal(18,2)")
    return parse_raw_data(
        filter_inventory_event_type(raw_events), *payload_keys
    ).select(
        *columns,
        clock.utc_date("event_time").alias("event_date"),
        clock.utc_hour("event_time").alias("hour_of_day"),
        *HOURLY_KEY[2:],
        "quantity",
        col("action").isin(*INBOUND_ACTIONS).alias("is_inbound"),
        col("action").isin(*OUTBOUND_ACTIONS).alias("is_outbound"),
        field("status").equals("error").alias("is_error"),
        coalesce(field("processing_time_ms").numeric, lit(0.0)).alias(
            "processing_time_ms"
        ),
        coalesce(transaction_value, lit(0)).alias("transaction_value"),
        coalesce(field("anomaly_score").numeric, lit(0.0)).alias("anomaly_score"),
    )


def hourly_metrics(rows: DataFrame) -> DataFrame:
    """Aggregate the output of `transactions` per hour, zone, category and location.

    Rows are pre-aggregated by quantity, which reduces a skewed group to its histogram before the shuffle.
    Exact percentiles and the standard deviation are computed from that histogram.
    """
    quantity = col("quantity")
    frequency = col("rows")
    score = col("anomaly_score")
    histogram = rows.groupBy(*HOURLY_KEY, quantity).agg(
        F.count("*").alias("rows"),
        count_if("is_inbound").alias("inbound"),
        count_if("is_outbound").alias("outbound"),
        count_if("is_error").alias("errors"),
        F.sum("processing_time_ms").alias("time_sum"),
        F.sum("transaction_value").alias("value_sum"),
        count_if(score > ANOMALY_SCORE_THRESHOLD).alias("anomalies"),
        count_if(score > 0).alias("scored"),
        F.sum(when(score > 0, score)).alias("score_sum"),
        F.max(when(score > 0, score)).alias("score_max"),
    )
    ranked = OrderedGroups.of(histogram, HOURLY_KEY, [quantity]).with_running(
        rank=sum_before(frequency),
        count=group_sum(frequency),
        sum=group_sum(frequency * quantity),
    )
    count = F.sum(frequency)
    sum_of_squares = F.sum(
        frequency
        * F.pow(stats.deviation_from_mean(quantity, col("count"), col("sum")), 2)
    )
    return ranked.rows.groupBy(*HOURLY_KEY).agg(
        count.alias("total_transactions"),
        F.sum("inbound").alias("inbound_transactions"),
        F.sum("outbound").alias("outbound_transactions"),
        F.max("sum").alias("total_quantity"),
        F.sum(col("inbound") * quantity).alias("inbound_quantity"),
        F.sum(F.abs(col("outbound") * quantity)).alias("outbound_quantity"),
        (F.sum("time_sum") / count).alias("avg_processing_time_ms"),
        F.sum("errors").alias("error_count"),
        ((count - F.sum("errors")) / count).alias("success_rate"),
        stats.safe_ratio(F.sum("value_sum"), count).alias("avg_transaction_value"),
        stats.to_money(F.sum("value_sum")).alias("total_transaction_value"),
        sqrt(sum_of_squares / count).alias("quantity_stddev"),
        stats.percentile_from_ranks(quantity, col("rank"), col("count"), 0.95).alias(
            "quantity_p95"
        ),
        stats.percentile_from_ranks(quantity, col("rank"), col("count"), 0.99).alias(
            "quantity_p99"
        ),
        F.sum("anomalies").alias("anomaly_count"),
        try_divide(F.sum("score_sum"), F.sum("scored")).alias("avg_anomaly_score"),
        F.max("score_max").alias("max_anomaly_score"),
    )


def compute_hourly_totals(rows: DataFrame) -> DataFrame:
    """Compute only the `hourly_metrics` columns that `build_daily_summary` needs, none of which require ranking."""
    return rows.groupBy(*HOURLY_KEY).agg(
        F.count("*").alias("total_transactions"),
        stats.total(when(col("is_inbound"), col("quantity"))).alias("inbound_quantity"),
        stats.total(when(col("is_outbound"), size())).alias("outbound_quantity"),
        (count_if(~col("is_error")) / F.count("*")).alias("success_rate"),
        count_if(col("anomaly_score") > ANOMALY_SCORE_THRESHOLD).alias("anomaly_count"),
    )


def build_daily_summary(hourly: DataFrame) -> DataFrame:
    """Roll up hourly metrics per day, zone and category. The success rate is an unweighted mean of the hourly rows."""
    return hourly.groupBy("event_date", "warehouse_zone", "item_category").agg(
        F.count("*").alias("metric_rows"),
        F.sum("total_transactions").alias("total_transactions"),
        F.sum("inbound_quantity").alias("total_inbound"),
        F.sum("outbound_quantity").alias("total_outbound"),
        avg("success_rate").alias("avg_success_rate"),
        F.sum("anomaly_count").alias("total_anomalies"),
    )


def compute_zone_kpis(
    raw_events: DataFrame, stock_levels: DataFrame, locations: DataFrame
) -> DataFrame:
    """Compute order, stock and error KPIs per day and zone.

    Each order is counted once per day and zone, using its latest event in that group. Turnover is the day's
    outbound units divided by the zone's recorded stock, or 0 for a zone without stock.
    """
    event_date = clock.utc_date("event_time").alias("event_date")
    is_movement = col("event_type") == "inventory"
    events = deduplicate_messages(
        parse_raw_data(
            raw_events.filter(col("event_type").isin("inventory", "order")),
            "status",
            only_with="error",
        ),
        event_date,
        "warehouse_zone",
        when(is_movement, size()).alias("units"),
        when(is_movement, null_if_empty("item_id")).alias("item_id"),
        col("action").isin(*OUTBOUND_ACTIONS).alias("is_outbound"),
        field("status").equals("error").alias("is_error"),
    )
    activity = events.groupBy(*_ZONE_DAY_KEY).agg(
        F.count("units").alias("stock_movements"),
        stats.total("units").alias("items_processed"),
        count_distinct("item_id").alias("unique_items_touched"),
        F.sum(when(col("is_outbound"), col("units"))).alias("outbound_units"),
        stats.percent(count_if("is_error"), F.count("*")).alias("error_rate"),
    )

    status = col("last.order_status")
    order_value = col("last.order_value")
    orders = (
        raw_events.filter((col("event_type") == "order") & (col("order_id") != ""))
        .groupBy(event_date, "warehouse_zone", "order_id")
        .agg(
            F.max(
                struct("event_time", *POSITION_COLUMNS, "order_status", "order_value")
            ).alias("last")
        )
        .groupBy(*_ZONE_DAY_KEY)
        .agg(
            F.count("*").alias("total_orders"),
            count_if(status == "delivered").alias("completed_orders"),
            count_if(status == "cancelled").alias("cancelled_orders"),
            count_if(status == "pending").alias("pending_orders"),
            F.sum(order_value).alias("ordered_value"),
            F.sum(when(status == "delivered", order_value)).alias("revenue"),
        )
    )
    zone_stock = (
        stock_levels.join(locations, "location_id")
        .groupBy("warehouse_zone")
        .agg(F.sum("quantity").alias("held"))
    )

    count_cols = (
        "total_orders",
        "completed_orders",
        "cancelled_orders",
        "pending_orders",
    )
    joined = activity.join(orders, [*_ZONE_DAY_KEY], "left").join(
        zone_stock.filter("held > 0"), "warehouse_zone", "left"
    )
    return joined.fillna(0, [*count_cols]).select(
        *_ZONE_DAY_KEY,
        *count_cols,
        stats.percent(col("completed_orders"), col("total_orders")).alias(
            "order_completion_rate"
        ),
        stats.safe_ratio(col("ordered_value"), col("total_orders")).alias(
            "avg_order_value"
        ),
        stats.to_money(coalesce("revenue", lit(0))).alias("total_revenue"),
        "stock_movements",
        "items_processed",
        "unique_items_touched",
        (col("items_processed") / 24).alias("throughput_items_per_hour"),
        "error_rate",
        stats.safe_ratio(col("outbound_units"), col("held")).alias(
            "stock_turnover_rate"
        ),
    )


def build_period_reports(
    raw_events: DataFrame, orders: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Roll up movements, orders and shipments per day, week, month and quarter. Each source is pre-aggregated by day."""
    parsed = parse_raw_data(filter_inventory_event_type(raw_events), "anomaly_score")
    is_anomaly = (field("anomaly_score").number > ANOMALY_SCORE_THRESHOLD).alias(
        "is_anomaly"
    )
    is_delivered = col("status") == "delivered"
    daily_movements = _aggregate_per_day(
        deduplicate_messages(parsed, "event_time", "action", is_anomaly),
        "event_time",
        total_transactions=F.count("*"),
        **{
            f"{action}_count": count_if(col("action") == action)
            for action in STOCK_ACTIONS
        },
        anomalies_detected=count_if("is_anomaly"),
    )
    daily_orders = _aggregate_per_day(
        orders,
        "created_at",
        orders_created=F.count("*"),
        orders_completed=count_if(is_delivered),
        orders_cancelled=count_if(col("status") == "cancelled"),
        ordered_value=F.sum("total_value"),
    )
    daily_shipments = _aggregate_per_day(
        shipments,
        "created_at",
        shipments_created=F.count("*"),
        shipments_delivered=count_if(is_delivered),
        transit_days=F.sum(delivery_days()),
        timed_shipments=F.count(delivery_days()),
    )
    daily_totals = union_by_name(daily_movements, daily_orders, daily_shipments)
    period_starts = create_map(
        *(lit("daily"), col("day")),
        *(lit("weekly"), trunc("day", "week")),
        *(lit("monthly"), trunc("day", "month")),
        *(lit("quarterly"), trunc("day", "quarter")),
    )
    period_totals = (
        daily_totals.select(
            explode(period_starts).alias("report_type", "period_start"), "*"
        )
        .groupBy("report_type", "period_start")
        .agg(*[stats.total(name).alias(name) for name in daily_totals.columns[1:]])
    )
    return period_totals.select(
        "report_type",
        "period_start",
        *daily_movements.columns[1:],
        "orders_created",
        "orders_completed",
        "orders_cancelled",
        stats.safe_ratio(col("ordered_value"), col("orders_created")).alias(
            "average_order_value"
        ),
        "shipments_created",
        "shipments_delivered",
        stats.safe_ratio(col("transit_days"), col("timed_shipments")).alias(
            "average_delivery_days"
        ),
        stats.percent(col("orders_completed"), col("orders_created")).alias(
            "order_completion_rate"
        ),
        stats.percent(col("shipments_delivered"), col("shipments_created")).alias(
            "shipment_success_rate"
        ),
    )


def build_monthly_archive(
    raw_events: DataFrame, months: Sequence[int] | None = None
) -> DataFrame:
    """Deduplicate events and add `year_month`, optionally filtering to the given months."""

    def is_in_month(year_month: int) -> Column:
        year, month = divmod(year_month, 100)
        start = datetime(year, month, 1)
        end = datetime(year + month // 12, month % 12 + 1, 1)
        return (col("event_time") >= clock.at(start)) & (
            col("event_time") < clock.at(end)
        )

    rows = (
        raw_events
        if months is None
        else raw_events.filter(any_of(map(is_in_month, months)))
    )
    return rows.distinct().withColumn(
        "year_month", clock.year_month(clock.utc_date("event_time"))
    )


def summarize_archive(archive: DataFrame) -> DataFrame:
    return archive.groupBy("year_month", "event_type").agg(
        F.count("*").alias("row_count"),
        F.sum("quantity").alias("total_quantity"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )


def filter_partitioned_time_range(
    df: DataFrame, time_col: str, start: clock.TimestampLike, end: clock.TimestampLike
) -> DataFrame:
    """Filter a month-partitioned table to an inclusive time range, pruning the partitions outside it."""
    first_month, last_month = (
        timestamp.year * 100 + timestamp.month
        for timestamp in map(clock.instant, (start, end))
    )
    return df.filter(
        col("year_month").between(first_month, last_month)
        & clock.in_time_range(time_col, start, end)
    )


def _aggregate_per_day(
    rows: DataFrame, time_col: str, **aggregations: Column
) -> DataFrame:
    return rows.groupBy(clock.utc_date(time_col).alias("day")).agg(
        *[expr.alias(name) for name, expr in aggregations.items()]
    )
