"""Validate requests for new orders and convert the valid ones into orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    date_format,
    explode,
    forall,
    format_string,
    inline,
    isnull,
    lit,
    size,
    transform,
    when,
)

from stockyard.functions import clock, stats
from stockyard.functions.classify import first_matching_label
from stockyard.operators.joins import skew_safe_join
from stockyard.operators.order_status import (
    PRIORITIES,
    STATUS_SEQUENCE,
    build_history_entry,
)


def line_total(line: Column) -> Column:
    return line.quantity * line.unit_price


def total_items(lines: Column | str) -> Column:
    return aggregate(
        lines, lit(0).cast("long"), lambda total, line: total + line.quantity
    )


def validate_new_orders(
    order_requests: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Validate 'create' requests, adding a `reject_reason` if invalid or the order's id, status and totals if valid.

    The order id is derived deterministically from the request, so reruns produce the same ids.
    """
    requests = order_requests.filter(col("kind") == "create").select(
        "request_id",
        "requested_at",
        "user_name",
        "customer_id",
        "priority",
        "required_date",
        "request_lines",
    )
    lines = col("request_lines")
    active_customers = (
        orders.filter("customer_active")
        .select("customer_id", lit(True).alias("is_customer"))
        .distinct()
    )
    unknown_item_requests = (
        requests.select("request_id", explode(lines.item_id).alias("item_id"))
        .join(items.filter("is_active"), "item_id", "left_anti")
        .select("request_id", lit(True).alias("has_unknown_item"))
        .distinct()
    )

    def is_valid_line(line: Column) -> Column:
        return (
            line.item_id.isNotNull() & (line.quantity > 0) & (line.unit_price > 0)
        ).eqNullSafe(True)

    error_conditions = {
        "invalid_priority": ~col("priority").isin(*PRIORITIES),
        "no_lines": lines.isNull() | (size(lines) == 0),
        "invalid_line": ~forall(lines, is_valid_line),
        "unknown_customer": isnull("is_customer"),
        "unknown_item": col("has_unknown_item"),
        "repeated_item": size(array_distinct(lines.item_id)) < size(lines),
    }
    order_date = date_format(clock.utc_date("requested_at"), "yyyyMMdd")
    order_columns = {
        "order_id": format_string("ORD-%s-%08X", order_date, "request_id"),
        "status": lit(STATUS_SEQUENCE[0]),
        "priority": coalesce("priority", lit("normal")),
        "line_count": size(lines),
        "total_items": total_items(lines),
        "total_value": aggregate(
            lines, stats.to_money(lit(0)), lambda total, line: total + line_total(line)
        ),
    }
    return (
        skew_safe_join(requests, active_customers, "customer_id")
        .join(unknown_item_requests, "request_id", "left")
        .select(
            *requests.columns,
            first_matching_label(error_conditions).alias("reject_reason"),
        )
        .withColumns(
            {
                name: when(isnull("reject_reason"), value)
                for name, value in order_columns.items()
            }
        )
    )


def build_new_orders(validated: DataFrame) -> DataFrame:
    return _filter_accepted(validated).select(
        "order_id",
        "request_id",
        "customer_id",
        "status",
        "priority",
        col("requested_at").alias("created_at"),
        "required_date",
        "total_items",
        "total_value",
    )


def build_new_order_lines(validated: DataFrame) -> DataFrame:
    lines = _filter_accepted(validated).select(
        "order_id", explode("request_lines").alias("line")
    )
    return lines.select(
        "order_id", "line.*", line_total(col("line")).alias("total_price")
    )


def build_initial_history_rows(validated: DataFrame) -> DataFrame:
    return _filter_accepted(validated).select(
        "order_id", inline(_initial_status_history()), "request_id"
    )


def to_customer_orders(
    validated: DataFrame, customers: DataFrame, currency: str = "USD"
) -> DataFrame:
    """Convert accepted requests to the nested `customer_orders` schema, enriched with customer details."""
    zero = lit(0)
    lines = transform(
        "request_lines",
        lambda line: line.withField("picked_quantity", zero).withField(
            "packed_quantity", zero
        ),
    )
    return skew_safe_join(_filter_accepted(validated), customers, "customer_id").select(
        "order_id",
        "customer_id",
        "customer_name",
        "customer_country",
        lit(True).alias("customer_active"),
        "status",
        "priority",
        col("requested_at").alias("created_at"),
        "required_date",
        lit(None).cast("timestamp").alias("shipped_date"),
        "total_value",
        lit(currency).alias("currency"),
        lit("").alias("notes"),
        lines.alias("order_lines"),
        array().alias("picking_tasks"),
        _initial_status_history().alias("status_history"),
    )


def rejected_requests(validated: DataFrame) -> DataFrame:
    return validated.filter(col("reject_reason").isNotNull()).select(
        "request_id", "requested_at", "reject_reason"
    )


def _filter_accepted(validated: DataFrame) -> DataFrame:
    return validated.filter(col("reject_reason").isNull())


def _initial_status_history() -> Column:
    return array(
        build_history_entry(
            lit(""), col("status"), col("user_name"), col("requested_at")
        )
    )
