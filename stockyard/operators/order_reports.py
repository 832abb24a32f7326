"""Reports on stored orders. Lines, tasks and history are nested in each order, so most reports need no shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    reverse,
    size,
    sort_array,
    struct,
    transform,
)

from stockyard.functions import clock, stats
from stockyard.operators.joins import skew_safe_join
from stockyard.operators.order_intake import line_total, total_items
from stockyard.operators.order_status import (
    OPEN_STATUSES,
    PRIORITIES,
    STATUS_SEQUENCE,
    is_valid_transition,
)
from stockyard.operators.ordering import with_row_number
from stockyard.operators.picking import OPEN_TASK_STATUSES, is_ready_to_pack
from stockyard.operators.stock import sum_stock_per_item

SEARCH_FIELDS = ("order_id", "customer_name", "notes")

_REPORTED_STATUSES = (*STATUS_SEQUENCE[:-1], "cancelled", "returned")


def is_overdue(as_of: clock.TimestampLike) -> Column:
    """Check whether an order is past its required date and not shipped, delivered or cancelled.

    Returned orders past their required date therefore count as overdue.
    """
    return (col("required_date") < clock.at(as_of)) & ~col("status").isin(
        "shipped", "delivered", "cancelled"
    )


def is_open_and_overdue(as_of: clock.TimestampLike) -> Column:
    """Check whether an order is past its required date and still has an open status."""
    return (col("required_date") < clock.at(as_of)) & col("status").isin(*OPEN_STATUSES)


def find_overdue_orders(orders: DataFrame, as_of: clock.TimestampLike) -> DataFrame:
    return orders.filter(is_overdue(as_of)).select(
        "order_id",
        "customer_id",
        "status",
        "priority",
        "required_date",
        clock.whole_days_between("required_date", clock.at(as_of)).alias(
            "days_overdue"
        ),
        is_open_and_overdue(as_of).alias("still_open"),
    )


def statistics(orders: DataFrame, as_of: clock.TimestampLike) -> DataFrame:
    """Aggregate order counts and rates into one row in a single pass."""
    status = col("status")
    order_count = count("*")
    open_task_count = _count(
        "picking_tasks.status",
        lambda task_status: task_status.isin(*OPEN_TASK_STATUSES),
    )
    return orders.agg(
        order_count.alias("total_orders"),
        *[
            count_if(status == name).alias(f"status_{name}")
            for name in _REPORTED_STATUSES
        ],
        *[
            count_if(col("priority") == name).alias(f"priority_{name}")
            for name in PRIORITIES
        ],
        stats.percent(count_if(status == "delivered"), order_count).alias(
            "completion_rate"
        ),
        stats.safe_ratio(F.sum("total_value"), order_count).alias(
            "average_order_value"
        ),
        count_if(is_open_and_overdue(as_of)).alias("overdue_orders"),
        stats.total(open_task_count).alias("pending_picking_tasks"),
    )


def check_stock_availability(
    orders: DataFrame, stock_levels: DataFrame, items: DataFrame
) -> DataFrame:
    """Compare each order line with its item's total stock. Stock is not reserved, so orders are checked independently."""
    order_lines = orders.select("order_id", inline("order_lines"))
    stock = coalesce("total_stock", lit(0))
    required = col("quantity").cast("long")
    item_stock = items.select("item_id", "item_name").join(
        sum_stock_per_item(stock_levels), "item_id", "full"
    )
    return skew_safe_join(order_lines, item_stock, "item_id").select(
        "order_id",
        "item_id",
        "item_name",
        required.alias("required_quantity"),
        least(stock, required).alias("available_quantity"),
        greatest(required - stock, lit(0)).alias("shortage"),
        (stock >= required).alias("is_available"),
        bool_and(stock >= required)
        .over(Window.partitionBy("order_id"))
        .alias("order_fully_available"),
    )


def check_packing_readiness(orders: DataFrame) -> DataFrame:
    return orders.filter(col("status") == "picking").select(
        "order_id",
        size("picking_tasks").alias("total_tasks"),
        _count("picking_tasks", lambda task: task.status == "completed").alias(
            "completed_tasks"
        ),
        _count(
            "picking_tasks", lambda task: task.quantity_picked >= task.quantity_to_pick
        ).alias("filled_tasks"),
        size("order_lines").alias("total_lines"),
        _count("order_lines", lambda line: line.picked_quantity >= line.quantity).alias(
            "picked_lines"
        ),
        is_ready_to_pack().alias("ready_to_pack"),
    )


def lines(orders: DataFrame) -> DataFrame:
    """Return one row per order line, with its total price and whether it is fully picked and packed."""
    line = col("line")
    return orders.select("order_id", explode("order_lines").alias("line")).select(
        "order_id",
        *("line.item_id", "line.quantity", "line.unit_price"),
        line_total(line).alias("total_price"),
        *("line.picked_quantity", "line.packed_quantity"),
        (line.picked_quantity >= line.quantity).alias("is_fully_picked"),
        (line.packed_quantity >= line.quantity).alias("is_fully_packed"),
    )


def documents(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Build one document per order, with its recency rank per customer, line details and statuses (newest first)."""
    line_detail = struct(
        "item_id",
        "item_name",
        "quantity",
        "total_price",
        "is_fully_picked",
        "is_fully_packed",
    )
    details_by_order = (
        lines(orders)
        .join(items.select("item_id", "item_name"), "item_id", "left")
        .groupBy("order_id")
        .agg(sort_array(collect_list(line_detail)).alias("line_details"))
    )
    header_columns = ("order_id", "customer_id", "customer_name", "status")
    headers = orders.select(
        *header_columns,
        "created_at",
        total_items("order_lines").alias("total_items"),
        reverse(_sorted_status_history().to_status).alias("status_trail"),
    )
    return (
        with_row_number(
            headers, ["customer_id"], [desc("created_at"), "order_id"], "recency_no"
        )
        .join(details_by_order, "order_id", "left")
        .withColumn("line_details", coalesce("line_details", array()))
        .select(
            *header_columns, "recency_no", "total_items", "line_details", "status_trail"
        )
    )


def status_history(orders: DataFrame) -> DataFrame:
    """Return one row per status history entry. `recency_no` is 1 for an order's latest entry."""
    entries = orders.select(
        "order_id",
        posexplode(reverse(_sorted_status_history())).alias("place", "entry"),
    )
    entry_columns = [
        f"entry.{name}"
        for name in ("from_status", "to_status", "changed_by", "changed_at")
    ]
    return entries.select(
        "order_id", (col("place") + 1).alias("recency_no"), *entry_columns
    )


def summarize_customers(orders: DataFrame) -> DataFrame:
    """Return order statistics per customer, taking the customer's attributes from their latest order."""
    latest_order = F.max(
        struct(
            "created_at",
            "order_id",
            "customer_name",
            "customer_country",
            "customer_active",
        )
    )
    return orders.groupBy("customer_id").agg(
        *[
            latest_order[name].alias(name)
            for name in ("customer_name", "customer_country", "customer_active")
        ],
        count("*").alias("order_count"),
        count_if(col("status").isin(*OPEN_STATUSES)).alias("open_orders"),
        F.max("created_at").alias("last_order_at"),
    )


def find_rule_violations(orders: DataFrame) -> DataFrame:
    """Return one row per order and violated rule, with the number of offending lines, tasks or history entries."""
    history = col("history")

    def is_invalid_transition(entry: Column) -> Column:
        is_creation = (entry.from_status == "") & (
            entry.to_status == STATUS_SEQUENCE[0]
        )
        return ~(is_creation | is_valid_transition(entry.from_status, entry.to_status))

    def has_gap_before(entry: Column, i: Column) -> Column:
        return entry.from_status != coalesce(get(history, i - 1).to_status, lit(""))

    rules = {
        "required_date_past": (col("required_date") < col("created_at")).cast("int"),
        "total_not_positive": (col("total_value") <= 0).cast("int"),
        "line_not_positive": _count(
            "order_lines", lambda line: (line.quantity <= 0) | (line.unit_price <= 0)
        ),
        "over_picked": _count(
            "order_lines", lambda line: line.picked_quantity > line.quantity
        ),
        "over_packed": _count(
            "order_lines", lambda line: line.packed_quantity > line.picked_quantity
        ),
        "task_over_picked": _count(
            "picking_tasks", lambda task: task.quantity_picked > task.quantity_to_pick
        ),
        "illegal_step": _count("history", is_invalid_transition),
        "history_gap": _count("history", has_gap_before),
    }
    violation_counts = orders.withColumn(
        "history", _sorted_status_history()
    ).withColumns(rules)
    return violation_counts.unpivot(
        "order_id", list(rules), "rule_name", "violations"
    ).filter("violations > 0")


def _count(array_column: str, condition: Callable[..., Column]) -> Column:
    return size(F.filter(array_column, condition))


def _sorted_status_history() -> Column:
    """Sort `status_history` by `changed_at`, breaking ties by array position."""

    def with_sort_key(entry: Column, i: Column) -> Column:
        entry_fields = [
            entry[name].alias(name)
            for name in ("from_status", "to_status", "changed_by")
        ]
        return struct(
            entry.changed_at.alias("changed_at"), i.alias("position"), *entry_fields
        )

    return sort_array(transform("status_history", with_sort_key))
