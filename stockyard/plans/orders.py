"""Jobs for order intake, status changes, picking, and order and shipment reporting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stockyard.functions import clock
from stockyard.functions.clock import TimestampLike
from stockyard.functions.text import has_all_terms
from stockyard.operators import (
    allocation,
    fulfilment,
    order_reports,
    order_status,
    picking,
    shipments,
)
from stockyard.operators import order_intake as intake
from stockyard.operators.listing import (
    Filters,
    build_filter_condition,
    parse_sort_order,
)
from stockyard.operators.ordering import with_row_number
from stockyard.plans import DEFAULT_AS_OF
from stockyard.session import checkpoint, run_concurrently
from stockyard.sources.inputs import (
    FILES_PER_BATCH,
    read_table,
    read_table_or_empty,
    read_tables,
    stream_table,
)
from stockyard.sources.outputs import Output
from stockyard.streaming.orders import track_orders

_NORMAL_PRIORITY = {"priority": "normal"}


def order_intake(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Validate new order requests and write the orders, order lines, initial status history and rejected requests."""
    out = Output(spark, output)
    inputs = read_tables(
        spark, data_dir, "order_requests", "customer_orders", "item_catalog"
    )
    validated = checkpoint(intake.validate_new_orders(*inputs))
    run_concurrently(
        spark,
        lambda: out.table("orders", key=["order_id"]).insert_missing(
            intake.build_new_orders(validated)
        ),
        lambda: out.table("order_lines", key=["order_id", "item_id"]).insert_missing(
            intake.build_new_order_lines(validated)
        ),
        lambda: out.table("status_history", key=["request_id"]).insert_missing(
            intake.build_initial_history_rows(validated)
        ),
        lambda: out.table("rejected_requests", key=["request_id"]).insert_missing(
            intake.rejected_requests(validated)
        ),
    )
    total_columns = ("line_count", "total_items", "total_value")
    return validated.select(
        "request_id", "reject_reason", "order_id", "status", "priority", *total_columns
    )


def order_status_replay(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Replay status changes in order, refusing invalid transitions; write the updated orders and status history."""
    out = Output(spark, output)
    order_requests, orders = read_tables(
        spark, data_dir, "order_requests", "customer_orders"
    )
    requests = order_status.get_status_requests(order_requests)
    status_paths = checkpoint(order_status.compute_status_paths(orders, requests))
    run_concurrently(
        spark,
        lambda: out.table("customer_orders").replace(
            order_status.apply_status_paths(orders, status_paths)
        ),
        lambda: out.table("status_history", key=["request_id"]).insert_missing(
            order_status.build_history_rows(status_paths)
        ),
    )
    outcomes = order_status.with_request_outcomes(requests, status_paths)
    return outcomes.select(
        "request_id",
        "order_id",
        "outcome",
        "status_before",
        "status_after",
        "shipped_date",
    )


def picking_allocation(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: TimestampLike = DEFAULT_AS_OF,
    user_name: str = "allocation",
) -> DataFrame:
    """Create picking tasks for orders in `processing` status; write the tasks, updated orders and shortages."""
    out = Output(spark, output)
    orders, stock_levels = read_tables(
        spark, data_dir, "customer_orders", "stock_levels"
    )
    processing_orders = orders.filter(col("status") == "processing")
    shortages = out.table("refused_orders").replace(
        allocation.find_shortages(processing_orders, stock_levels)
    )
    allocated = allocation.allocate(
        processing_orders.join(shortages, "order_id", "left_anti"), stock_levels
    )
    tasks = out.table("picking_tasks").replace(
        allocated.withColumn("status", lit("pending"))
    )
    out.table("customer_orders").replace(
        allocation.apply_allocations(orders, tasks, shortages, as_of, user_name)
    )
    return tasks.drop("status")


def picking_task_replay(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Replay assign, start and complete requests; write tasks, orders, stock-out requests and refused requests."""
    out = Output(spark, output)
    order_requests, orders = read_tables(
        spark, data_dir, "order_requests", "customer_orders"
    )
    requests = checkpoint(picking.get_task_requests(order_requests))
    progress = checkpoint(
        picking.with_task_progress(picking.explode_picking_tasks(orders), requests)
    )
    refused = (
        picking.with_task_request_outcomes(requests, progress)
        .filter("outcome != 'applied'")
        .drop("place")
    )
    tasks, *_ = run_concurrently(
        spark,
        lambda: out.table("picking_tasks").replace(picking.get_final_tasks(progress)),
        lambda: out.table("customer_orders").replace(
            picking.apply_picking_progress(orders, progress).drop("last_pick")
        ),
        lambda: out.table("stock_out_requests").replace(
            picking.stock_out_requests(progress)
        ),
        lambda: out.table("refused_requests").replace(refused),
    )
    return tasks.drop("item_id", "location_id", "quantity_to_pick")


def order_fulfilment_replay(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Replay intake, allocation, picking and stock requests on one timeline; write orders, tasks, ledger and stock.

    The `order_followups` table is optional.
    """
    out = Output(spark, output)
    state_tables = (
        "customer_orders",
        "stock_levels",
        "item_catalog",
        "storage_locations",
    )
    result = fulfilment.replay(
        read_table(spark, data_dir, "order_requests"),
        read_table_or_empty(spark, data_dir, "order_followups"),
        *read_tables(spark, data_dir, "movement_requests", *state_tables),
    )

    def write_history() -> DataFrame:
        written = out.table("history", sort_by=["requested_at"]).replace(result.history)
        refused = written.filter("outcome != 'applied'").drop(
            "status_after", "new_quantity", "picks"
        )
        out.table("refused_requests").overwrite(refused)
        return written

    def write_orders() -> None:
        out.table("picking_tasks").overwrite(
            picking.explode_picking_tasks(
                out.table("customer_orders").replace(result.orders)
            )
        )

    history, *_ = run_concurrently(
        spark,
        write_history,
        write_orders,
        lambda: out.table("status_history").overwrite(result.status_history),
        lambda: out.table("movements").overwrite(result.movements),
        lambda: out.table("stock_levels").overwrite(result.stock_levels),
    )
    applied_expr = "outcome = 'applied' AS applied"
    return history.selectExpr(
        "source_log",
        "request_id",
        applied_expr,
        "status_after",
        "new_quantity",
        "picks",
    )


def order_tracking_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream order and shipment events and maintain one row per order with its latest status and shipment details."""
    return track_orders(
        stream_table(spark, data_dir, "raw_events", files_per_batch),
        Output(spark, output),
    )


def order_line_listing(
    spark: SparkSession,
    data_dir: str,
    *,
    order_id: str | None = None,
    item_id: str | None = None,
    sort: Sequence[str] = ("-total_price",),
) -> DataFrame:
    """Return order lines with item name, price and picking progress, filtered by order or item and ranked by `sort`."""
    lines = order_reports.lines(_read_orders(spark, data_dir)).filter(
        build_filter_condition({"order_id": order_id, "item_id": item_id})
    )
    ranked = with_row_number(
        lines, [], parse_sort_order([*sort, "order_id", "item_id"]), "rank_no"
    )
    enriched = ranked.join(
        read_table(spark, data_dir, "item_catalog").select("item_id", "item_name"),
        "item_id",
        "left",
    )
    return enriched.select(
        "order_id", "item_id", "rank_no", "item_name", *lines.columns[2:]
    )


def order_stock_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each order line with the stock on hand and flag whether the whole order can be filled."""
    inputs = read_tables(
        spark, data_dir, "customer_orders", "stock_levels", "item_catalog"
    )
    return order_reports.check_stock_availability(*inputs)


def order_packing_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the progress of orders in `picking` status and flag those that are ready to pack."""
    return order_reports.check_packing_readiness(_read_orders(spark, data_dir))


def picking_worklists(
    spark: SparkSession, data_dir: str, *, visible_to: str | None = None
) -> DataFrame:
    """Return each worker's queue of open picking tasks and the shared queue of pending tasks, oldest first."""
    inputs = read_tables(
        spark, data_dir, "customer_orders", "item_catalog", "storage_locations"
    )
    return picking.build_worklists(*inputs, visible_to)


def picking_task_search(
    spark: SparkSession,
    data_dir: str,
    *,
    search: str = "",
    filters: Filters = None,
    sort: Sequence[str] = ("created_at",),
) -> DataFrame:
    """Search picking tasks of any status by filters and terms in the task ID, order ID or item name; rank by `sort`."""
    orders, items, locations = read_tables(
        spark, data_dir, "customer_orders", "item_catalog", "storage_locations"
    )
    tasks = picking.with_item_name_and_zone(
        picking.explode_picking_tasks(orders), items, locations
    )
    matches = tasks.filter(
        build_filter_condition(filters)
        & has_all_terms(["task_id", "order_id", "item_name"], search)
    )
    ranked = with_row_number(
        matches, [], parse_sort_order([*sort, "task_id", "order_id"]), "rank_no"
    )
    return ranked.select("rank_no", *matches.columns)


def order_statistics(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: TimestampLike = DEFAULT_AS_OF,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
) -> DataFrame:
    """Compute status and priority counts, completion rate, mean value and backlog for orders created in a time range."""
    return order_reports.statistics(_read_orders(spark, data_dir, start, end), as_of)


def overdue_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: TimestampLike = DEFAULT_AS_OF,
    filters: Filters = None,
) -> DataFrame:
    """Return orders past their required date; `still_open` flags those that have not shipped yet."""
    return order_reports.find_overdue_orders(
        _read_orders(spark, data_dir).filter(build_filter_condition(filters)), as_of
    )


def order_search(
    spark: SparkSession,
    data_dir: str,
    *,
    search: str = "FRAGILE trad",
    filters: Filters = _NORMAL_PRIORITY,
    start: TimestampLike | None = "2023-09-01T00:00:00Z",
    end: TimestampLike | None = DEFAULT_AS_OF,
    sort: Sequence[str] = ("-total_value",),
    overdue_only: bool = False,
    as_of: TimestampLike = DEFAULT_AS_OF,
) -> DataFrame:
    """Search orders by filters, creation time and terms in the order ID, customer name or notes; rank by `sort`."""
    detail_columns = ("customer_name", "status", "created_at", "total_value")
    condition = build_filter_condition(filters) & has_all_terms(
        order_reports.SEARCH_FIELDS, search
    )
    if overdue_only:
        condition &= order_reports.is_open_and_overdue(as_of)
    matches = _read_orders(spark, data_dir, start, end).filter(condition)
    required_columns = dict.fromkeys(
        [
            "order_id",
            *detail_columns,
            *[sort_key.removeprefix("-") for sort_key in sort],
        ]
    )
    ranked = with_row_number(
        matches.select(*required_columns),
        [],
        parse_sort_order([*sort, "order_id"]),
        "rank_no",
    )
    return ranked.select("order_id", "rank_no", *detail_columns)


def customer_directory(
    spark: SparkSession, data_dir: str, *, search: str = "", filters: Filters = None
) -> DataFrame:
    """Return customers with their order counts, matching the filters and search terms in the customer ID or name."""
    customers = order_reports.summarize_customers(_read_orders(spark, data_dir))
    return customers.filter(
        build_filter_condition(filters)
        & has_all_terms(["customer_id", "customer_name"], search)
    )


def customer_order_documents(
    spark: SparkSession, data_dir: str, *, customer_id: str | None = None
) -> DataFrame:
    """Return each customer's orders, newest first, with nested lines (item name and price) and status history."""
    orders = _read_orders(spark, data_dir).filter(
        build_filter_condition({"customer_id": customer_id})
    )
    return order_reports.documents(orders, read_table(spark, data_dir, "item_catalog"))


def order_status_history(
    spark: SparkSession, data_dir: str, *, filters: Filters = None
) -> DataFrame:
    """Return each order's status transitions and the user who made them, numbered newest first."""
    return order_reports.status_history(_read_orders(spark, data_dir)).filter(
        build_filter_condition(filters)
    )


def order_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit stored orders, lines, tasks and status histories for business rule violations."""
    return order_reports.find_rule_violations(_read_orders(spark, data_dir))


def shipment_tracking_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shipment's delivery flags, days in transit, tracking URL and latest delivery attempt."""
    return shipments.get_tracking_status(read_table(spark, data_dir, "shipments"))


def carrier_delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate success rate, delivery time, late deliveries and cost by carrier and service level."""
    return shipments.compute_carrier_performance(
        *read_tables(spark, data_dir, "shipments", "customer_orders")
    )


def _read_orders(
    spark: SparkSession,
    data_dir: str,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
) -> DataFrame:
    return read_table(spark, data_dir, "customer_orders").filter(
        clock.in_time_range("created_at", start, end)
    )
