"""Replay order, picking and stock requests in sequence, so each request sees the effects of earlier ones.

Almost all state is local to one item: its movements, the selection of its best-stocked locations, and its picking
tasks. Items are therefore processed in parallel (`item_fold`). Only two checks involve a whole order:

- an allocation fails if any of the order's items has insufficient stock;
- a completion is rejected if it would finish an order that is not in picking, and so cannot be packed.

The first pass optimistically assumes that both checks succeed. Its results are then validated per order, and only
items with an incorrect assumption are reprocessed. An event depends only on earlier events, so each pass corrects the
earliest incorrect assumption, and the result is exact once none remain. Order statuses are then derived from the
applied transitions.

Each item's events are streamed in order through one Spark task, because location selection depends on all prior picks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    flatten,
    inline,
    inline_outer,
    isnull,
    lead,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

from stockyard.functions.classify import first_matching_label
from stockyard.operators import (
    allocation,
    item_fold,
    ledger,
    order_intake,
    order_reports,
    order_status,
    picking,
)
from stockyard.operators.joins import (
    skew_safe_join,
    filter_by_matching_keys,
    union_by_name,
)
from stockyard.operators.ledger import REQUEST_ORDER
from stockyard.session import (
    Materializer,
    run_concurrently,
    materialize,
    scratch_tables,
    spread,
    estimate_num_tasks,
)

# Pickle `item_fold` by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(item_fold)

# Tie-break order for requests with the same timestamp.
LOGS = ("movement_requests", "order_requests", "order_followups")

# Request IDs are only unique per log. This module makes them global by adding the log's index times this offset.
_IDS_PER_LOG = f"{10**20}BD"
_WORK = tuple(picking.REQUIRED_STATUS_BY_ACTION)
_SIGNAL = (
    *REQUEST_ORDER,
    "order_id",
    "item_id",
    "kind",
    "planned_status",
    "is_refused",
    "outcome",
    "closes",
    "opened",
)


@dataclass(frozen=True)
class FulfilmentResult:
    """Replay output. `history` has one row per request with its `outcome`; the rest reflect the applied requests."""

    history: DataFrame
    orders: DataFrame
    status_history: DataFrame
    movements: DataFrame
    stock_levels: DataFrame


def replay(
    order_requests: DataFrame,
    followups: DataFrame,
    movement_requests: DataFrame,
    orders: DataFrame,
    stock_levels: DataFrame,
    items: DataFrame,
    locations: DataFrame,
) -> FulfilmentResult:
    """Apply requests ordered by time, log and ID. A task ID shared by several orders resolves to the first order."""
    spark = orders.sparkSession
    intake, movements = run_concurrently(
        spark,
        lambda: materialize(
            _with_global_request_id(
                order_intake.validate_new_orders(order_requests, orders, items),
                "order_requests",
            )
        ),
        lambda: materialize(
            _with_global_request_id(
                ledger.validate_requests(movement_requests, items, locations),
                "movement_requests",
            )
        ),
    )
    new_orders = order_intake.to_customer_orders(
        intake, order_reports.summarize_customers(orders)
    )
    all_orders, requests = run_concurrently(
        spark,
        lambda: materialize(orders.unionByName(new_orders)),
        lambda: materialize(
            _merge_request_logs(
                order_requests, followups, order_intake.build_new_orders(intake), orders
            )
        ),
    )
    status_requests = order_status.get_status_requests(requests)
    with scratch_tables(spark) as materialize_temp:
        order_items, planned_paths = run_concurrently(
            spark,
            lambda: materialize_temp(_shares(all_orders)),
            lambda: materialize_temp(
                order_status.compute_status_paths(all_orders, status_requests)
            ),
        )
        events = union_by_name(
            _build_stock_events(stock_levels, movements),
            _build_order_events(requests, planned_paths, order_items),
        )
        event_results = _resolve_events(
            materialize_temp(_with_withdrawal_errors(events, items, locations)),
            _build_static_signals(order_items, status_requests),
            materialize_temp,
        )

    transitions = (
        event_results.where("new_status IS NOT NULL AND outcome = 'applied'")
        .select(*status_requests.columns)
        .distinct()
    )
    status_paths, picked_orders = run_concurrently(
        spark,
        lambda: materialize(
            order_status.compute_status_paths(
                all_orders, status_requests.union(transitions)
            )
        ),
        lambda: materialize(
            _apply_picking_results(
                all_orders, event_results.where("outcome = 'applied'")
            )
        ),
    )
    ledger_entries = _build_ledger(event_results, movements)
    return FulfilmentResult(
        history=_split_global_id(
            _build_request_history(
                intake,
                movements,
                order_status.with_request_outcomes(requests, status_paths),
                event_results,
            )
        ),
        orders=order_status.apply_status_paths(picked_orders, status_paths),
        status_history=_split_global_id(
            order_intake.build_initial_history_rows(intake).unionByName(
                order_status.build_history_rows(status_paths)
            )
        ),
        movements=_split_global_id(ledger_entries),
        stock_levels=ledger.apply_legs_to_stock(stock_levels, ledger_entries),
    )


def _with_global_request_id(requests: DataFrame, log: str) -> DataFrame:
    return requests.withColumn("request_id", _global_id("request_id", log))


def _global_id(column: str, log: str) -> Column:
    return expr(f"CAST({column} + {LOGS.index(log)} * {_IDS_PER_LOG} AS decimal(21,0))")


def _split_global_id(rows: DataFrame) -> DataFrame:
    """Split the global request ID into `source_log` and that log's original `request_id`."""
    log_index = f"int(round(double(request_id) / {_IDS_PER_LOG}))"
    id_exprs = (
        f"array{LOGS}[{log_index}] AS source_log",
        f"bigint(request_id - {log_index} * {_IDS_PER_LOG}) AS request_id",
    )
    return rows.selectExpr(*id_exprs, *rows.drop("request_id").columns)


def _merge_request_logs(
    order_requests: DataFrame,
    followups: DataFrame,
    new_orders: DataFrame,
    orders: DataFrame,
) -> DataFrame:
    """Union non-create requests and attach any stored `task` they reference. `order_id` is null before creation."""
    is_task_action = col("kind").isin(*_WORK)
    direct_requests = _with_global_request_id(
        order_requests.where("kind != 'create'"), "order_requests"
    )
    task = struct("location_id", "quantity_to_pick", "status", "assigned_to").alias(
        "task"
    )
    tasks = picking.deduplicate_tasks(picking.explode_picking_tasks(orders)).select(
        "task_id", "order_id", "item_id", task
    )
    stored_task_requests = skew_safe_join(
        direct_requests.where(is_task_action).drop("order_id"), tasks, "task_id"
    )

    followups = _with_global_request_id(followups, "order_followups").withColumn(
        "may_allocate", lit(True)
    )
    create_followups = followups.where("create_request_id IS NOT NULL").drop("order_id")
    create_followups = create_followups.withColumn(
        "creation", _global_id("create_request_id", "order_requests")
    )
    new_order_requests = skew_safe_join(
        create_followups,
        new_orders.selectExpr("request_id AS creation", "order_id"),
        "creation",
    )

    requests_by_order_id = (
        direct_requests.where(~is_task_action),
        followups.where("create_request_id IS NULL"),
    )
    requests = union_by_name(
        *requests_by_order_id, stored_task_requests, new_order_requests
    )
    creation_times = new_orders.selectExpr(
        "order_id", "struct(created_at AS requested_at, request_id) AS birth"
    )
    order_exists = isnull("birth") | (struct(*REQUEST_ORDER) > col("birth"))
    is_known_kind = is_task_action | expr(
        "kind = 'set_status' OR kind = 'allocate' AND may_allocate IS TRUE"
    )
    return skew_safe_join(requests, creation_times, "order_id").select(
        *(*REQUEST_ORDER, "kind", is_known_kind.alias("is_known"), "user_name"),
        when(order_exists & is_known_kind, col("order_id")).alias("order_id"),
        *(
            "new_status",
            "task_id",
            "task",
            "item_id",
            "pick_no",
            "assigned_to",
            "quantity_picked",
        ),
    )


def _shares(orders: DataFrame) -> DataFrame:
    """Return the units `needed` and the initial `open_tasks` and `missing_units` for each order and item.

    An order without lines gets a zero-quantity placeholder, with the order ID as its item ID, so that its allocation
    requests still produce a result.
    """
    lines = orders.select("order_id", inline_outer("order_lines")).selectExpr(
        *(
            "order_id",
            "coalesce(item_id, order_id) AS item_id",
            "coalesce(quantity, 0) AS needed",
        ),
        "bigint(quantity) - picked_quantity AS missing_units",
    )
    tasks = picking.explode_picking_tasks(orders).select(
        "order_id", "item_id", "status"
    )
    return (
        union_by_name(lines, tasks)
        .groupBy("order_id", "item_id")
        .agg(
            F.max("needed").alias("needed"),
            count_if(col("status") != "completed").alias("open_tasks"),
            coalesce(F.max("missing_units"), lit(0)).alias("missing_units"),
        )
    )


def _build_stock_events(stock_levels: DataFrame, movements: DataFrame) -> DataFrame:
    """Union accepted movements with the opening stock, which has a null timestamp and so sorts first."""
    movement_events = ledger.accepted(movements).selectExpr(
        *(*REQUEST_ORDER, *ledger.PAIR, "action", "destination_id"),
        "signed_quantity AS quantity",
        "'movement' AS kind",
    )
    return union_by_name(
        movement_events,
        stock_levels.selectExpr(*ledger.PAIR, "quantity", "'stock' AS kind"),
    )


def _build_order_events(
    requests: DataFrame, planned_paths: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Build one event per picking task action, and one per order line for each eligible allocation.

    Until an order is allocated or packed, its status is `planned_status`, derived from its status requests alone.
    """
    requests_with_status = order_status.with_request_outcomes(
        requests.where("order_id IS NOT NULL AND kind != 'set_status'"), planned_paths
    )
    task_events = skew_safe_join(
        requests_with_status.where("kind != 'allocate'"),
        order_items,
        ["order_id", "item_id"],
        "inner",
    )
    eligible_allocations = requests_with_status.where(
        "kind = 'allocate' AND status_before = 'processing'"
    ).drop("item_id")
    allocation_events = skew_safe_join(
        eligible_allocations,
        order_items.where("needed IS NOT NULL"),
        "order_id",
        "inner",
    )
    next_event_kind = lead("kind").over(
        Window.partitionBy("item_id", "order_id").orderBy(*REQUEST_ORDER)
    )
    return union_by_name(task_events, allocation_events).select(
        *(
            *REQUEST_ORDER,
            "kind",
            "user_name",
            "order_id",
            "item_id",
            "task.location_id",
            "task_id",
            "task",
        ),
        *(
            "pick_no",
            "assigned_to",
            "open_tasks",
            "missing_units",
            col("status_before").alias("planned_status"),
        ),
        expr("if(kind = 'allocate', needed, quantity_picked) AS quantity"),
        next_event_kind.isNull().alias("is_last"),
    )


def _with_withdrawal_errors(
    events: DataFrame, items: DataFrame, locations: DataFrame
) -> DataFrame:
    """Add `fault`, the validation error a withdrawal would get for the event's item or, if known, its location."""
    active_items = items.where("is_active").selectExpr("item_id", "true AS is_item")
    active_locations = locations.where("is_active").selectExpr(
        "location_id", "true AS is_location"
    )
    error_conditions = {
        "unknown_item": "is_item IS NULL",
        "unknown_location": "is_location IS NULL AND location_id IS NOT NULL",
    }
    error = first_matching_label(
        {name: expr(condition) for name, condition in error_conditions.items()}
    )
    joined = skew_safe_join(
        skew_safe_join(events, active_items, "item_id"), active_locations, "location_id"
    )
    return joined.select(*events.columns, error.alias("fault"))


def _build_static_signals(
    order_items: DataFrame, status_requests: DataFrame
) -> DataFrame:
    """Build the signals that are constant across passes: initial open item counts and requests that end picking."""
    initial_open_counts = order_items.groupBy("order_id").agg(
        count_if(expr("open_tasks > 0 OR missing_units > 0")).alias("opened")
    )
    exit_requests = status_requests.where(
        "order_id IS NOT NULL AND new_status IN ('packed', 'cancelled')"
    )
    return union_by_name(
        initial_open_counts,
        exit_requests.selectExpr(*REQUEST_ORDER, "order_id", "'exit' AS kind"),
    )


def _resolve_events(
    events: DataFrame, static_signals: DataFrame, materialize_temp: Materializer
) -> DataFrame:
    """Iterate to convergence and return each request event with its final result and its order's `new_status`, if any."""
    # Each pass waits for the task with the hottest item, so scale the task count to bound that task's other items.
    num_tasks = estimate_num_tasks(events.sparkSession, events.count())

    def run_pass(pass_events: DataFrame, pass_no: int) -> DataFrame:
        return materialize_temp(
            _play(spread(pass_events, num_tasks, "item_id"), pass_no)
        )

    pass_results = [run_pass(events.withColumn("is_refused", lit(False)), 0)]
    validated_signals = materialize_temp(
        _validate_signals(_extract_signals(pass_results[0]), static_signals)
    )
    while not (conflicts := validated_signals.where("is_mistaken")).isEmpty():
        refused_requests = (
            validated_signals.where("must_be_refused")
            .selectExpr("request_id", "true AS is_refused")
            .distinct()
        )
        retry_events = skew_safe_join(
            filter_by_matching_keys(events, conflicts, ["item_id"]),
            refused_requests,
            "request_id",
        )
        pass_results.append(
            run_pass(retry_events.fillna({"is_refused": False}), len(pass_results))
        )
        unchanged_signals = validated_signals.join(
            conflicts.select("item_id").distinct(), "item_id", "left_anti"
        ).select(*_SIGNAL)
        validated_signals = materialize_temp(
            _validate_signals(
                unchanged_signals.union(_extract_signals(pass_results[-1])),
                static_signals,
            )
        )

    all_results = union_by_name(*pass_results)
    latest_passes = all_results.groupBy("item_id").agg(
        F.max("pass_no").alias("pass_no")
    )
    final_results = skew_safe_join(
        all_results, latest_passes, ["item_id", "pass_no"], "left_semi"
    )
    transitions = validated_signals.select("request_id", "item_id", "new_status")
    return materialize(
        final_results.join(transitions, ["request_id", "item_id"], "left")
    )


def _play(events: DataFrame, pass_no: int) -> DataFrame:
    """Run one pass of `item_fold` over `events`, which must already be partitioned by item."""
    result_type = DataType.fromDDL(item_fold.RESULT)
    sorted_events = events.sortWithinPartitions("item_id", *REQUEST_ORDER)
    schema = StructType(
        [*events.schema, StructField("result", result_type)]
    ).toNullable()
    event_results = sorted_events.mapInArrow(
        partial(item_fold.play, result_type=to_arrow_type(result_type)), schema
    )
    result_columns = {name: col("result")[name] for name in result_type.names}
    result_columns |= {
        "location_id": coalesce("result.location_id", "location_id"),
        "pass_no": lit(pass_no),
    }
    return (
        event_results.where("kind != 'stock'")
        .withColumns(result_columns)
        .drop("result", "task")
    )


def _extract_signals(event_results: DataFrame) -> DataFrame:
    """Return the signals: events whose outcome also depends on other items in the same order."""
    return event_results.where(
        "closes OR kind = 'allocate' AND outcome != 'refused'"
    ).select(*_SIGNAL)


def _validate_signals(signals: DataFrame, static_signals: DataFrame) -> DataFrame:
    """Run the order-level checks, flagging signals that `must_be_refused` and incorrect assumptions (`is_mistaken`)."""
    order_window = Window.partitionBy("order_id").orderBy(*REQUEST_ORDER)
    preceding_window = order_window.rowsBetween(Window.unboundedPreceding, -1)
    request_window = order_window.rangeBetween(0, 0)

    def latest_preceding(condition: str) -> Column:
        return F.max(when(expr(condition), struct(*REQUEST_ORDER))).over(
            preceding_window
        )

    last_allocation = latest_preceding("kind = 'allocate' AND outcome = 'applied'")
    last_exit = latest_preceding("kind = 'exit'")
    is_planned_picking = when(
        last_allocation.isNull(), col("planned_status") == "picking"
    )
    is_picking = is_planned_picking.otherwise(
        last_exit.isNull() | (last_exit < last_allocation)
    )
    completes_order = col("closes").eqNullSafe(True) & (
        F.sum("opened").over(preceding_window) == 1
    )
    has_shortage = expr("kind = 'allocate' AND outcome = 'insufficient_stock'")
    validation_columns = {
        "must_be_refused": bool_or(has_shortage).over(request_window)
        | completes_order & ~is_picking,
        "new_status": first_matching_label(
            {"picking": col("kind") == "allocate", "packed": completes_order}
        ),
    }
    validated_signals = (
        union_by_name(signals, static_signals)
        .withColumns(validation_columns)
        .where("item_id IS NOT NULL")
    )
    return validated_signals.withColumn(
        "is_mistaken", ~has_shortage & expr("must_be_refused != is_refused")
    )


def _apply_picking_results(orders: DataFrame, applied: DataFrame) -> DataFrame:
    """Update orders with newly allocated tasks, task progress and the picked quantity of each line."""
    picks = applied.select("order_id", "requested_at", inline("picks"))
    allocated_orders = allocation.with_allocated_tasks(
        orders, picks.withColumn("task_id", allocation.task_id()), col("requested_at")
    )

    def max_for_kind(kind: str, value: Column) -> Column:
        return F.max(when(col("kind") == kind, value))

    task_updates = (
        applied.where(col("kind").isin(*_WORK))
        .groupBy("order_id", coalesce("task_id", allocation.task_id()).alias("task_id"))
        .agg(
            *[max_for_kind(kind, struct(*REQUEST_ORDER)).alias(kind) for kind in _WORK],
            max_for_kind("assign", col("assigned_to")).alias("worker"),
            max_for_kind("complete", col("quantity").cast("int")).alias("newly_picked"),
        )
    )
    progress = picking.explode_picking_tasks(allocated_orders).join(
        task_updates, ["order_id", "task_id"]
    )
    progress = progress.withColumn("worker", coalesce("worker", "assigned_to"))
    return picking.apply_picking_progress(allocated_orders, progress).drop("last_pick")


def _build_ledger(event_results: DataFrame, movements: DataFrame) -> DataFrame:
    """Build the ledger legs for posted events. A pick is recorded as a withdrawal that references its order."""
    posted_events = event_results.where("new_quantity IS NOT NULL")
    movement_details = movements.select(
        "request_id", "user_name", "reference_id", "notes", "signed_quantity"
    )
    posted_movements = (
        posted_events.where("kind = 'movement'")
        .drop("user_name")
        .join(movement_details, "request_id")
    )
    withdrawal_exprs = (
        "'stock_out' AS action",
        "-quantity AS signed_quantity",
        "order_id AS reference_id",
    )
    legs = ledger.legs(
        union_by_name(
            posted_movements,
            posted_events.where("kind = 'complete'")
            .drop("action")
            .selectExpr("*", *withdrawal_exprs),
        )
    )
    balance = "if(leg = 1, new_quantity, destination_quantity)"
    return legs.selectExpr(
        *("request_id", "leg", *ledger.PAIR, "action", "requested_at", "quantity"),
        *(f"{balance} - quantity AS previous_quantity", f"{balance} AS new_quantity"),
        *("user_name", "reference_id", "notes"),
    )


def _build_request_history(
    intake: DataFrame,
    movements: DataFrame,
    order_outcomes: DataFrame,
    event_results: DataFrame,
) -> DataFrame:
    """Union all requests into one schema. Item-level outcomes take precedence where they exist."""
    # For a failed allocation, min() selects 'insufficient_stock' over the other items' 'short_elsewhere'.
    item_outcomes = event_results.groupBy("request_id").agg(
        F.min("outcome").alias("answer"),
        F.max("new_quantity").alias("new_quantity"),
        when(count("picks") > 0, sort_array(flatten(collect_list("picks")))).alias(
            "picks"
        ),
    )
    fallback_outcome = first_matching_label(
        {"unknown_kind": ~col("is_known"), "unknown_task": col("kind").isin(*_WORK)}
    )
    order_outcomes = order_outcomes.withColumn(
        "outcome", coalesce(fallback_outcome, "outcome")
    )
    creation_exprs = (
        "'create' AS kind",
        "coalesce(reject_reason, 'applied') AS outcome",
        "status AS status_after",
    )
    requests = union_by_name(
        order_outcomes.select(
            *REQUEST_ORDER, "kind", "order_id", "outcome", "status_after"
        ),
        intake.selectExpr(*REQUEST_ORDER, "order_id", *creation_exprs),
        movements.selectExpr(
            *REQUEST_ORDER, "'movement' AS kind", "reject_reason AS outcome"
        ),
    )
    resolved_requests = requests.join(item_outcomes, "request_id", "left").withColumn(
        "outcome", coalesce("answer", "outcome")
    )
    return resolved_requests.withColumn(
        "status_after", expr("if(outcome = 'applied', status_after, NULL)")
    ).drop("answer")
