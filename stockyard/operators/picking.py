"""Replay picking task requests and build per-worker worklists."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    forall,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from stockyard.functions.classify import (
    all_matching_labels,
    first_matching_label,
    translate,
)
from stockyard.operators.joins import skew_safe_join
from stockyard.operators.ordering import with_row_number, get_top_rows

# The status that a task must have for each kind of request.
REQUIRED_STATUS_BY_ACTION = {
    "assign": "pending",
    "start": "assigned",
    "complete": "in_progress",
}
OPEN_TASK_STATUSES = tuple(REQUIRED_STATUS_BY_ACTION.values())


def explode_picking_tasks(orders: DataFrame, *order_columns: str) -> DataFrame:
    return orders.select("order_id", *order_columns, inline("picking_tasks"))


def is_ready_to_pack() -> Column:
    """Check that an order has at least one task, all tasks are completed and all lines are fully picked."""
    all_completed = forall("picking_tasks", lambda task: task.status == "completed")
    all_picked = forall(
        "order_lines", lambda line: line.picked_quantity >= line.quantity
    )
    return (size("picking_tasks") > 0) & all_completed & all_picked


def get_task_requests(order_requests: DataFrame) -> DataFrame:
    """Return the assign, start and complete requests, with `place` as their sort key."""
    return order_requests.filter(col("kind").isin(*REQUIRED_STATUS_BY_ACTION)).select(
        "request_id",
        "requested_at",
        "kind",
        "task_id",
        "user_name",
        col("assigned_to").alias("new_worker"),
        col("quantity_picked").alias("picked"),
        struct("requested_at", "request_id").alias("place"),
    )


def with_task_progress(tasks: DataFrame, requests: DataFrame) -> DataFrame:
    """Add `worker`, `request_count` and the sort keys of the applied `assign`, `start` and `complete` requests.

    Task status only moves forward, so each transition is the earliest valid request after the previous transition.
    A min aggregation finds it without an ordered pass over the task's requests.
    """
    kind = col("kind")
    sort_key = col("place")
    status = col("status")
    assignment = when(
        (kind == "assign") & (col("new_worker") != ""), struct("place", "new_worker")
    )
    request_summary = requests.groupBy("task_id").agg(
        count("*").alias("request_count"), F.min(assignment).alias("first")
    )
    first_assignment = when(status == "pending", col("first"))

    # Derive the transitions from the requests alone, for each possible initial task status.
    # This computes them only once, even when many orders share a task ID.
    join_keys = ["task_id", "worker", "status"]
    worker_requests = requests.withColumnRenamed("user_name", "worker")
    initial_statuses = all_matching_labels(
        {"assigned": lit(True), "pending": sort_key > col("first.place")}
    )
    starts = (
        skew_safe_join(
            worker_requests.filter(kind == "start"), request_summary, "task_id"
        )
        .withColumn("status", explode(initial_statuses))
        .groupBy(*join_keys)
        .agg(F.min(sort_key).alias("start"))
    )
    completion_requests = worker_requests.filter(kind == "complete")
    candidate_completions = (
        completion_requests.join(starts, ["task_id", "worker"])
        .filter(sort_key > col("start"))
        .unionByName(
            completion_requests.withColumn("status", lit("in_progress")),
            allowMissingColumns=True,
        )
        .groupBy(*join_keys, "picked")
        .agg(F.min(sort_key).alias("complete"))
    )

    tasks_with_worker = skew_safe_join(tasks, request_summary, "task_id").select(
        *tasks.columns,
        "request_count",
        first_assignment.place.alias("assign"),
        coalesce(first_assignment.new_worker, "assigned_to").alias("worker"),
    )
    completions = (
        tasks_with_worker.filter(status.isin(*OPEN_TASK_STATUSES))
        .join(candidate_completions, join_keys)
        .filter(col("picked").between(0, col("quantity_to_pick")))
        .groupBy("order_id", "task_id")
        .agg(
            F.min(struct("complete", col("picked").alias("newly_picked"))).alias(
                "earliest"
            )
        )
        .select("order_id", "task_id", "earliest.*")
    )
    return skew_safe_join(tasks_with_worker, starts, join_keys).join(
        completions, ["order_id", "task_id"], "left"
    )


def get_final_tasks(progress: DataFrame) -> DataFrame:
    """Return the final state of each task from the output of `with_task_progress`."""
    applied_count = sum(
        isnotnull(action).cast("int") for action in REQUIRED_STATUS_BY_ACTION
    )
    return progress.select(
        "order_id",
        "task_id",
        _derive_task_status(isnotnull).alias("status"),
        col("worker").alias("assigned_to"),
        coalesce("newly_picked", "quantity_picked").alias("quantity_picked"),
        col("assign.requested_at").alias("assigned_at"),
        col("start.requested_at").alias("started_at"),
        col("complete.requested_at").alias("completed_at"),
        (coalesce("request_count", lit(0)) - applied_count).alias("refused_count"),
        "item_id",
        "location_id",
        "quantity_to_pick",
    )


def deduplicate_tasks(progress: DataFrame) -> DataFrame:
    """Deduplicate by `task_id`, keeping the row with the lowest `order_id` when several orders share a task ID."""
    return get_top_rows(progress, ["order_id"], 1, ["task_id"]).drop("rank_no")


def with_task_request_outcomes(requests: DataFrame, progress: DataFrame) -> DataFrame:
    """Add the task's order, item and location to each request, plus `outcome`: 'applied' or the rejection reason."""
    kind, picked = col("kind"), col("picked")
    status_before = _derive_task_status(lambda action: col(action) < col("place"))
    rejection_rules = {
        "unknown_task": isnull("order_id"),
        "wrong_status": status_before != translate(kind, REQUIRED_STATUS_BY_ACTION),
        "no_worker": (kind == "assign") & (coalesce("new_worker", lit("")) == ""),
        "wrong_worker": (kind != "assign") & (col("user_name") != col("worker")),
        "invalid_quantity": (kind == "complete")
        & (picked.isNull() | ~picked.between(0, col("quantity_to_pick"))),
    }
    return skew_safe_join(requests, deduplicate_tasks(progress), "task_id").select(
        *requests.columns,
        "order_id",
        "item_id",
        "location_id",
        first_matching_label(rejection_rules, "applied").alias("outcome"),
    )


def apply_picking_progress(orders: DataFrame, progress: DataFrame) -> DataFrame:
    """Update each order's picking tasks and add the newly picked quantities to its lines.

    `last_pick` holds the sort key and worker of the order's latest completion, or null if there is none.
    """
    task_update = struct(
        _derive_task_status(isnotnull).alias("status"),
        col("worker").alias("assigned_to"),
        coalesce("newly_picked", "quantity_picked").alias("quantity_picked"),
    )
    updates_by_order = (
        progress.filter(coalesce(*REQUIRED_STATUS_BY_ACTION).isNotNull())
        .groupBy("order_id", "item_id")
        .agg(
            collect_list(struct("task_id", task_update)).alias("tasks"),
            F.sum("newly_picked").alias("units"),
            F.max(col("complete").withField("user_name", col("worker"))).alias("last"),
        )
        .groupBy("order_id")
        .agg(
            map_from_entries(flatten(collect_list("tasks"))).alias("task_updates"),
            map_from_entries(collect_list(struct("item_id", "units"))).alias("picks"),
            F.max("last").alias("last_pick"),
        )
    )

    def update_task(task: Column) -> Column:
        new_values = try_element_at("task_updates", task.task_id)
        for name in ("status", "assigned_to", "quantity_picked"):
            task = task.withField(name, coalesce(new_values[name], task[name]))
        return task

    def update_line(line: Column) -> Column:
        picked_units = coalesce(try_element_at("picks", line.item_id), lit(0))
        return line.withField(
            "picked_quantity", (line.picked_quantity + picked_units).cast("int")
        )

    updaters = {"picking_tasks": update_task, "order_lines": update_line}
    return (
        orders.join(updates_by_order, "order_id", "left")
        .withColumns(
            {name: transform(name, updater) for name, updater in updaters.items()}
        )
        .select(*orders.columns, "last_pick")
    )


def stock_out_requests(progress: DataFrame) -> DataFrame:
    """Build a `stock_out` movement request for each task completion that picked at least one unit."""
    return progress.filter(col("newly_picked") > 0).select(
        "complete.request_id",
        lit(None).cast("long").alias("bulk_id"),
        "complete.requested_at",
        col("worker").alias("user_name"),
        lit("stock_out").alias("action"),
        "item_id",
        "location_id",
        lit(None).cast("string").alias("destination_id"),
        col("newly_picked").alias("quantity"),
        col("order_id").alias("reference_id"),
        concat(lit("Task "), "task_id").alias("notes"),
    )


def build_worklists(
    orders: DataFrame,
    items: DataFrame,
    locations: DataFrame,
    visible_to: str | None = None,
) -> DataFrame:
    """Build each worker's queue of open tasks, numbered oldest first. Pending tasks are queued under worker ''.

    If `visible_to` is set, return only that worker's queue and the pending queue.
    """
    worker = when(col("status") == "pending", "").otherwise(col("assigned_to"))
    is_open = col("status").isin(*OPEN_TASK_STATUSES)
    tasks = (
        explode_picking_tasks(orders, "priority")
        .filter(is_open)
        .withColumn("worker", worker)
    )
    if visible_to is not None:
        tasks = tasks.filter(col("worker").isin("", visible_to))
    queued_tasks = with_row_number(
        tasks, ["worker"], ["created_at", "task_id", "order_id"], "queue_no"
    )
    return with_item_name_and_zone(queued_tasks, items, locations).select(
        "order_id",
        "task_id",
        "worker",
        "queue_no",
        "status",
        "priority",
        "item_id",
        "item_name",
        "location_id",
        "warehouse_zone",
        "quantity_to_pick",
    )


def with_item_name_and_zone(
    tasks: DataFrame, items: DataFrame, locations: DataFrame
) -> DataFrame:
    enriched_tasks = tasks.join(items, "item_id", "left").join(
        locations, "location_id", "left"
    )
    return enriched_tasks.select(*tasks.columns, "item_name", "warehouse_zone")


def _derive_task_status(is_applied: Callable[[str], Column]) -> Column:
    action_by_status = {
        "completed": "complete",
        "in_progress": "start",
        "assigned": "assign",
    }
    return coalesce(
        first_matching_label(
            {status: is_applied(action) for status, action in action_by_status.items()}
        ),
        "status",
    )
