"""The order status state machine and replay of status change requests."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    get,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from stockyard.functions.classify import first_matching_label, translate
from stockyard.operators.joins import skew_safe_join
from stockyard.session import checkpoint

STATUS_SEQUENCE = (
    "pending",
    "confirmed",
    "processing",
    "picking",
    "packed",
    "shipped",
    "delivered",
    "returned",
)
CANCELLABLE_STATUSES = STATUS_SEQUENCE[:4]
OPEN_STATUSES = STATUS_SEQUENCE[:5]
PRIORITIES = ("low", "normal", "high", "urgent")

# Maximum number of an order's requests collected into one list before pruning those that can never be applied.
MAX_LIST_LENGTH = 2048
_SHORT_LIST_LENGTH = 32


def is_valid_transition(from_status: Column, to_status: Column) -> Column:
    """Check whether a transition advances to the next status or cancels an order that is not yet packed."""
    is_next = translate(from_status, dict(pairwise(STATUS_SEQUENCE))) == to_status
    return (
        is_next | (from_status.isin(*CANCELLABLE_STATUSES) & (to_status == "cancelled"))
    ).eqNullSafe(True)


def get_status_requests(order_requests: DataFrame) -> DataFrame:
    status_requests = order_requests.filter(col("kind") == "set_status")
    return status_requests.select(
        "request_id", "requested_at", "order_id", "new_status", "user_name"
    )


def compute_status_paths(orders: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each order's initial status and shipped date, plus `path`, the ordered array of applied requests.

    `requests` is the output of `get_status_requests`.
    """
    steps = requests.filter(
        col("order_id").isNotNull()
        & col("new_status").isin(*STATUS_SEQUENCE, "cancelled")
    ).select(
        "order_id",
        struct("requested_at", "request_id", "new_status", "user_name").alias("step"),
    )
    request_lists = _collect_pruned_requests(steps)
    path = _filter_valid_transitions(coalesce("steps", array()), col("status"))
    return orders.join(request_lists, "order_id", "left").select(
        "order_id", "status", "shipped_date", path.alias("path")
    )


def with_request_outcomes(requests: DataFrame, order_paths: DataFrame) -> DataFrame:
    """Add each request's `outcome`, the order's status before and after it, and the `shipped_date` as of that request."""
    sort_key = struct("requested_at", "request_id")
    path_prefix = F.filter("path", lambda step: _place(step) <= sort_key)
    joined = skew_safe_join(requests, order_paths, "order_id").withColumn(
        "path", path_prefix
    )

    path = col("path")
    is_applied = _last(path).request_id == col("request_id")
    previous_step = when(is_applied, try_element_at(path, lit(-2))).otherwise(
        _last(path)
    )
    return joined.select(
        *requests.columns,
        first_matching_label(
            {"unknown_order": isnull("status"), "applied": is_applied}, "refused"
        ).alias("outcome"),
        coalesce(previous_step.new_status, "status").alias("status_before"),
        coalesce(_last(path).new_status, "status").alias("status_after"),
        _shipped_date(path).alias("shipped_date"),
    )


def apply_status_paths(orders: DataFrame, order_paths: DataFrame) -> DataFrame:
    """Set each order's final status and shipped date, and append the applied transitions to `status_history`."""
    path = col("path")
    updates = {
        "status": coalesce(_last(path).new_status, "status"),
        "shipped_date": _shipped_date(path),
    }
    return (
        orders.join(order_paths.select("order_id", "path"), "order_id")
        .withColumn(
            "status_history", concat("status_history", _build_history_entries())
        )
        .withColumns(updates)
        .drop("path")
    )


def build_history_rows(order_paths: DataFrame) -> DataFrame:
    """Return one status history row per applied request."""
    entries = zip_with(
        "path",
        _build_history_entries(),
        lambda step, entry: entry.withField("request_id", step.request_id),
    )
    return order_paths.select("order_id", inline(entries))


def build_history_entry(
    from_status: Column, to_status: Column, changed_by: Column, changed_at: Column
) -> Column:
    return struct(
        from_status.alias("from_status"),
        to_status.alias("to_status"),
        changed_by.alias("changed_by"),
        changed_at.alias("changed_at"),
    )


def _build_history_entries() -> Column:
    def to_history_entry(step: Column, i: Column) -> Column:
        from_status = coalesce(get("path", i - 1).new_status, "status")
        return build_history_entry(
            from_status, step.new_status, step.user_name, step.requested_at
        )

    return transform("path", to_history_entry)


def _filter_valid_transitions(steps: Column, initial_status: Column) -> Column:
    def append_if_valid(path: Column, step: Column) -> Column:
        current_status = coalesce(_last(path).new_status, initial_status)
        return when(
            is_valid_transition(current_status, step.new_status),
            concat(path, array(step)),
        ).otherwise(path)

    return aggregate(steps, F.slice(steps, 1, 0), append_if_valid)


def _collect_pruned_requests(steps: DataFrame) -> DataFrame:
    """Collect each order's requests into a sorted array, aggregating by chunk, then by partition, then by order.

    At each level, long lists are pruned of requests that would be rejected whatever the order's status at the start
    of the list. These have no effect, so replaying the rest gives the same path. Statuses only move forward, so a
    pruned list holds a few dozen requests at most.
    """
    chunk_columns = {
        "partition": spark_partition_id(),
        "stretch": floor(monotonically_increasing_id() / MAX_LIST_LENGTH),
    }
    sorted_steps = steps.repartitionByRange("order_id", "step").sortWithinPartitions(
        "order_id", "step"
    )
    request_lists = checkpoint(sorted_steps.withColumns(chunk_columns)).withColumn(
        "steps", array("step")
    )
    candidates = flatten(
        transform(
            lit(list(STATUS_SEQUENCE)),
            lambda status: _filter_valid_transitions(col("steps"), status),
        )
    )
    pruned = when(
        size("steps") > _SHORT_LIST_LENGTH, sort_array(array_distinct(candidates))
    ).otherwise(col("steps"))
    for level_keys in (["partition", "stretch"], ["partition"], []):
        merged_steps = sort_array(flatten(collect_list("steps"))).alias("steps")
        request_lists = (
            request_lists.groupBy("order_id", *level_keys)
            .agg(merged_steps)
            .withColumn("steps", pruned)
        )
    return request_lists


def _place(step: Column) -> Column:
    return struct(
        step.requested_at.alias("requested_at"), step.request_id.alias("request_id")
    )


def _last(steps: Column) -> Column:
    return try_element_at(steps, lit(-1))


def _shipped_date(path: Column) -> Column:
    return coalesce(
        _last(F.filter(path, lambda step: step.new_status == "shipped")).requested_at,
        "shipped_date",
    )
