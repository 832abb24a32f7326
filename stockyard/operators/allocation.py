"""Allocate order lines to the stock locations they are picked from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    inline,
    isnull,
    least,
    length,
    lit,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    to_json,
    when,
)

from stockyard.functions import clock
from stockyard.operators.joins import skew_safe_join
from stockyard.operators.order_status import build_history_entry
from stockyard.operators.ordering import OrderedGroups, sum_before


def find_shortages(orders: DataFrame, stock_levels: DataFrame) -> DataFrame:
    """Return the order lines whose quantity exceeds the item's total stock across all locations."""
    stock_totals = (
        stock_levels.filter("quantity > 0")
        .groupBy("item_id")
        .agg(F.sum("quantity").alias("total_stock"))
    )
    lines = skew_safe_join(get_lines_to_pick(orders), stock_totals, "item_id")
    available = coalesce("total_stock", lit(0)).alias("available")
    return lines.select("order_id", "item_id", "needed", available).filter(
        "needed > available"
    )


def allocate(orders: DataFrame, stock_levels: DataFrame) -> DataFrame:
    """Build picking tasks, using the locations with the most stock first. Expects no shortages, see `find_shortages`.

    A line uses a location if the cumulative stock of the preceding locations is below the quantity needed. To avoid
    joining every line to every location of its item, locations are bucketed by the bit length of that cumulative
    stock, and a line joins only the buckets up to its needed quantity.
    """
    in_stock = stock_levels.filter("quantity > 0").select(
        "item_id", "location_id", "quantity"
    )
    ranked_locations = OrderedGroups.of(
        in_stock, ["item_id"], [desc("quantity"), "location_id"]
    ).with_running(ahead=sum_before(col("quantity")), earlier=sum_before(lit(1)))

    def bit_length(quantity: Column) -> Column:
        return length(F.bin(quantity))

    needed = col("needed")
    preceding_stock = col("ahead")
    pick_no = (col("earlier") + 1).cast("int")
    return (
        get_lines_to_pick(orders)
        .withColumn("band", explode(sequence(lit(1), bit_length(needed - 1))))
        .join(
            ranked_locations.rows.withColumn("band", bit_length(preceding_stock)),
            ["item_id", "band"],
        )
        .filter(preceding_stock < needed)
        .select(
            "order_id",
            "item_id",
            "location_id",
            pick_no.alias("pick_no"),
            least("quantity", needed - preceding_stock)
            .cast("int")
            .alias("quantity_to_pick"),
            task_id().alias("task_id"),
        )
    )


def task_id() -> Column:
    """Return a deterministic task id derived from the order, item and location ids."""
    digest = sha2(to_json(array("order_id", "item_id", "location_id")), 256)
    return concat(lit("PICK-"), substring(digest, 1, 32))


def with_allocated_tasks(
    orders: DataFrame, tasks: DataFrame, created_at: Column
) -> DataFrame:
    """Append the allocated tasks to each order's `picking_tasks` with status pending."""
    pending_task = struct(
        "task_id",
        "item_id",
        "location_id",
        "quantity_to_pick",
        lit(0).alias("quantity_picked"),
        lit("pending").alias("status"),
        lit("").alias("assigned_to"),
        created_at.alias("created_at"),
    )
    new_tasks = tasks.groupBy("order_id").agg(
        sort_array(collect_list(pending_task)).alias("new_tasks")
    )
    all_tasks = concat("picking_tasks", coalesce("new_tasks", array()))
    return (
        orders.join(new_tasks, "order_id", "left")
        .withColumn("picking_tasks", all_tasks)
        .select(*orders.columns)
    )


def apply_allocations(
    orders: DataFrame,
    tasks: DataFrame,
    shortages: DataFrame,
    allocated_at: clock.TimestampLike,
    user_name: str,
) -> DataFrame:
    """Append the tasks and transition processing orders with no shortage to picking; other orders keep their status."""
    rejected_orders = shortages.select(
        "order_id", lit(True).alias("is_refused")
    ).distinct()
    history_entry = build_history_entry(
        lit("processing"), lit("picking"), lit(user_name), clock.at(allocated_at)
    )
    updates = {
        "status": lit("picking"),
        "status_history": concat("status_history", array(history_entry)),
    }
    should_transition = (col("status") == "processing") & isnull("is_refused")
    return (
        with_allocated_tasks(orders, tasks, clock.at(allocated_at))
        .join(rejected_orders, "order_id", "left")
        .withColumns(
            {
                name: when(should_transition, value).otherwise(col(name))
                for name, value in updates.items()
            }
        )
        .select(*orders.columns)
    )


def get_lines_to_pick(orders: DataFrame) -> DataFrame:
    lines = orders.select("order_id", inline("order_lines"))
    return lines.filter("quantity > 0").select(
        "order_id", "item_id", col("quantity").alias("needed")
    )
