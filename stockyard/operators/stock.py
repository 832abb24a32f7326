"""Reports on stock levels, storage locations and suppliers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, count_if, sort_array, struct

from stockyard.functions import stats
from stockyard.functions.text import contains_ignoring_case
from stockyard.operators.listing import Filters, build_filter_condition
from stockyard.operators.ordering import with_row_number


def sum_stock_per_item(stock_levels: DataFrame) -> DataFrame:
    return stock_levels.groupBy("item_id").agg(
        F.sum("quantity").alias("total_stock"), count("*").alias("location_count")
    )


def active(items_or_locations: DataFrame, filters: Filters = None) -> DataFrame:
    return items_or_locations.filter(col("is_active") & build_filter_condition(filters))


def with_reorder_check(items: DataFrame, stock_levels: DataFrame) -> DataFrame:
    """Add `total_stock`, `location_count` and `needs_reorder`. Totals default to 0 for items without stock rows."""
    items_with_stock = items.join(
        sum_stock_per_item(stock_levels), "item_id", "left"
    ).fillna(0, ["total_stock", "location_count"])
    return items_with_stock.withColumn(
        "needs_reorder", col("total_stock") <= col("reorder_point")
    )


def build_location_report(
    locations: DataFrame, stock_levels: DataFrame, items: DataFrame
) -> DataFrame:
    """Return each location's utilization and stock array, sorted by zone. See `build_zone_listing` for a row per item.

    The narrow rows are range-partitioned before aggregation, so each array is built once and never shuffled.
    """
    sort_cols = ("warehouse_zone", "location_id")
    detail_cols = ("location_type", "capacity", "current_utilization")
    stock_with_names = stock_levels.join(
        items.select("item_id", "item_name"), "item_id", "left"
    )
    stock_entries = stock_with_names.select(
        "location_id", struct("item_id", "item_name", "quantity").alias("held")
    )
    utilization = stats.percent(col("current_utilization"), col("capacity")).alias(
        "utilization_percentage"
    )
    return (
        locations.select(*sort_cols, *detail_cols)
        .join(stock_entries, "location_id", "left")
        .repartitionByRange(*sort_cols)
        .groupBy(*sort_cols, *detail_cols)
        .agg(sort_array(collect_list("held")).alias("stock"))
        .select("location_id", "warehouse_zone", *detail_cols, utilization, "stock")
        .orderBy(*sort_cols)
    )


def build_zone_listing(
    stock_levels: DataFrame, items: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return stock rows with a matching item and location, numbered within each zone by item name and location."""
    stock_rows = (
        stock_levels.join(items, "item_id")
        .join(locations, "location_id")
        .select(
            "item_id",
            "location_id",
            "warehouse_zone",
            "item_name",
            "category",
            "quantity",
            "last_updated",
        )
    )
    numbered = with_row_number(
        stock_rows,
        ["warehouse_zone"],
        ["item_name", "location_id", "item_id"],
        "line_no",
    )
    return numbered.select(*stock_rows.columns[:3], "line_no", *stock_rows.columns[3:])


def build_supplier_directory(items: DataFrame, country: str = "") -> DataFrame:
    """Return active suppliers whose country contains `country`, ranked by name, with their active item counts."""
    suppliers = (
        items.filter(
            col("supplier_active") & contains_ignoring_case("supplier_country", country)
        )
        .groupBy("supplier_id", "supplier_name", "supplier_country")
        .agg(count_if("is_active").alias("active_items"))
    )
    numbered = with_row_number(
        suppliers, [], ["supplier_name", "supplier_id", "supplier_country"], "rank_no"
    )
    return numbered.select("rank_no", *suppliers.columns)
