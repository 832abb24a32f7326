"""Jobs that book stock movements and report on items, locations and suppliers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, lit

from stockyard.functions import clock
from stockyard.functions.classify import HIGH_MOVEMENT_RISK_THRESHOLD
from stockyard.operators import ledger, stock
from stockyard.operators.listing import Filters, build_filter_condition
from stockyard.session import checkpoint, run_concurrently
from stockyard.sources.inputs import (
    FILES_PER_BATCH,
    read_table,
    read_tables,
    stream_table,
)
from stockyard.sources.outputs import Output
from stockyard.streaming.stock import StockLevelUpdater

_ANNOTATIONS = ("user_name", "reference_id", "notes")
_MOVEMENT_COLUMNS = (
    "request_id",
    "leg",
    *ledger.PAIR,
    "action",
    "requested_at",
    "quantity",
    "previous_quantity",
    "new_quantity",
    "is_business_hours",
    "shift",
)


def movement_request_validation(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Validate single and bulk stock requests before booking, and quarantine the rejected ones."""
    validated = checkpoint(_read_validated_requests(spark, data_dir))
    Output(spark, output).table("quarantine").replace(ledger.rejected(validated))
    return validated.select("request_id", "reject_reason", "signed_quantity")


def stock_ledger_replay(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Replay valid requests in order, refusing those with insufficient stock; write movements and failed requests."""
    out = Output(spark, output)
    validated = checkpoint(_read_validated_requests(spark, data_dir))
    legs = checkpoint(
        ledger.replay(
            _select_booking_columns(validated),
            read_table(spark, data_dir, "stock_levels"),
        )
    )
    refused = legs.filter("NOT booked AND leg = 1").select(
        "request_id", lit("insufficient_stock").alias("outcome")
    )
    movements, _ = run_concurrently(
        spark,
        lambda: out.table("movements").replace(
            _join_annotations(ledger.movements(legs), validated)
        ),
        lambda: out.table("failed_requests").replace(
            _get_failed_requests(validated, refused)
        ),
    )
    return movements.select(*_MOVEMENT_COLUMNS)


def stock_levels_upsert_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream movement requests and upsert the resulting quantities into a copy of the stock levels table."""
    lookups = read_tables(
        spark, data_dir, "stock_levels", "item_catalog", "storage_locations"
    )
    updater = StockLevelUpdater(Output(spark, output), *lookups)
    return updater.run(
        stream_table(spark, data_dir, "movement_requests", files_per_batch)
    )


def stock_ledger_strict_replay(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Replay with capacity limits and atomic bulk requests; write movements, final levels and failed requests."""
    out = Output(spark, output)
    validated = checkpoint(_read_validated_requests(spark, data_dir))
    stock_levels, locations = read_tables(
        spark, data_dir, "stock_levels", "storage_locations"
    )
    postings = checkpoint(
        ledger.replay_strict(
            _select_booking_columns(validated), stock_levels, locations
        )
    )
    outcomes = ledger.get_strict_outcomes(postings)
    movements = ledger.get_strict_movements(postings)
    run_concurrently(
        spark,
        lambda: out.table("movements").replace(_join_annotations(movements, validated)),
        lambda: out.table("stock_levels").replace(
            ledger.apply_legs_to_stock(stock_levels, movements)
        ),
        lambda: out.table("storage_locations").replace(
            ledger.compute_strict_utilization(postings, locations)
        ),
        lambda: out.table("failed_requests").replace(
            _get_failed_requests(validated, outcomes.filter("outcome != 'applied'"))
        ),
    )
    return outcomes


def location_utilization_replay(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Replay the ledger to compute each location's utilization, and write the updated locations."""
    legs = checkpoint(
        _movements(spark, data_dir).select(
            "location_id", "leg", "quantity", *ledger.REQUEST_ORDER
        )
    )
    utilization = ledger.compute_utilization(
        legs, read_table(spark, data_dir, "storage_locations")
    )
    updated = utilization.withColumn("current_utilization", col("final_utilization"))
    written = Output(spark, output).table("storage_locations").replace(updated)
    return written.select(
        "location_id",
        "final_utilization",
        "peak_utilization",
        "movement_count",
        "overfilling_transfers",
    )


def movement_history(
    spark: SparkSession,
    data_dir: str,
    *,
    filters: Filters = None,
    first_date: date | str | None = None,
    last_date: date | str | None = None,
    min_risk: int = 0,
) -> DataFrame:
    """Return booked movements with their risk score, newest first.

    `filters` accepts `item_id`, `location_id` and `action`. Both date bounds are inclusive.
    """
    lookups = read_tables(spark, data_dir, "item_catalog", "storage_locations")
    condition = build_filter_condition(filters) & clock.in_date_range(
        "requested_at", first_date, last_date
    )
    # Other items and later requests cannot affect the result, so filter them out before the replay.
    item_condition = build_filter_condition({"item_id": (filters or {}).get("item_id")})
    booked = _movements(
        spark,
        data_dir,
        item_condition & clock.in_date_range("requested_at", None, last_date),
    )
    filtered = ledger.with_risk_score(booked, *lookups).filter(
        condition & (col("risk_score") >= min_risk)
    )
    # A global sort samples its input first, so checkpoint to avoid running the replay twice.
    return checkpoint(filtered).orderBy(desc("requested_at"), desc("request_id"), "leg")


def high_risk_movements(
    spark: SparkSession,
    data_dir: str,
    *,
    filters: Filters = None,
    first_date: date | str | None = None,
    last_date: date | str | None = None,
) -> DataFrame:
    """Return movements scored as high risk based on item, quantity and timing. See `movement_history` for options."""
    return movement_history(
        spark,
        data_dir,
        filters=filters,
        first_date=first_date,
        last_date=last_date,
        min_risk=HIGH_MOVEMENT_RISK_THRESHOLD,
    )


def active_item_stock(
    spark: SparkSession, data_dir: str, *, filters: Filters = None
) -> DataFrame:
    """Return active items with their total stock and a reorder flag, sorted by name.

    `filters` accepts `category`, `supplier_id`, `is_perishable`, `is_high_value` or any other item column.
    """
    items, stock_levels = read_tables(spark, data_dir, "item_catalog", "stock_levels")
    item_stock = stock.with_reorder_check(stock.active(items, filters), stock_levels)
    detail_columns = (
        "item_name",
        "category",
        "supplier_name",
        "reorder_point",
        "total_stock",
        "location_count",
    )
    return item_stock.select("item_id", *detail_columns, "needs_reorder").orderBy(
        "item_name", "item_id"
    )


def low_stock_items(
    spark: SparkSession, data_dir: str, *, filters: Filters = None
) -> DataFrame:
    """Return active items at or below their reorder point, sorted by name. See `active_item_stock` for `filters`."""
    return (
        active_item_stock(spark, data_dir, filters=filters)
        .filter("needs_reorder")
        .drop("needs_reorder")
    )


def location_stock_report(
    spark: SparkSession,
    data_dir: str,
    *,
    zone: str | None = None,
    location_type: str | None = None,
) -> DataFrame:
    """Return active locations with their utilization and stock on hand, sorted by zone."""
    locations, stock_levels, items = read_tables(
        spark, data_dir, "storage_locations", "stock_levels", "item_catalog"
    )
    active_locations = stock.active(
        locations, {"warehouse_zone": zone, "location_type": location_type}
    )
    return stock.build_location_report(active_locations, stock_levels, items).orderBy(
        "warehouse_zone", "location_id"
    )


def zone_stock_listing(
    spark: SparkSession,
    data_dir: str,
    *,
    zone: str | None = None,
    item_id: str | None = None,
    location_id: str | None = None,
) -> DataFrame:
    """Return stock rows with item details, numbered within each zone by item name and location."""
    stock_levels, items, locations = read_tables(
        spark, data_dir, "stock_levels", "item_catalog", "storage_locations"
    )
    filtered_stock = stock_levels.filter(
        build_filter_condition({"item_id": item_id, "location_id": location_id})
    )
    return stock.build_zone_listing(
        filtered_stock,
        items,
        locations.filter(build_filter_condition({"warehouse_zone": zone})),
    )


def active_supplier_directory(
    spark: SparkSession, data_dir: str, *, country: str = "land"
) -> DataFrame:
    """Return active suppliers whose country contains the `country` substring, with their active item counts."""
    return stock.build_supplier_directory(
        read_table(spark, data_dir, "item_catalog"), country
    )


def _read_validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.validate_requests(
        *read_tables(
            spark, data_dir, "movement_requests", "item_catalog", "storage_locations"
        )
    )


def _select_booking_columns(validated: DataFrame) -> DataFrame:
    """Return accepted requests without the free-text columns, which are not needed for booking."""
    return ledger.accepted(validated).drop(*_ANNOTATIONS)


def _movements(
    spark: SparkSession, data_dir: str, is_relevant: Column | str = "true"
) -> DataFrame:
    requests = _select_booking_columns(
        _read_validated_requests(spark, data_dir)
    ).filter(is_relevant)
    return ledger.movements(
        ledger.replay(requests, read_table(spark, data_dir, "stock_levels"))
    )


def _join_annotations(movements: DataFrame, validated: DataFrame) -> DataFrame:
    return movements.select(*_MOVEMENT_COLUMNS).join(
        validated.select("request_id", *_ANNOTATIONS), "request_id"
    )


def _get_failed_requests(validated: DataFrame, refused: DataFrame) -> DataFrame:
    """Return requests that failed validation or were refused during booking, with the reject reason."""
    with_outcomes = validated.join(
        refused.select("request_id", "outcome"), "request_id", "left"
    )
    return ledger.rejected(
        with_outcomes.withColumn(
            "reject_reason", coalesce("reject_reason", "outcome")
        ).drop("outcome")
    )
