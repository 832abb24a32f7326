"""Stock ledger: validate and book movement requests, then derive stock levels, utilization and risk scores.

Every request has one leg at its location. A transfer has a second leg at its destination.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    struct,
    when,
)

from stockyard.functions import classify, clock
from stockyard.functions.text import any_of
from stockyard.operators.booking import POSTING_COLUMNS, book, build_posting_columns
from stockyard.operators.joins import skew_safe_join
from stockyard.operators.ordering import OrderedGroups, min_before, sum_before

MAX_BULK_ROWS = 100
REQUEST_ORDER = ("requested_at", "request_id")
PAIR = ("item_id", "location_id")


def with_row_error(
    requests: DataFrame, items: DataFrame, locations: DataFrame
) -> DataFrame:
    """Add `own_fault`: the first row-level validation error of each request, or null if there is none."""

    def select_active_keys(rows: DataFrame, key: str, alias: str) -> DataFrame:
        return rows.filter("is_active").select(col(key).alias(alias))

    action = col("action")
    is_transfer = col("action") == "transfer"
    # Non-transfers join on their own location again, because null join keys would all land in one partition.
    target_key = coalesce(when(is_transfer, col("destination_id")), "location_id")
    joined = (
        requests.join(
            select_active_keys(items, "item_id", "_item"),
            col("item_id") == col("_item"),
            "left",
        )
        .join(
            select_active_keys(locations, "location_id", "_source"),
            col("location_id") == col("_source"),
            "left",
        )
        .join(
            select_active_keys(locations, "location_id", "_target"),
            target_key == col("_target"),
            "left",
        )
    )
    error_conditions = {
        "missing_field": any_of(isnull(name) for name in ("action", *PAIR, "quantity")),
        "invalid_action": ~action.isin(*classify.STOCK_ACTIONS),
        "zero_quantity": col("quantity") == 0,
        "no_destination": is_transfer & isnull("destination_id"),
        "same_location": is_transfer & (col("destination_id") == col("location_id")),
        "unknown_item": isnull("_item"),
        "unknown_location": isnull("_source") | isnull("_target"),
    }
    return joined.select(
        *requests.columns,
        classify.first_matching_label(error_conditions).alias("own_fault"),
    )


def with_validation_result(
    requests: DataFrame, complete_bulks: DataFrame | None = None
) -> DataFrame:
    """Replace `own_fault` with `reject_reason` and `signed_quantity`. One invalid row rejects its entire bulk.

    Pass `complete_bulks` if `requests` contains only some of the rows of its bulks.
    """
    error_conditions = {
        "bulk_too_large": count("*") > MAX_BULK_ROWS,
        "bulk_failed": count("own_fault") > 0,
    }
    invalid_bulks = (
        (requests if complete_bulks is None else complete_bulks)
        .filter(col("bulk_id").isNotNull())
        .groupBy(col("bulk_id").alias("_bulk"))
        .agg(classify.first_matching_label(error_conditions).alias("bulk_fault"))
        .filter(col("bulk_fault").isNotNull())
    )
    # Non-bulk requests use their request id as the join key to avoid skew; any match they get is ignored.
    joined = skew_safe_join(
        requests.withColumn("_bulk", coalesce("bulk_id", "request_id")),
        invalid_bulks,
        "_bulk",
    )
    reason = coalesce("own_fault", when(col("bulk_id").isNotNull(), col("bulk_fault")))
    action = col("action")
    quantity = col("quantity").cast("long")
    signed_quantity = when(action == "adjustment", quantity).when(
        action == "stock_in", F.abs(quantity)
    )
    return joined.select(
        *requests.drop("own_fault").columns,
        reason.alias("reject_reason"),
        when(reason.isNull(), signed_quantity.otherwise(-F.abs(quantity))).alias(
            "signed_quantity"
        ),
    )


def validate_requests(
    requests: DataFrame, items: DataFrame, locations: DataFrame
) -> DataFrame:
    return with_validation_result(with_row_error(requests, items, locations))


def accepted(validated: DataFrame) -> DataFrame:
    return validated.filter(col("reject_reason").isNull()).drop("reject_reason")


def rejected(validated: DataFrame) -> DataFrame:
    return validated.filter(col("reject_reason").isNotNull()).drop("signed_quantity")


def legs(requests: DataFrame) -> DataFrame:
    """Explode accepted requests into one row per leg, with its `leg` number, `location_id` and signed `quantity`."""
    is_first_leg = col("leg") == 1
    signed_quantity = col("signed_quantity")
    leg_numbers = when(col("action") == "transfer", lit([1, 2])).otherwise(lit([1]))
    leg_columns = {
        "location_id": when(is_first_leg, col("location_id")).otherwise(
            col("destination_id")
        ),
        "quantity": when(is_first_leg, signed_quantity).otherwise(-signed_quantity),
    }
    return (
        requests.withColumn("leg", explode(leg_numbers))
        .withColumns(leg_columns)
        .drop("destination_id", "signed_quantity")
    )


def with_opening_stock(rows: DataFrame, stock_levels: DataFrame) -> DataFrame:
    opening_stock = stock_levels.select(*PAIR, col("quantity").alias("opening_stock"))
    return rows.join(opening_stock, [*PAIR], "left").fillna({"opening_stock": 0})


def build_stock_posting() -> list[Column]:
    """Build the columns that post a leg to its stock balance.

    Only receipts may leave a balance negative, which happens when it was already negative.
    """
    needs_overdraft_check = (col("leg") == 1) & (col("action") != "stock_in")
    return build_posting_columns(
        [lit("stock"), *PAIR],
        col("opening_stock"),
        col("quantity"),
        floor=when(needs_overdraft_check, 0),
    )


def replay(requests: DataFrame, stock_levels: DataFrame) -> DataFrame:
    """Book accepted requests in order, rejecting overdrafts. Return all legs with their `booked` flag and balances."""
    leg_rows = legs(requests)
    postings = with_opening_stock(leg_rows, stock_levels).select(
        *leg_rows.columns, *build_stock_posting()
    )
    return _with_balances(
        book(postings, REQUEST_ORDER, ["leg"], independent_by="item_id")
    )


def movements(replayed: DataFrame) -> DataFrame:
    """Return the booked legs with `is_business_hours` and `shift` columns."""
    time_columns = {
        "is_business_hours": clock.is_business_hours_movement("requested_at"),
        "shift": clock.shift("requested_at"),
    }
    return replayed.filter("booked").drop("booked").withColumns(time_columns)


def apply_legs_to_stock(stock_levels: DataFrame, booked_legs: DataFrame) -> DataFrame:
    """Return the stock levels after applying the legs. New item-location pairs have a null `opening_quantity`."""
    stock_changes = booked_legs.groupBy(*PAIR).agg(
        F.sum("quantity").alias("change"),
        count("*").alias("legs"),
        F.max("requested_at").alias("last_leg"),
    )
    return stock_levels.join(stock_changes, [*PAIR], "full").select(
        *PAIR,
        col("quantity").cast("long").alias("opening_quantity"),
        (coalesce("quantity", lit(0)) + coalesce("change", lit(0))).alias("quantity"),
        coalesce("legs", lit(0)).alias("movement_count"),
        coalesce("last_leg", "last_updated").alias("last_updated"),
    )


def replay_strict(
    requests: DataFrame, stock_levels: DataFrame, locations: DataFrame
) -> DataFrame:
    """Book requests under strict rules: a transfer needs capacity at its destination, and a bulk is atomic.

    Every leg posts to both its stock balance and its location's utilization; `is_stock` distinguishes the two.
    Shared capacity and bulks create dependencies between items, so items cannot be booked independently.
    A bulk is booked at the position of its earliest request.
    """
    bulk_starts = (
        requests.filter(col("bulk_id").isNotNull())
        .groupBy(col("bulk_id").alias("_bulk"))
        .agg(F.min(struct(*REQUEST_ORDER)).alias("start"))
    )
    sort_key = when(col("bulk_id").isNotNull(), col("start")).otherwise(
        struct(*REQUEST_ORDER)
    )
    joined = requests.withColumn("_bulk", coalesce("bulk_id", "request_id")).join(
        bulk_starts, "_bulk", "left"
    )
    leg_rows = legs(
        joined.select(
            *requests.columns,
            sort_key.requested_at.alias("runs_at"),
            sort_key.request_id.alias("run_id"),
        )
    )

    is_destination_leg = col("leg") == 2
    utilization_posting = build_posting_columns(
        [lit("space"), "location_id"],
        col("current_utilization"),
        col("quantity"),
        ceiling=when(is_destination_leg, col("capacity")),
        clamp=True,
    )
    # Destination capacity is checked before source stock.
    leg_postings = array(
        struct(
            lit(False).alias("is_stock"),
            when(is_destination_leg, 0).otherwise(3).alias("step"),
            *utilization_posting,
        ),
        struct(
            lit(True).alias("is_stock"),
            col("leg").alias("step"),
            *build_stock_posting(),
        ),
    )
    postings = (
        with_opening_stock(leg_rows, stock_levels)
        .join(
            locations.select("location_id", "capacity", "current_utilization"),
            "location_id",
        )
        .select(*leg_rows.columns, inline(leg_postings))
    )
    return book(postings, ["runs_at", "run_id"], [*REQUEST_ORDER, "step"]).drop(
        "runs_at", "run_id", "step"
    )


def get_strict_outcomes(postings: DataFrame) -> DataFrame:
    """Summarize `replay_strict` postings per request: its outcome and the resulting balance at its location."""
    failed = col("failed")
    is_stock = col("is_stock")
    outcomes = {
        "applied": bool_and("booked"),
        "no_capacity": bool_or(failed & ~is_stock),
        "insufficient_stock": bool_or(failed & is_stock),
    }
    balance = when(is_stock & (col("leg") == 1), col("balance_before") + col("change"))
    return postings.groupBy("request_id").agg(
        classify.first_matching_label(outcomes, "rolled_back").alias("outcome"),
        F.max(balance).alias("new_quantity"),
    )


def get_strict_movements(postings: DataFrame) -> DataFrame:
    return movements(_with_balances(postings.filter("is_stock").drop("is_stock")))


def compute_strict_utilization(postings: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the locations with `current_utilization` updated from the `replay_strict` postings."""
    clamped_change = greatest(col("change"), -col("balance_before"))
    net_changes = (
        postings.filter("booked AND NOT is_stock")
        .groupBy("location_id")
        .agg(F.sum(clamped_change).alias("moved"))
    )
    utilization = col("current_utilization") + coalesce("moved", lit(0))
    return (
        locations.join(net_changes, "location_id", "left")
        .withColumn("current_utilization", utilization)
        .drop("moved")
    )


def compute_utilization(booked_legs: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the locations with their final and peak utilization, clamped at zero after every leg.

    Clamping does not require a sequential fold: utilization is the running sum plus the larger of the initial
    utilization and the negated minimum of the running sum so far.
    """
    leg_rows = booked_legs.select(
        "location_id", "leg", "quantity", *REQUEST_ORDER
    ).join(
        locations.select("location_id", "capacity", "current_utilization"),
        "location_id",
    )
    running_sum = col("moved_before") + col("quantity")
    initial_utilization = col("current_utilization").cast("long")
    ordered_legs = (
        OrderedGroups.of(leg_rows, ["location_id"], REQUEST_ORDER)
        .with_running(moved_before=sum_before(col("quantity")))
        .with_running(deepest=min_before(running_sum))
    )
    offset = greatest(initial_utilization, -least("deepest", running_sum))
    location_stats = ordered_legs.rows.groupBy("location_id").agg(
        (F.sum("quantity") + F.max(offset)).alias("final"),
        F.max(running_sum + offset).alias("peak"),
        count("*").alias("legs"),
        count_if((col("leg") == 2) & (running_sum + offset > col("capacity"))).alias(
            "overfills"
        ),
    )
    return locations.join(location_stats, "location_id", "left").select(
        *locations.columns,
        coalesce("final", initial_utilization).alias("final_utilization"),
        greatest("peak", initial_utilization).alias("peak_utilization"),
        coalesce("legs", lit(0)).alias("movement_count"),
        coalesce("overfills", lit(0)).alias("overfilling_transfers"),
    )


def with_risk_score(
    booked: DataFrame, items: DataFrame, locations: DataFrame
) -> DataFrame:
    """Enrich the output of `movements` with the item name, warehouse zone and `risk_score`."""
    factors = classify.risk_factors(
        col("is_high_value"),
        F.abs("quantity") >= classify.LARGE_MOVEMENT_THRESHOLD,
        col("is_business_hours"),
        col("is_perishable"),
    )
    return (
        booked.join(items, "item_id")
        .join(locations, "location_id")
        .select(
            "request_id",
            "leg",
            "item_id",
            "item_name",
            "location_id",
            "warehouse_zone",
            "action",
            "quantity",
            "requested_at",
            classify.risk_score(factors).alias("risk_score"),
        )
    )


def _with_balances(postings: DataFrame) -> DataFrame:
    balance_before = col("balance_before")
    balances = {
        "previous_quantity": balance_before,
        "new_quantity": balance_before + col("change"),
    }
    return postings.withColumns(balances).drop(
        *POSTING_COLUMNS, "failed", "balance_before"
    )
