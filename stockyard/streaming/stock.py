"""Incrementally update stock levels from a stream of movement requests.

A late request can change which subsequent requests are rejected, and a late row can invalidate a bulk request that
was already booked. Each batch therefore rolls back the items it touches to the earliest affected request and replays
from there. When requests arrive in order, nothing is rolled back and only the new batch is booked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    pmod,
    shiftright,
    struct,
    when,
)

from stockyard.operators import ledger
from stockyard.operators.joins import (
    skew_safe_join,
    filter_by_matching_keys,
    union_by_name,
)
from stockyard.operators.ledger import PAIR, REQUEST_ORDER
from stockyard.operators.ordering import OrderedGroups, last_before
from stockyard.operators.redeliveries import deduplicate_stream
from stockyard.session import checkpoint, run_concurrently
from stockyard.sources.outputs import Output
from stockyard.streaming.batches import run_batches
from stockyard.streaming.tables import (
    MergeOnReadTable,
    read_by_sort_key,
    read_from_earliest,
    push_down_key_filter,
    hash_partitioned_table,
    time_partitioned_table,
)

# Bulk requests with adjacent IDs share a partition, so a batch of recent ones reads only one or two partitions.
_BULK_BLOCK_BITS, _BULK_PARTITIONS = 20, 1024


class StockLevelUpdater:
    """Maintains the `stock_levels` table, initialized from the given levels, and the booked `movements`."""

    def __init__(
        self,
        output: Output,
        stock_levels: DataFrame,
        items_df: DataFrame,
        locations_df: DataFrame,
    ):
        self._output = output
        self._opening = stock_levels
        self._items = items_df
        self._locations = locations_df
        bulk_partition = pmod(
            shiftright("bulk_id", _BULK_BLOCK_BITS), lit(_BULK_PARTITIONS)
        )
        self._bulks = output.table(
            "bulk_rows",
            derived={"block": bulk_partition},
            sort_by=["bulk_id"],
            rebalance=True,
        )
        self._requests = time_partitioned_table(output, "requests", "requested_at")
        self._movements = MergeOnReadTable(
            time_partitioned_table(
                output, "movements", "requested_at", key=[*REQUEST_ORDER, "leg"]
            )
        )
        self._levels = MergeOnReadTable(
            hash_partitioned_table(output, "stock_levels", "item_id", key=PAIR)
        )

    def run(self, source_df: DataFrame, interval: str | None = None) -> DataFrame:
        requests_df = deduplicate_stream(
            source_df.drop("user_name", "reference_id", "notes"), ["request_id"]
        )
        run_batches(requests_df, self._process, self._output, interval)
        return self._levels.read()

    def _process(self, batch_df: DataFrame, _: int) -> None:
        new_df = checkpoint(
            ledger.with_row_error(batch_df, self._items, self._locations)
        )
        run_concurrently(
            self._output.spark,
            lambda: (
                self._book_again(new_df)
                if self._levels.exists()
                else self._book_first(new_df)
            ),
            lambda: self._requests.append(new_df),
            lambda: self._bulks.append(new_df.filter("bulk_id IS NOT NULL")),
        )

    def _book_first(self, new_df: DataFrame) -> None:
        booked_df = checkpoint(
            _book_legs(ledger.with_validation_result(new_df), self._opening)
        )
        self._movements.update(booked_df)
        self._levels.update(ledger.apply_legs_to_stock(self._opening, booked_df))

    def _book_again(self, new_df: DataFrame) -> None:
        affected_df = new_df.unionByName(self._whole_bulks(new_df, new_df))
        replay_starts_df = checkpoint(
            affected_df.groupBy("item_id").agg(
                F.min("requested_at").alias("requested_at")
            )
        )

        def filter_to_replay_range(df: DataFrame) -> DataFrame:
            joined_df = skew_safe_join(
                df,
                replay_starts_df.withColumnRenamed("requested_at", "rewind_to"),
                "item_id",
                "inner",
            )
            return checkpoint(
                joined_df.filter("requested_at >= rewind_to").drop("rewind_to")
            )

        requests_df = filter_to_replay_range(
            new_df.unionByName(
                read_from_earliest(self._requests, replay_starts_df, "requested_at")
            )
        )
        reverted_df = filter_to_replay_range(
            read_from_earliest(self._movements, replay_starts_df, "requested_at")
        )
        levels_df = read_by_sort_key(self._levels, replay_starts_df, "item_id")
        opening_df = push_down_key_filter(self._opening, replay_starts_df, "item_id")
        baseline_df = checkpoint(
            _revert_legs(
                filter_by_matching_keys(levels_df, replay_starts_df, ["item_id"]),
                reverted_df,
            )
        )

        validated_df = ledger.with_validation_result(
            requests_df, self._whole_bulks(requests_df, new_df)
        )
        booked_df = checkpoint(
            _link_previous_legs(_book_legs(validated_df, baseline_df), baseline_df)
        )
        changed_df = filter_by_matching_keys(
            baseline_df, union_by_name(reverted_df, booked_df), PAIR
        )
        run_concurrently(
            self._output.spark,
            lambda: self._movements.update(booked_df, instead_of=reverted_df),
            lambda: self._levels.update(
                _apply_legs(changed_df, booked_df, opening_df), instead_of=reverted_df
            ),
        )

    def _whole_bulks(self, requests_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Return all new and stored rows that share a `bulk_id` with the given requests."""
        bulk_rows_df = requests_df.filter("bulk_id IS NOT NULL")
        return filter_by_matching_keys(
            new_df.unionByName(read_by_sort_key(self._bulks, bulk_rows_df, "bulk_id")),
            bulk_rows_df,
            ["bulk_id"],
        )


def _book_legs(validated_df: DataFrame, levels_df: DataFrame) -> DataFrame:
    """Return the booked legs, each with the timestamp of its item-location pair's `previous_leg` for rollback."""
    replayed_df = ledger.replay(ledger.accepted(validated_df), levels_df)
    legs_df = checkpoint(
        replayed_df.filter("booked").select(*REQUEST_ORDER, "leg", *PAIR, "quantity")
    )
    ordered_legs = OrderedGroups.of(legs_df, PAIR, REQUEST_ORDER)
    return ordered_legs.with_running(previous_leg=last_before(col("requested_at"))).rows


def _link_previous_legs(legs_df: DataFrame, baseline_df: DataFrame) -> DataFrame:
    """Link each item-location pair's first leg to its last leg from earlier batches."""
    joined_df = skew_safe_join(legs_df, baseline_df.select(*PAIR, "last_leg"), PAIR)
    return joined_df.withColumn(
        "previous_leg", coalesce("previous_leg", "last_leg")
    ).drop("last_leg")


def _revert_legs(levels_df: DataFrame, legs_df: DataFrame) -> DataFrame:
    """Roll stock levels back to before the given legs, with `last_leg` as the timestamp of the last remaining leg."""
    earliest_leg = F.min(struct(*REQUEST_ORDER, "previous_leg"))
    totals_df = legs_df.groupBy(*PAIR).agg(
        F.sum("quantity").alias("units"),
        count("*").alias("legs"),
        earliest_leg.previous_leg.alias("previous_leg"),
    )
    last_leg = when(col("legs") > 0, col("previous_leg")).when(
        col("movement_count") > 0, col("last_updated")
    )
    return (
        levels_df.join(totals_df, [*PAIR], "left")
        .fillna(0, ["units", "legs"])
        .select(
            *PAIR,
            (col("quantity") - col("units")).alias("quantity"),
            (col("movement_count") - col("legs")).alias("movement_count"),
            last_leg.alias("last_leg"),
        )
    )


def _apply_legs(
    baseline_df: DataFrame, booked_df: DataFrame, opening_df: DataFrame
) -> DataFrame:
    """Apply the booked legs to the result of `_revert_legs` and return the updated stock level rows.

    Item-location pairs with neither an opening level nor any legs are dropped.
    """
    deltas_df = booked_df.selectExpr(
        *PAIR, "quantity", "1 AS movement_count", "requested_at AS last_leg"
    )
    totals_df = (
        baseline_df.unionByName(deltas_df)
        .groupBy(*PAIR)
        .agg(
            *[F.sum(name).alias(name) for name in ("quantity", "movement_count")],
            F.max("last_leg").alias("last_leg"),
        )
    )
    opening_levels_df = opening_df.select(
        *PAIR, col("quantity").cast("long").alias("opening_quantity"), "last_updated"
    )
    return (
        totals_df.join(opening_levels_df, [*PAIR], "left")
        .filter("movement_count > 0 OR opening_quantity IS NOT NULL")
        .withColumn("last_updated", coalesce("last_leg", "last_updated"))
        .select(*PAIR, "opening_quantity", "quantity", "movement_count", "last_updated")
    )
