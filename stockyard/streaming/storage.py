"""Streaming jobs that land raw messages and fan records out to their target stores."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, lit, shiftright

from stockyard.functions.payload import RECORD_COLUMN, parse_records
from stockyard.operators import redeliveries, routing, shaping
from stockyard.operators.events import POSITION_COLUMNS
from stockyard.operators.joins import filter_by_matching_keys, union_by_name
from stockyard.operators.redeliveries import deduplicate_stream
from stockyard.session import checkpoint, run_concurrently, create_local_df
from stockyard.sources.outputs import Output, Table
from stockyard.streaming.batches import (
    last_batch,
    progress_logged,
    run_batches,
    set_last_batch,
)
from stockyard.streaming.tables import (
    MergeOnReadTable,
    read_by_sort_key,
    hash_partitioned_table,
)

_log = logging.getLogger(__name__)

_BLOCKS_PER_PARTITION_BITS = 4
_REPORT_SCHEMA = "batch_no int, store string, succeeded boolean, error string"


class DeliveryError(RuntimeError):
    """Raised when delivery to one or more stores fails. The records stay in the backlog for the next run to retry."""


def land_messages(
    source_df: DataFrame, output: Output, interval: str | None = None
) -> DataFrame:
    """Deduplicate an at-least-once feed into a table partitioned by topic, and return all landed messages."""
    landing_table = _get_landing_table(output)
    run_batches(
        deduplicate_stream(source_df, POSITION_COLUMNS),
        lambda batch_df, _: landing_table.append(batch_df),
        output,
        interval,
    )
    # Partition directory names do not distinguish an empty topic from a null one.
    return landing_table.read().fillna({"topic": ""})


def track_offsets(
    source_df: DataFrame, output: Output, interval: str | None = None
) -> DataFrame:
    """Land deduplicated messages, maintain `offset_ranges`, and return maximal contiguous ranges of consumed offsets.

    Stored ranges are split at offset block boundaries, so a batch only needs the ranges of the blocks it touches.
    """
    block_key = ["block", "topic", "partition_no"]
    table_options = {
        "key": [*block_key, "first_offset"],
        "derived": {"blocks": shiftright("block", _BLOCKS_PER_PARTITION_BITS)},
    }
    landing_table = _get_landing_table(output)
    ranges_table = MergeOnReadTable(
        output.table("offset_ranges", sort_by=block_key, **table_options)
    )

    def update_offset_ranges(batch_df: DataFrame) -> None:
        new_df = redeliveries.to_offset_ranges(batch_df).withColumn(
            "block", redeliveries.offset_block("first_offset")
        )
        stored_df = (
            checkpoint(
                filter_by_matching_keys(
                    read_by_sort_key(ranges_table, new_df, *block_key),
                    new_df,
                    block_key,
                )
            )
            if ranges_table.exists()
            else new_df.limit(0)
        )
        merged_df = checkpoint(
            redeliveries.merge_ranges(new_df.unionByName(stored_df), block_key).select(
                *stored_df.columns
            )
        )
        ranges_table.update(
            merged_df.subtract(stored_df), instead_of=stored_df.subtract(merged_df)
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        deduplicated_df = batch_df.filter("NOT is_copy").drop("is_copy")
        run_concurrently(
            output.spark,
            lambda: landing_table.append(deduplicated_df),
            lambda: update_offset_ranges(batch_df),
        )

    with progress_logged(output):
        run_batches(
            redeliveries.mark_duplicates(source_df, POSITION_COLUMNS),
            process_batch,
            output,
            interval,
        )
    return redeliveries.compute_offset_coverage(ranges_table.read())


class Fanout:
    """Writes each record, in its target's schema, to a `<store>/<target>` table in every store it is routed to.

    Each store tracks its own progress. If a write fails, the batch is saved to a backlog, so the failed store does not
    block the others and can catch up in the next batch or run. Each attempt is logged in `delivery_report`.
    """

    def __init__(self, output: Output):
        self._output, self._stores = output, {}
        self._backlog = output.table("backlog", partition_by=["batch_no"])
        self._deliveries = output.table("deliveries", rebalance=True)

    def run(self, source_df: DataFrame, interval: str | None = None) -> DataFrame:
        """Consume a stream of topic messages and return one row per delivery."""
        routed_df = routing.route(deduplicate_stream(source_df, POSITION_COLUMNS)).drop(
            RECORD_COLUMN
        )
        run_batches(routed_df, self._process, self._output, interval)
        if self._backlog.exists() and (
            failed_stores := self._deliver([], last_batch(self._output))
        ):
            raise DeliveryError(f"Could not write to {', '.join(failed_stores)}")
        return self._deliveries.read()

    def _process(self, routed_df: DataFrame, batch_no: int) -> None:
        malformed_df = routed_df.filter(isnull("record_type")).drop(
            "record_type", *routing.RECORD_TYPES_BY_STORE
        )
        failed_stores, *_ = run_concurrently(
            self._output.spark,
            lambda: self._deliver([routed_df], batch_no),
            lambda: self._deliveries.append(routing.deliveries(routed_df)),
            lambda: self._output.table("quarantine", rebalance=True).append(
                malformed_df
            ),
        )
        if failed_stores:
            self._backlog.append(routed_df.withColumn("batch_no", lit(batch_no)))

    def _deliver(self, batches: list[DataFrame], batch_no: int) -> list[str]:
        """Deliver all pending batches up to `batch_no` to every store and return the names of stores that failed."""
        spark = self._output.spark
        attempts = run_concurrently(
            spark,
            *[
                partial(self._attempt, store_name, batches, batch_no)
                for store_name in routing.RECORD_TYPES_BY_STORE
            ],
        )
        if report_rows := [attempt for attempt in attempts if attempt is not None]:
            self._output.table("delivery_report").append(
                create_local_df(spark, report_rows, _REPORT_SCHEMA).coalesce(1)
            )
        return [
            store_name for _, store_name, succeeded, _ in report_rows if not succeeded
        ]

    def _attempt(
        self, store_name: str, batches: list[DataFrame], batch_no: int
    ) -> tuple | None:
        """Attempt delivery to one store and return a report row, or None if it has already committed this batch."""
        spark = self._output.spark
        try:
            # A store is reopened after a failure, which completes any interrupted write.
            store = self._stores.pop(store_name, None) or Output(
                spark, f"{self._output.path}/{store_name}"
            )
            last_committed = last_batch(store)
            if last_committed is not None and last_committed >= batch_no:
                return None
            if self._backlog.exists():
                first_pending_df = create_local_df(
                    spark,
                    [(0 if last_committed is None else last_committed + 1,)],
                    "batch_no int",
                )
                batches = [
                    *batches,
                    self._backlog.onward_from(first_pending_df).drop("batch_no"),
                ]
            write_actions = [
                _make_write_action(store, target, union_by_name(*batches))
                for target in shaping.TARGETS
                if target.store == store_name
            ]
            with store.together():
                run_concurrently(spark, *write_actions)
                set_last_batch(store, batch_no)
            self._stores[store_name] = store
        except Exception as error:
            _log.error(
                "Batch %d did not reach the %s store: %s", batch_no, store_name, error
            )
            return batch_no, store_name, False, str(error)
        return batch_no, store_name, True, None


def _get_landing_table(output: Output) -> Table:
    return output.table(
        "topic_messages",
        partition_by=["topic"],
        sort_by=["broker_time"],
        rebalance=True,
    )


def _make_write_action(
    store: Output, target: shaping.SinkTarget, routed_df: DataFrame
) -> Callable[[], None]:
    """Return a callable that writes the target's records to its table."""
    records_df = target.shape(
        parse_records(routed_df.filter(target.takes()), "payload", target.keys)
    )
    if target.store != "search":
        return lambda: store.monthly_table(
            target.name, sort_by=target.sort_by, rebalance=True
        ).append(records_df)
    index_table = MergeOnReadTable(
        hash_partitioned_table(store, target.name, "doc_key", key=shaping.DOCUMENT_KEY)
    )

    def upsert_documents() -> None:
        documents_df = checkpoint(records_df)
        index_table.update(
            shaping.filter_newer_documents(
                documents_df, read_by_sort_key(index_table, documents_df, "doc_key")
            )
        )

    return upsert_documents
