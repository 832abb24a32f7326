"""The inventory consumer: validate, normalize, score and enrich messages, and publish the results.

Each event is scored against the events immediately preceding it in its partition. If one of those arrives in a later
batch, the event is rescored. It is republished with a higher `revision` only if its detection result changes, and in
file-based feeds the new message replaces the old one.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, shiftleft, shiftright, struct, when

from stockyard.operators import anomalies, processed_events
from stockyard.operators import inventory_messages as messages
from stockyard.operators.events import TOPIC_POSITION_COLUMNS, filter_inventory_topic
from stockyard.operators.history import HISTORY_OFFSETS
from stockyard.operators.joins import skew_safe_join
from stockyard.operators.redeliveries import deduplicate_stream
from stockyard.session import checkpoint, run_concurrently
from stockyard.sources.outputs import Output, Table
from stockyard.streaming.batches import progress_logged, run_batches
from stockyard.streaming.health import HealthMonitor

PROCESSED_FEED = "processed_events"
ALERT_FEED = "anomaly_alerts"
WITHDRAWAL_FEED = "withdrawn_alerts"

# Reads an input table by name. Called for every batch, so item and location changes apply without a restart.
TableReader = Callable[[str], DataFrame]
# Takes a feed name and its messages: the event's partition and offset, a `key` and a JSON `value`.
Publisher = Callable[[str, DataFrame], object]

_ANNOUNCED = ("anomaly_detected", "anomaly_type", "confidence", "severity")
_OFFSET_BLOCK_BITS = 16


def publish_processed(
    source: DataFrame, tables: TableReader, output: Output, interval: str | None = None
) -> DataFrame:
    """Publish each valid message once, in full and enriched but not scored, and return the written feed."""
    feed_table = output.table(PROCESSED_FEED, file_format="json")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        enriched_df = processed_events.enrich(
            _get_valid_messages(batch_df),
            tables("item_catalog"),
            tables("storage_locations"),
        )
        messages_df = processed_events.to_messages(enriched_df)
        run_concurrently(
            output.spark,
            lambda: feed_table.append(messages_df),
            lambda: _quarantine_rejected(output, batch_df),
        )

    run_batches(_validate_and_normalize(source), process_batch, output, interval)
    return feed_table.read()


class InventoryConsumer:
    """Publishes alerts and, unless `alerts_only` is set, the processed events with their detection results.

    Feeds are written as JSON tables in the output directory unless `publish` sends them to another sink. With a
    `monitor`, metrics are recorded for each batch and its processing time is logged in `batch_progress`.
    """

    def __init__(
        self,
        output: Output,
        tables: TableReader,
        alerts_only: bool = False,
        publish: Publisher | None = None,
        monitor: HealthMonitor | None = None,
    ):
        self._output = output
        self._tables = tables
        self._alerts_only = alerts_only
        self._publisher = publish
        self._events = self._by_position("scored_events")
        self._monitor = monitor

    def run(self, source: DataFrame, interval: str | None = None) -> DataFrame:
        """Consume a stream of topic messages and return all events with their latest detection results."""
        with progress_logged(self._output) if self._monitor else nullcontext():
            run_batches(
                _validate_and_normalize(source), self._process, self._output, interval
            )
        return self._events.read()

    def _process(self, batch_df: DataFrame, batch_no: int) -> None:
        events = self._score(_get_valid_messages(batch_df)).withColumn(
            "revision", lit(batch_no)
        )
        if not self._alerts_only:
            events = processed_events.enrich(
                events, self._tables("item_catalog"), self._tables("storage_locations")
            )
        events = checkpoint(events)
        updates_df = events.filter("is_news")
        withdrawn_df = updates_df.filter(
            "former_type IS NOT NULL AND NOT anomaly_detected"
        )
        write_actions = [
            partial(_quarantine_rejected, self._output, batch_df),
            partial(self._events.upsert, events.drop("is_news", "former_type")),
            partial(
                self._publish,
                ALERT_FEED,
                _build_alert_messages(updates_df.filter("anomaly_detected")),
                withdrawn_df,
            ),
            partial(
                self._publish, WITHDRAWAL_FEED, _build_alert_messages(withdrawn_df)
            ),
        ]
        if not self._alerts_only:
            messages_df = processed_events.to_messages(
                updates_df, *_ANNOUNCED, "revision"
            )
            write_actions.append(partial(self._publish, PROCESSED_FEED, messages_df))
        if self._monitor:
            write_actions.append(
                partial(self._monitor.record, batch_no, batch_df, updates_df)
            )
        run_concurrently(self._output.spark, *write_actions)

    def _score(self, new_df: DataFrame) -> DataFrame:
        """Score the new events and return them with any stored events whose detection results they change.

        `is_news` flags the rows whose published result is new or has changed.
        """
        if not self._events.exists():
            return self._detect(new_df).withColumns(
                {"is_news": lit(True), "former_type": lit(None).cast("string")}
            )

        # The lookback is no longer than one offset bucket (`stretch`), so an event can only affect results in its own
        # bucket and the next. Rescoring those also requires the previous bucket. A bucket never spans two blocks.
        bucket_bits = HISTORY_OFFSETS.bit_length()
        offset_bucket = shiftright("offset_no", bucket_bits)
        buckets_df = checkpoint(
            new_df.select(
                "partition_no",
                offset_bucket.alias("stretch"),
                explode(lit([-1, 0, 1])).alias("step"),
            )
            .groupBy("partition_no", (col("stretch") + col("step")).alias("stretch"))
            .agg((F.max("step") >= 0).alias("is_affected"))
        )
        stored_df = self._events.near(
            buckets_df.withColumn("offset_no", shiftleft("stretch", bucket_bits))
        )
        context_df = new_df.unionByName(
            stored_df.select(
                *new_df.columns, struct(*anomalies.DETECTION_COLUMNS).alias("old")
            ),
            True,
        )
        context_df = skew_safe_join(
            context_df.withColumn("stretch", offset_bucket),
            buckets_df,
            ["partition_no", "stretch"],
            "inner",
        )

        old_result = col("old")
        should_publish = struct(*_ANNOUNCED) != struct(
            *[old_result[name].alias(name) for name in _ANNOUNCED]
        )
        changed_df = self._detect(context_df).filter(
            col("is_affected")
            & ~old_result.eqNullSafe(struct(*anomalies.DETECTION_COLUMNS))
        )
        change_cols = {
            "is_news": should_publish,
            "former_type": when(old_result.anomaly_detected, old_result.anomaly_type),
        }
        return changed_df.withColumns(change_cols).select(
            *new_df.columns, *anomalies.DETECTION_COLUMNS, *change_cols
        )

    def _detect(self, events: DataFrame) -> DataFrame:
        return anomalies.detect_message_anomalies(
            events, self._tables("item_catalog"), self._tables("stock_levels")
        )

    def _publish(
        self, feed_name: str, rows: DataFrame, instead_of: DataFrame | None = None
    ) -> None:
        if self._publisher:
            self._publisher(feed_name, rows)
        else:
            self._by_position(feed_name, file_format="json").upsert(rows, instead_of)

    def _by_position(self, name: str, **table_options) -> Table:
        """Return a table partitioned by offset block, so partition size stays bounded however long the stream runs."""
        partition_cols = {
            "source_partition": col("partition_no"),
            "block": shiftright("offset_no", _OFFSET_BLOCK_BITS),
        }
        key_options = {"key": TOPIC_POSITION_COLUMNS, "sort_by": TOPIC_POSITION_COLUMNS}
        return self._output.table(
            name, derived=partition_cols, rebalance=True, **key_options, **table_options
        )


def _validate_and_normalize(source: DataFrame) -> DataFrame:
    return messages.normalize(
        messages.validate_messages(
            deduplicate_stream(filter_inventory_topic(source), TOPIC_POSITION_COLUMNS)
        )
    )


def _get_valid_messages(checked: DataFrame) -> DataFrame:
    return messages.accepted(checked).drop("reject_reason")


def _quarantine_rejected(output: Output, checked: DataFrame) -> None:
    output.table("quarantine", rebalance=True).append(messages.rejected(checked))


def _build_alert_messages(events: DataFrame) -> DataFrame:
    alerts_df = anomalies.to_alerts(events, "revision")
    value = processed_events.serialize_json(
        struct(*alerts_df.drop("alert_key").columns)
    )
    return alerts_df.select(
        *TOPIC_POSITION_COLUMNS, col("alert_key").alias("key"), value.alias("value")
    )
