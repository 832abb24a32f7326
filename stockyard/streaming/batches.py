"""Shared streaming utilities for running micro-batches and logging their progress.

Seen offset ranges and mergeable aggregates are kept in Spark's state store. For results that cannot be merged, the
underlying rows are kept in a table laid out so that each batch reads only a small part of it; see `tables`.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from threading import Event

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from stockyard.session import (
    bounded_shuffles,
    create_local_df,
    setting,
    estimate_num_tasks,
)
from stockyard.sources import files
from stockyard.sources.outputs import Output

_LISTENER_TIMEOUT_SECONDS = 60


def run_batches(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], object],
    output: Output,
    interval: str | None = None,
    output_mode: str = "append",
) -> None:
    """Call `batch_handler` with each non-empty micro-batch and its 1-based batch number.

    The handler's writes are committed atomically and exactly once. The first batch is processed even if it is empty,
    so that the tables are created. Without a trigger `interval` such as '30 seconds', the stream stops once it has
    read all available data.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_no = batch_id + 1
        last_committed = last_batch(output)
        try:
            row_count = batch_df.persist().count()
            if last_committed is None or (row_count and batch_no > last_committed):
                # Stateful streams disable adaptive query execution, but the handler needs it to split skewed keys.
                with bounded_shuffles(
                    batch_df.sparkSession, row_count
                ), output.together():
                    batch_handler(batch_df, batch_no)
                    set_last_batch(output, batch_no)
        finally:
            batch_df.unpersist()

    run_query(
        stream_df.writeStream.foreachBatch(process_batch).outputMode(output_mode),
        output,
        interval,
    )
    if last_batch(output) is None:
        process_batch(create_local_df(output.spark, [], stream_df.schema), -1)


def run_query(
    writer: DataStreamWriter, output: Output, interval: str | None = None
) -> None:
    """Run the output directory's single streaming query, resuming from its checkpoint."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = writer.trigger(**trigger).start(
        queryName=output.path, checkpointLocation=f"{output.path}/_progress"
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def size_state_partitions(
    spark: SparkSession, rows_per_batch: int
) -> AbstractContextManager[None]:
    """Return a context in which new streams get enough state partitions for batches of `rows_per_batch` rows.

    Each partition sorts its share of a batch in one task. Spark fixes the partition count when a stream first starts,
    so a resumed stream keeps its existing count.
    """
    conf_key = "spark.sql.shuffle.partitions"
    return setting(
        spark,
        conf_key,
        str(
            max(
                int(spark.conf.get(conf_key)), estimate_num_tasks(spark, rows_per_batch)
            )
        ),
    )


def last_batch(output: Output) -> int | None:
    batch_no = output.note("last_batch")
    return None if batch_no is None else int(batch_no)


def set_last_batch(output: Output, batch_no: int) -> None:
    output.set_note("last_batch", str(batch_no))


def as_event_time(
    time_col: Column, name: str, watermarked_df: DataFrame, watermark_col: str
) -> Column:
    """Alias `time_col` with the metadata of `watermark_col`, so downstream operators use it as the event time."""
    return time_col.alias(name, metadata=watermarked_df.schema[watermark_col].metadata)


@contextmanager
def progress_logged(output: Output) -> Iterator[None]:
    """Within this context, write a JSON row to `batch_progress` for each completed batch of the output's query."""
    listener = _ProgressListener(output)
    query_manager = output.spark.streams
    query_manager.addListener(listener)
    try:
        yield
    finally:
        listener.is_idle.wait(_LISTENER_TIMEOUT_SECONDS)
        query_manager.removeListener(listener)


class _ProgressListener(StreamingQueryListener):
    """Logs the batch metrics that Spark already collects, so no extra job is needed."""

    def __init__(self, output: Output):
        self._output = output
        self._run_id = None
        self.is_idle = Event()
        self.is_idle.set()

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if event.name == self._output.path:
            self._run_id = event.runId
            self.is_idle.clear()

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        spark = self._output.spark
        log_path = (
            f"{self._output.path}/batch_progress/part-{progress.batchId + 1:010d}.json"
        )
        if (
            progress.runId == self._run_id
            and "addBatch" in progress.durationMs
            and not files.exists(spark, log_path)
        ):
            row = {
                "batch_no": progress.batchId + 1,
                "started_at": progress.timestamp,
                "processing_ms": progress.batchDuration,
                "input_rows": progress.numInputRows,
                "watermark": progress.eventTime.get("watermark"),
                "dropped_as_late": sum(
                    state.numRowsDroppedByWatermark for state in progress.stateOperators
                ),
                "state_rows": sum(
                    state.numRowsTotal for state in progress.stateOperators
                ),
            }
            files.write_text(spark, log_path, json.dumps(row))

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.runId == self._run_id:
            self.is_idle.set()
