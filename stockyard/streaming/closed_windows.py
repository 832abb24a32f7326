"""Windowed counts that are final once published, for consumers that cannot handle updates.

A watermark would silently drop late events, so they are written to a side table instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, unix_seconds

from stockyard.functions import clock, stats
from stockyard.operators.activity import (
    ALLOWED_LATENESS_MINUTES,
    STATISTICS_MINUTES,
    window_start,
)
from stockyard.operators.events import get_distinct_inventory_events
from stockyard.operators.joins import union_by_name
from stockyard.session import run_concurrently
from stockyard.sources.outputs import Output
from stockyard.streaming.batches import run_batches

# Windows that start at or before the epoch second stored under this metadata key are closed.
_LAST_CLOSED_KEY = "last_closed_start"
_MIN_WINDOW_START = -(2**62)


class ClosedWindowCounts:
    """Counts events per window, closing a window after a batch has an event `allowed_minutes` or more past its end."""

    def __init__(
        self,
        output: Output,
        minutes: int = STATISTICS_MINUTES,
        allowed_minutes: int = ALLOWED_LATENESS_MINUTES,
    ):
        self._output, self._minutes = output, minutes
        self._closing_delay = (minutes + allowed_minutes) * clock.MINUTE
        self._open, self._closed, self._late = (
            output.table(name, rebalance=True)
            for name in ("open_windows", "closed_windows", "late_events")
        )

    def run(self, source_df: DataFrame, interval: str | None = None) -> None:
        events_df = get_distinct_inventory_events(
            source_df, "event_time", "item_id", window_start(self._minutes)
        )
        run_batches(events_df, self._process, self._output, interval)

    def close_all(self) -> None:
        """Close all remaining windows. Call this once the input has ended."""
        open_df = self._open.read()
        with self._output.together():
            self._close(open_df, self._raised_to(open_df, unix_seconds("window_start")))

    def counts(self) -> DataFrame:
        """Return the total, on-time and late event counts for each open or closed window."""
        late_df = self._late.read().select("window_start", lit(1).alias("late_events"))
        on_time_count = stats.total("counted_events")
        late_count = stats.total("late_events")
        by_window = union_by_name(
            self._closed.read(), self._open.read(), late_df
        ).groupBy("window_start")
        return by_window.agg(
            (on_time_count + late_count).alias("total_events"),
            on_time_count.alias("counted_events"),
            late_count.alias("late_events"),
        )

    def _process(self, batch_df: DataFrame, _: int) -> None:
        is_late = unix_seconds("window_start") <= self._last_closed_start()
        counts_df = batch_df.filter(~is_late).selectExpr(
            "window_start", "1 AS counted_events"
        )
        if self._open.exists():
            counts_df = counts_df.unionByName(self._open.read())
        windows_df = counts_df.groupBy("window_start").agg(
            F.sum("counted_events").alias("counted_events")
        )
        run_concurrently(
            self._output.spark,
            lambda: self._late.append(batch_df.filter(is_late)),
            lambda: self._close(
                windows_df,
                self._raised_to(
                    batch_df, unix_seconds("event_time") - self._closing_delay
                ),
            ),
        )

    def _close(self, windows_df: DataFrame, cutoff: int) -> None:
        should_close = unix_seconds("window_start") <= cutoff
        self._closed.append(windows_df.filter(should_close))
        self._open.overwrite(windows_df.filter(~should_close))
        self._output.set_note(_LAST_CLOSED_KEY, str(cutoff))

    def _last_closed_start(self) -> int:
        return int(self._output.note(_LAST_CLOSED_KEY) or _MIN_WINDOW_START)

    def _raised_to(self, df: DataFrame, cutoff_col: Column) -> int:
        return df.select(
            greatest(F.max(cutoff_col), lit(self._last_closed_start()))
        ).first()[0]
