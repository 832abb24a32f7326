"""Summaries of inventory events over several window lengths at once, with exact distinct counts.

Both operators pre-aggregate events by minute before expanding to window lengths, and express distinct
counts as sums by using the previous or next minute in which an item or location occurs (lag/lead). Group
size is therefore bounded by the number of minutes in the history, regardless of skew on an item or minute.

The input has one row per event: `event_time`, `item_id`, `location_id`, `action`, `size` and `value`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    lag,
    lead,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    timestamp_seconds,
    when,
)

from stockyard.functions import clock, stats
from stockyard.operators.activity import WINDOW_MINUTES
from stockyard.operators.joins import skew_safe_join, union_by_name
from stockyard.operators.ordering import OrderedGroups, min_before, sum_before
from stockyard.session import checkpoint

_DISTINCT_COUNT_COLUMNS = {"unique_items": "item_id", "unique_locations": "location_id"}
_MEASURES = (
    "transaction_count",
    "total_volume",
    "total_value",
    *_DISTINCT_COUNT_COLUMNS,
)
_SPAN_SIZE = 16_384


def compute_tumbling_summaries(
    events: DataFrame, window_minutes: Sequence[int] = WINDOW_MINUTES
) -> DataFrame:
    """Return one summary row per window length and non-empty tumbling window."""
    minute = col("minute")
    length = col("window_minutes")
    lengths = explode(lit(list(window_minutes))).alias("window_minutes")
    start_minute = minute - pmod(minute, length)
    window_keys = [
        length,
        timestamp_seconds(start_minute * clock.MINUTE).alias("window_start"),
    ]

    def aggregate_measures(
        df: DataFrame, *keys: Column | str, extra_aggs: Sequence[Column] = ()
    ) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            *[
                F.sum(name).alias(name)
                for name in ("transaction_count", "total_volume", "total_value")
            ],
            *extra_aggs,
        )

    event_measures = events.select(
        "action", col("event_time").alias("last_time"), *_event_measure_columns()
    )
    per_action = aggregate_measures(
        aggregate_measures(event_measures, minute, "action").select("*", lengths),
        *window_keys,
        "action",
    )
    distinct_counts = (
        _aggregate_member_minutes(events)
        .withColumn("previous", lag(minute).over(_member_window()))
        .select("*", lengths)
        .filter(col("previous").isNull() | (col("previous") < start_minute))
        .groupBy(*window_keys)
        .agg(
            *[
                count_if(col("kind") == kind).alias(name)
                for name, kind in _DISTINCT_COUNT_COLUMNS.items()
            ]
        )
    )
    action_count = when(
        col("action").isNotNull(),
        struct("action", col("transaction_count").alias("events")),
    )
    summaries = aggregate_measures(
        union_by_name(per_action, distinct_counts),
        "window_minutes",
        "window_start",
        extra_aggs=[
            *[stats.total(name).alias(name) for name in _DISTINCT_COUNT_COLUMNS],
            sort_array(collect_list(action_count)).alias("action_counts"),
        ],
    )
    return summaries.select(
        "window_minutes",
        "window_start",
        "first_time",
        "last_time",
        "transaction_count",
        "total_volume",
        (col("total_volume") / col("transaction_count")).alias("average_volume"),
        stats.to_money(col("total_value")).alias("total_value"),
        *_DISTINCT_COUNT_COLUMNS,
        "action_counts",
    )


def compute_minute_snapshots(
    events: DataFrame, window_minutes: Sequence[int] = WINDOW_MINUTES
) -> DataFrame:
    """For each active minute and window length N, summarize the N minutes ending at that minute's last event.

    Each event, item or location contributes to a contiguous span of snapshots. This is encoded as a positive
    delta at the span's last minute and a negative delta at the minute before its first, so every snapshot is
    a running sum of the deltas in descending time order.
    """
    minute = col("minute")
    snapshots = events.groupBy(_epoch_minute()).agg(
        F.max("event_time").alias("snapshot_time"), count("*").alias("arrivals")
    )
    spans = _build_measure_spans(events, snapshots, window_minutes)

    boundaries = [struct(lit(0).alias("length"), (minute - 1).alias("minute"))] + [
        struct(lit(n).alias("length"), col(f"until_{n}").alias("minute"))
        for n in window_minutes
    ]
    length = col("length")
    delta_aggs, running_aggs = [], {}
    for n in window_minutes:
        delta_aggs.append(
            F.min(when(length == n, col("first_time"))).alias(f"first_time_{n}")
        )
        running_aggs[f"later_first_time_{n}"] = min_before(col(f"first_time_{n}"))
        for name in _MEASURES:
            delta = when(length == n, col(name)).when(length == 0, -col(name))
            delta_aggs.append(stats.total(delta).alias(f"{name}_{n}"))
            running_aggs[f"later_{name}_{n}"] = sum_before(col(f"{name}_{n}"))
    per_minute = (
        union_by_name(
            spans.select("first_time", *_MEASURES, inline(array(*boundaries))),
            snapshots,
        )
        .groupBy(minute)
        .agg(
            F.max("snapshot_time").alias("snapshot_time"),
            F.sum("arrivals").alias("arrivals"),
            *delta_aggs,
        )
    )
    cumulative = (
        OrderedGroups.in_spans(checkpoint(per_minute), [], -minute, _SPAN_SIZE)
        .with_running(**running_aggs)
        .rows
    )

    def build_summary_struct(n: int) -> Column:
        return struct(
            lit(n).alias("window_minutes"),
            "snapshot_time",
            least(f"first_time_{n}", f"later_first_time_{n}").alias("first_time"),
            *[
                (col(f"{name}_{n}") + col(f"later_{name}_{n}")).alias(name)
                for name in _MEASURES
            ],
        )

    summaries = cumulative.filter(col("snapshot_time").isNotNull()).select(
        timestamp_seconds(minute * clock.MINUTE).alias("minute_start"),
        inline(array(*[build_summary_struct(n) for n in window_minutes])),
        "arrivals",
    )
    rate = col("transaction_count") / col("window_minutes")
    return summaries.withColumns(
        {
            "total_value": stats.to_money(col("total_value")),
            "transactions_per_minute": rate,
        }
    )


def with_running_transactions(snapshots: DataFrame) -> DataFrame:
    """Replace the per-minute `arrivals` count with `running_transactions`, the cumulative event count."""
    minute_counts = snapshots.select("minute_start", "arrivals").distinct()
    ordered_minutes = OrderedGroups.in_spans(
        minute_counts, [], clock.epoch_units("minute_start", clock.MINUTE), _SPAN_SIZE
    )
    prior_totals = ordered_minutes.with_running(
        earlier=sum_before(col("arrivals"))
    ).rows
    running_totals = prior_totals.selectExpr(
        "minute_start", "earlier + arrivals AS running_transactions"
    )
    return snapshots.drop("arrivals").join(running_totals, "minute_start")


def _build_measure_spans(
    events: DataFrame, snapshots: DataFrame, window_minutes: Sequence[int]
) -> DataFrame:
    """Aggregate measures by span, from `minute` to `until_N`, the last snapshot of length N that includes them.

    An event is included for the next N - 1 minutes, and for the Nth only if it is at or after that snapshot's
    lower bound. The span of an item or location ends with that of its event, or just before its next
    occurrence if that is earlier.
    """
    minute = col("minute")
    length = col("length")
    lower_bound = clock.add_seconds("snapshot_time", -length * clock.MINUTE)
    lower_bounds = (
        snapshots.withColumn("length", explode(lit(list(window_minutes))))
        .groupBy((minute - length).alias("minute"))
        .agg(
            *[
                F.max(when(length == n, lower_bound)).alias(f"reach_{n}")
                for n in window_minutes
            ]
        )
    )
    members = _aggregate_member_minutes(events).select(
        minute,
        "event_time",
        lead(minute).over(_member_window()).alias("again"),
        *[
            (col("kind") == kind).cast("long").alias(name)
            for name, kind in _DISTINCT_COUNT_COLUMNS.items()
        ],
    )
    contributions = events.select("event_time", *_event_measure_columns()).unionByName(
        members, True
    )

    def build_span_end(n: int) -> Column:
        last_minute = when(
            col("event_time") >= col(f"reach_{n}"), minute + n
        ).otherwise(minute + n - 1)
        return least(last_minute, col("again") - 1).alias(f"until_{n}")

    return (
        skew_safe_join(contributions, lower_bounds, "minute")
        .groupBy(minute, *[build_span_end(n) for n in window_minutes])
        .agg(
            F.min("first_time").alias("first_time"),
            *[F.sum(name).alias(name) for name in _MEASURES],
        )
    )


def _epoch_minute() -> Column:
    return clock.epoch_units("event_time", clock.MINUTE).alias("minute")


def _event_measure_columns() -> list[Column]:
    return [
        _epoch_minute(),
        col("event_time").alias("first_time"),
        lit(1).cast("long").alias("transaction_count"),
        col("size").alias("total_volume"),
        col("value").alias("total_value"),
    ]


def _aggregate_member_minutes(events: DataFrame) -> DataFrame:
    """Return the latest event time of each item and location for every minute in which it occurs."""
    return (
        events.unpivot(
            "event_time", list(_DISTINCT_COUNT_COLUMNS.values()), "kind", "member"
        )
        .filter(col("member") != "")
        .groupBy("kind", "member", _epoch_minute())
        .agg(F.max("event_time").alias("event_time"))
    )


def _member_window() -> WindowSpec:
    return Window.partitionBy("kind", "member").orderBy("minute")
