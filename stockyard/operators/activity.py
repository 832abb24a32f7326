"""Inventory activity totals, distributions and rates. Expects deduplicated events, see `events.get_distinct_inventory_events`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    struct,
    unix_micros,
    unix_seconds,
    when,
    window,
)

from stockyard.functions import clock, stats
from stockyard.operators.events import TOPIC_POSITION_COLUMNS
from stockyard.operators.joins import union_by_name
from stockyard.operators.ordering import (
    OrderedGroups,
    last_before,
    max_before,
    sum_before,
    get_top_rows,
)

WINDOW_MINUTES = (1, 5, 15, 60)
STATISTICS_MINUTES = 5
ALLOWED_LATENESS_MINUTES = 10
EVENT_ORDER = ("event_time", *TOPIC_POSITION_COLUMNS)

_SPAN_SIZE = 65_536


def window_start(minutes: int = STATISTICS_MINUTES) -> Column:
    return clock.floor_time("event_time", minutes * clock.MINUTE).alias("window_start")


def with_trailing_throughput(
    events: DataFrame, window_minutes: Sequence[int] = WINDOW_MINUTES
) -> DataFrame:
    """Add `count_Nm` and `volume_Nm` over the trailing N-minute window of each event, with inclusive bounds.

    Each timestamp emits a positive delta on entering the windows and a negative one on expiring N minutes later.
    A single time-ordered running sum over the deltas computes all windows at once. Event rows only read that sum,
    so many events sharing a timestamp are not a bottleneck.
    """
    timestamp_totals = events.groupBy(unix_micros("event_time").alias("micros")).agg(
        F.count("*").alias("count"), F.sum("size").alias("volume")
    )
    expiry_minutes = col("leaves")
    deltas = timestamp_totals.withColumn(
        "leaves", explode(lit([0, *window_minutes]))
    ).withColumn(
        "micros",
        col("micros")
        + expiry_minutes.cast("long") * (clock.MINUTE * clock.MICROS_PER_SECOND)
        + (expiry_minutes > 0).cast("int"),
    )
    event_rows = events.withColumn("micros", unix_micros("event_time"))

    metrics = {}
    for measure in ("count", "volume"):
        for minutes in window_minutes:
            delta = when(expiry_minutes == 0, col(measure)).when(
                expiry_minutes == minutes, -col(measure)
            )
            metrics[f"{measure}_{minutes}m"] = sum_before(delta)
    # Delta rows have a null topic position and nulls sort first, so an event includes all deltas at its own timestamp.
    timeline = OrderedGroups.of(
        union_by_name(deltas, event_rows), [], ["micros", *TOPIC_POSITION_COLUMNS]
    )
    return (
        timeline.with_running(**metrics)
        .rows.filter(expiry_minutes.isNull())
        .select(*events.columns, *metrics)
    )


def with_running_totals(events: DataFrame, items: DataFrame) -> DataFrame:
    """Return the cumulative totals and exact distinct counts up to and including each event.

    A distinct count only increases at a value's first occurrence, so it is a running sum of first occurrences.
    """

    def get_first_occurrences(occurrences: DataFrame) -> DataFrame:
        unpivoted = occurrences.unpivot("first", None, "kind", "member").filter(
            col("member") != ""
        )
        return unpivoted.groupBy("kind", "member").agg(F.min("first").alias("first"))

    first_seen = get_first_occurrences(
        events.select(struct(*EVENT_ORDER).alias("first"), "item_id", "location_id")
    )
    # A supplier first occurs with its earliest item, so only first occurrences need to be joined to the catalog.
    id_columns = [
        when(col("kind") == name, col("member")).alias(name)
        for name in ("item_id", "location_id")
    ]
    suppliers = items.select(
        lit("item_id").alias("kind"), col("item_id").alias("member"), "supplier_id"
    )
    with_supplier = first_seen.join(suppliers, ["kind", "member"], "left")
    markers = get_first_occurrences(
        with_supplier.select("first", *id_columns, col("supplier_id").cast("string"))
    )

    kind = col("kind")
    combined = union_by_name(
        events.select(*EVENT_ORDER, "size", "value"), markers.select("kind", "first.*")
    )
    timeline = OrderedGroups.of(
        combined, [], [*EVENT_ORDER, kind.asc_nulls_last()]
    ).with_running(
        transactions=sum_before(kind.isNull().cast("int")),
        volume=sum_before(col("size")),
        worth=sum_before(col("value")),
        unique_items=sum_before((kind == "item_id").cast("int")),
        unique_locations=sum_before((kind == "location_id").cast("int")),
        unique_suppliers=sum_before((kind == "supplier_id").cast("int")),
    )
    return timeline.rows.filter(kind.isNull()).select(
        *TOPIC_POSITION_COLUMNS,
        (col("transactions") + 1).alias("total_transactions"),
        (col("volume") + col("size")).alias("total_volume"),
        stats.to_money(col("worth") + col("value")).alias("total_value"),
        "unique_items",
        "unique_locations",
        "unique_suppliers",
    )


def get_top_items(events: DataFrame, limit: int = 10) -> DataFrame:
    counts = (
        events.filter(col("item_id") != "")
        .groupBy("item_id")
        .agg(F.count("*").alias("transaction_count"))
    )
    ranked = get_top_rows(counts, [desc("transaction_count"), "item_id"], limit)
    return ranked.select("rank_no", "item_id", "transaction_count")


def get_top_locations_per_item(events: DataFrame, limit: int = 3) -> DataFrame:
    """Return each item's top locations by all-time transaction count."""
    valid_events = events.filter((col("item_id") != "") & (col("location_id") != ""))
    counts = valid_events.groupBy("item_id", "location_id").agg(
        F.count("*").alias("transaction_count")
    )
    ranked = get_top_rows(
        counts, [desc("transaction_count"), "location_id"], limit, ["item_id"]
    )
    return ranked.select("item_id", "rank_no", "location_id", "transaction_count")


def compute_distributions(events: DataFrame, items: DataFrame) -> DataFrame:
    """Count transactions per location, action and supplier, with each count's percentage of all transactions."""
    dimensions = events.join(
        items.select("item_id", "supplier_id"), "item_id", "left"
    ).select(
        col("location_id").alias("location"),
        "action",
        col("supplier_id").cast("string").alias("supplier"),
    )
    counts = (
        dimensions.unpivot([], dimensions.columns, "dimension", "member")
        .filter(col("member") != "")
        .groupBy("dimension", "member")
        .agg(F.count("*").alias("transaction_count"))
    )
    total_count = events.select(F.count("*")).scalar()
    return counts.withColumn(
        "percentage", stats.percent(col("transaction_count"), total_count)
    )


def count_per_window(events: DataFrame, minutes: int = STATISTICS_MINUTES) -> DataFrame:
    return events.groupBy(window_start(minutes)).agg(
        F.count("*").alias("transaction_count")
    )


def compute_rate_of_change(
    events: DataFrame, minutes: int = STATISTICS_MINUTES
) -> DataFrame:
    """Compute the per-second change in transaction count between consecutive non-empty windows."""
    count = col("transaction_count")
    window_index = clock.epoch_units("window_start", minutes * clock.MINUTE)
    windows = OrderedGroups.in_spans(
        count_per_window(events, minutes), [], window_index, _SPAN_SIZE
    ).with_running(
        previous_count=last_before(count),
        previous_start=last_before(col("window_start")),
    )
    gap_seconds = unix_seconds("window_start") - unix_seconds("previous_start")
    return windows.rows.select(
        "window_start",
        count,
        "previous_count",
        gap_seconds.alias("gap_seconds"),
        stats.safe_ratio(count - col("previous_count"), gap_seconds).alias(
            "change_per_second"
        ),
    )


def compute_sliding_totals(
    events: DataFrame, length_minutes: int, slide_minutes: int
) -> DataFrame:
    """Compute the count and volume per sliding window for a batch or streaming DataFrame."""
    windows = events.groupBy(
        window("event_time", f"{length_minutes} minutes", f"{slide_minutes} minutes")
    )
    return windows.agg(
        F.count("*").alias("transaction_count"), F.sum("size").alias("total_volume")
    ).select(
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
        "transaction_count",
        "total_volume",
    )


def with_rates(totals: DataFrame, minutes: int) -> DataFrame:
    return totals.withColumns(
        {
            "transactions_per_minute": col("transaction_count") / minutes,
            "volume_per_minute": col("total_volume") / minutes,
        }
    )


def late_events(
    events: DataFrame, allowed_lateness_minutes: int = ALLOWED_LATENESS_MINUTES
) -> DataFrame:
    """Return events that lag the max event time seen so far in their topic partition by more than the allowed lateness."""
    # Filter explicitly: Spark would infer this predicate for the rows but not for their summaries, causing two scans.
    timestamped_events = events.filter(col("event_time").isNotNull())
    events_by_offset = OrderedGroups.in_spans(
        timestamped_events, ["partition_no"], col("offset_no"), _SPAN_SIZE
    )
    return (
        events_by_offset.with_running(newest_seen=max_before(col("event_time")))
        .rows.withColumn(
            "late_seconds", clock.seconds_between("event_time", "newest_seen")
        )
        .filter(col("late_seconds") > allowed_lateness_minutes * clock.MINUTE)
    )


def summarize_lateness_per_partition(
    events: DataFrame, late_arrivals: DataFrame
) -> DataFrame:
    late_count = F.count("late_seconds")
    combined = union_by_name(
        events.select("partition_no", "offset_no"),
        late_arrivals.select("partition_no", "late_seconds"),
    )
    return combined.groupBy("partition_no").agg(
        late_count.alias("late_events"),
        (F.count("offset_no") - late_count).alias("on_time_events"),
        F.max("late_seconds").alias("max_late_seconds"),
    )
