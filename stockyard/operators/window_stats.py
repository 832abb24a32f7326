"""Exact statistics of inventory events per tumbling event-time window.

Percentiles and trends are computed from ranks rather than from collected lists. If every window fits in a single task,
all steps reuse one shuffle by window. Otherwise the windows are ranked in slices, with the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    explode,
    lit,
    row_number,
    sqrt,
    try_divide,
    when,
)

from stockyard.functions import stats
from stockyard.functions.payload import field
from stockyard.operators.activity import EVENT_ORDER, STATISTICS_MINUTES, window_start
from stockyard.operators.events import (
    TOPIC_POSITION_COLUMNS,
    get_distinct_inventory_events,
    filter_inventory_topic,
    parse_raw_data,
    size,
    value,
)
from stockyard.operators.joins import union_by_name
from stockyard.operators.ordering import (
    OrderedGroups,
    SingleTaskGroups,
    group_sum,
    sum_before,
)
from stockyard.session import get_rows_per_task

# Weight of each percentage in the quality score.
QUALITY_WEIGHTS = {
    "item_completeness": 0.3,
    "location_completeness": 0.2,
    "quantity_validity": 0.3,
}
ANOMALY_WEIGHT = 0.2

_GROUP_KEYS = ("window_start", "scope")


def compute_volume_statistics(
    raw_events: DataFrame, minutes: int = STATISTICS_MINUTES
) -> DataFrame:
    """Compute the distribution and trend of event volumes per window, for the 'overall' and 'action:<name>' scopes."""
    ranked = _rank_events(raw_events, minutes, size(), concat(lit("action:"), "action"))
    return ranked.rows.groupBy(*_GROUP_KEYS).agg(
        *_descriptive_statistics("volume"), _trend(unit=1)
    )


def compute_value_statistics(
    raw_events: DataFrame, minutes: int = STATISTICS_MINUTES, z_threshold: float = 2.0
) -> DataFrame:
    """Compute the distribution and trend of non-zero values per window, and count z-scores above `z_threshold`."""
    ranked = _rank_events(raw_events.filter(value() != 0), minutes, value())
    z_score = try_divide(_deviation(), sqrt(col("squares") / col("count")))
    high_count = stats.total(
        when(stats.exceeds_threshold(z_score, z_threshold), col("events"))
    )
    summary = (
        ranked.with_running(squares=group_sum(_weighted_squared_deviation()))
        .rows.groupBy("window_start")
        .agg(
            *_descriptive_statistics("value"),
            high_count.alias("high_count"),
            _trend(unit=100),
        )
    )
    money_cols = {
        name: stats.to_money(col(name))
        for name in ("total_value", "min_value", "max_value")
    }
    return summary.withColumns(money_cols).select(
        *summary.drop("high_count", "trend").columns,
        (col("mean_value") + z_threshold * col("stddev_value")).alias("high_threshold"),
        "high_count",
        stats.percent(col("high_count"), col("event_count")).alias("high_percentage"),
        "trend",
    )


def compute_quality_scores(
    raw_events: DataFrame, minutes: int = STATISTICS_MINUTES
) -> DataFrame:
    """Compute completeness, validity and anomaly percentages per window, plus a weighted data quality score."""
    checks = {
        "item_completeness": col("item_id") != "",
        "location_completeness": col("location_id") != "",
        "quantity_validity": col("quantity") != 0,
        "anomaly_rate": field("anomaly_detected").equals(True),
    }
    parsed = parse_raw_data(raw_events, "anomaly_detected", only_with="true")
    events = get_distinct_inventory_events(
        parsed,
        window_start(minutes),
        *[check.alias(name) for name, check in checks.items()],
    )
    window_metrics = events.groupBy("window_start").agg(
        F.count("*").alias("event_count"),
        *[stats.percent(count_if(name), F.count("*")).alias(name) for name in checks],
    )
    score = sum(col(name) * weight for name, weight in QUALITY_WEIGHTS.items())
    return window_metrics.withColumn(
        "quality_score", score + (100 - col("anomaly_rate")) * ANOMALY_WEIGHT
    )


def _rank_events(
    raw_events: DataFrame, minutes: int, amount: Column, *scopes: Column
) -> OrderedGroups | SingleTaskGroups:
    """Deduplicate events and rank them by amount and by time, within the 'overall' scope and each given scope."""
    all_scopes = array(lit("overall"), *scopes).alias("scope")
    events = filter_inventory_topic(raw_events).select(
        window_start(minutes), all_scopes, amount.alias("amount"), *EVENT_ORDER
    )
    oversized_windows = (
        events.groupBy("window_start")
        .count()
        .filter(col("count") > get_rows_per_task(events.sparkSession))
    )
    if oversized_windows.isEmpty():
        return _rank_in_single_task(
            events.repartition("window_start")
            .distinct()
            .withColumn("scope", explode("scope"))
        )
    return _rank_in_slices(events.distinct().withColumn("scope", explode("scope")))


def _rank_in_single_task(events: DataFrame) -> SingleTaskGroups:
    """Produce the same columns as `_rank_in_slices`, treating each event as its own histogram row."""
    group_window = Window.partitionBy(*_GROUP_KEYS)
    amount = col("amount")
    position = row_number().over(group_window.orderBy(*EVENT_ORDER)) - 1
    numbered = events.withColumns(
        {"events": lit(1), "own_amount": amount, "position": position}
    )
    return SingleTaskGroups(numbered, group_window.orderBy(amount)).with_running(
        rank=sum_before(lit(1)), count=group_sum(lit(1)), sum=group_sum(amount)
    )


def _rank_in_slices(events: DataFrame) -> OrderedGroups:
    """Return each group's histogram rows (`amount`, `events`, `rank`), followed by its events with their `position`.

    Histogram rows have a null event time, so a single sort orders the histogram by amount and the events by time.
    """
    histogram = events.groupBy(*_GROUP_KEYS, "amount").agg(F.count("*").alias("events"))
    frequency = col("events")
    combined = union_by_name(
        histogram, events.withColumnRenamed("amount", "own_amount")
    )
    return OrderedGroups.of(
        combined, _GROUP_KEYS, [*EVENT_ORDER, "amount"]
    ).with_running(
        rank=sum_before(frequency),
        count=group_sum(frequency),
        sum=group_sum(frequency * col("amount")),
        position=sum_before(frequency.isNull().cast("int")),
    )


def _deviation() -> Column:
    return stats.deviation_from_mean(col("amount"), col("count"), col("sum"))


def _weighted_squared_deviation() -> Column:
    return col("events") * F.pow(_deviation(), 2)


def _descriptive_statistics(suffix: str) -> list[Column]:
    amount = col("amount")
    count = F.max("count")
    total = F.max("sum")
    return [
        count.alias("event_count"),
        total.alias(f"total_{suffix}"),
        stats.safe_ratio(total, count).alias(f"mean_{suffix}"),
        F.min(amount).alias(f"min_{suffix}"),
        F.max(amount).alias(f"max_{suffix}"),
        sqrt(F.sum(_weighted_squared_deviation()) / count).alias(f"stddev_{suffix}"),
        *[
            stats.percentile_from_ranks(
                amount, col("rank"), col("count"), fraction
            ).alias(name)
            for name, fraction in stats.PERCENTILES.items()
        ],
    ]


def _trend(unit: int) -> Column:
    count = F.max("count")
    weighted_sum = F.sum(stats.exact("position") * col("own_amount"))
    return stats.trend(
        count, stats.least_squares_slope(count, F.max("sum"), weighted_sum, unit)
    ).alias("trend")
